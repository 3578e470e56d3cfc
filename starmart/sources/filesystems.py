"""Opening Hadoop-style URIs with pyarrow's file systems.

Spark names paths the Hadoop way (``file:/x``, ``s3a://bucket/x``); pyarrow
wants ``file:///x`` and ``s3://bucket/x``. Used on the driver for small
bookkeeping and inside executor tasks that read footers or write fetched
files, so the module travels by value with those tasks.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop scheme -> pyarrow scheme for the same storage.
SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "file": "file"}


def arrow_filesystem(uri: str):
    """(pyarrow file system, path inside it) for a Hadoop-style URI or a local path."""
    import pyarrow.fs as pafs

    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    scheme, rest = uri.split("://", 1)
    return pafs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}://{rest}")


def exists(uri: str) -> bool:
    import pyarrow.fs as pafs

    fs, path = arrow_filesystem(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def files_in(uri: str, recursive: bool = False) -> list[tuple]:
    """(URI, size, modification time) of the files in a folder; a folder that doesn't exist has none."""
    import pyarrow.fs as pafs

    fs, path = arrow_filesystem(uri.rstrip("/"))
    found = fs.get_file_info(pafs.FileSelector(path, recursive=recursive, allow_not_found=True))
    return [(uri.rstrip("/") + f.path[len(path):], f.size, f.mtime) for f in found if f.type == pafs.FileType.File]


def delete_folder(uri: str) -> None:
    import pyarrow.fs as pafs

    fs, path = arrow_filesystem(uri)
    if fs.get_file_info(path).type != pafs.FileType.NotFound:
        fs.delete_dir(path)
