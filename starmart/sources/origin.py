"""The origin of the monthly extracts: manifest, pending months and the fetch.

The fetch runs on the executors: the manifest is spread over tasks and
each task streams its files straight into shared storage, so no file's
bytes pass through the driver. Every file is written under a temporary
name and renamed when complete, so a failed or partial download never
looks like a landed file. One status row comes back per file, and a
failure in one file never stops the others.
"""

from __future__ import annotations

import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.filesystems import arrow_filesystem
from starmart.spec import EXTRACT_PREFIX, EXTRACT_SUFFIX

# Task functions of this module run on executors that may not have the
# package installed, so they travel by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "file_name string, http_status int, fetched boolean, bytes long"


def month_manifest(spark: SparkSession, year: int, first: int = 1, last: int = 12,
                   base_url: str = "", prefix: str = EXTRACT_PREFIX, suffix: str = EXTRACT_SUFFIX) -> DataFrame:
    """One row per month: ``month`` ('YYYY-MM'), ``file_name`` and ``url``."""
    months = F.explode(
        F.sequence(F.make_date(F.lit(year), F.lit(first), F.lit(1)),
                   F.make_date(F.lit(year), F.lit(last), F.lit(1)),
                   F.expr("interval 1 month"))
    )
    m = F.date_format(F.col("d"), "yyyy-MM")
    name = F.concat(F.lit(prefix), m, F.lit(suffix))
    return spark.range(1).select(months.alias("d")).select(
        m.alias("month"), name.alias("file_name"), F.concat(F.lit(base_url), name).alias("url")
    )


def landed_names(listing: DataFrame, folder: str) -> DataFrame:
    """File names whose exact path ``folder + name`` is a regular file in the listing."""
    folder = folder if folder.endswith("/") else folder + "/"
    return listing.where(~F.col("is_dir") & F.col("path").startswith(folder)).select(
        F.substring(F.col("path"), len(folder) + 1, 1 << 30).alias("file_name")
    )


def pending_extracts(manifest: DataFrame, listing: DataFrame, folder: str) -> DataFrame:
    """Manifest months whose file has not landed: an anti join on the exact name.

    The comparison is case-sensitive and ignores size, so an empty file
    counts as landed and a '.PARQUET' or '.part' variant does not.
    """
    return manifest.join(landed_names(listing, folder), "file_name", "left_anti")


def open_url(url: str, timeout: float):
    """The origin's reply: a stream with ``status`` and ``headers``; error statuses are replies too."""
    import urllib.error
    import urllib.request

    try:
        return urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as err:
        return err


def fetch_one(url: str, dest: str, name: str, timeout: float = 60.0, block: int = 1 << 20, opener=open_url) -> tuple:
    """Download ``url`` to ``dest/name`` via a temporary name; returns (status, fetched, bytes).

    The origin's status is returned as given; a request without a reply has
    none. Only a reply with status 200 whose body is as long as announced is
    kept. Any other, also one that breaks off, leaves no file behind.
    """
    import http.client

    try:
        reply = opener(url, timeout)
    except (OSError, http.client.HTTPException):
        return None, False, None
    with reply:
        status = reply.status or 200
        if status != 200:
            return status, False, None
        fs, root = arrow_filesystem(dest)
        root = root.rstrip("/")
        partial = f"{root}/.{name}.{uuid.uuid4().hex}.part"
        try:
            fs.create_dir(root, recursive=True)
            size = 0
            with fs.open_output_stream(partial) as out:
                while chunk := reply.read(block):
                    out.write(chunk)
                    size += len(chunk)
            announced = reply.headers.get("Content-Length")
            if announced is None or int(announced) == size:
                fs.move(partial, f"{root}/{name}")
                return status, True, size
        except (OSError, http.client.HTTPException):
            pass
        if fs.get_file_info(partial).type.name != "NotFound":
            fs.delete_file(partial)
        return status, False, None


def fetch_extracts(
    requests: DataFrame, dest: str, tasks: int | None = None, timeout: float = 60.0, opener=open_url
) -> DataFrame:
    """Fetch every (file_name, url) row into ``dest`` on the executors.

    ``dest`` must be storage all executors share (a distributed file system
    or object store URI, or a shared mount). Files are spread over
    ``tasks`` partitions (default: one per file, up to the session's
    default parallelism).
    """
    spark = requests.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism

    def run(batches):
        for pdf in batches:
            rows = [(name, *fetch_one(url, dest, name, timeout, opener=opener)) for name, url in zip(pdf["file_name"], pdf["url"])]
            yield pd.DataFrame(rows, columns=["file_name", "http_status", "fetched", "bytes"]).astype(
                {"http_status": "Int32", "bytes": "Int64", "fetched": "bool"}
            )

    spread = requests.select("file_name", "url").repartition(n, "file_name")
    return spread.mapInPandas(run, FETCH_SCHEMA)


def ingest_extracts(manifest: DataFrame, listing: DataFrame, folder: str, dest: str, opener=open_url) -> DataFrame:
    """Land every manifest month not yet in ``folder``; one status row per month.

    ``status`` is 'landed' for months already present, 'fetched' for months
    downloaded now and 'missing' for months the origin did not deliver;
    ``bytes`` is the size of a fetched file. The fetch result is
    checkpointed so each file is downloaded once even if the report is
    read again. Run against a listing of ``dest``, a second run finds every
    fetched month landed and fetches nothing.
    """
    pending = pending_extracts(manifest, listing, folder)
    fetched = fetch_extracts(pending, dest, opener=opener).checkpoint()
    pending_flag = pending.select("file_name", F.lit(True).alias("_pending"))
    out = manifest.join(fetched, "file_name", "left").join(pending_flag, "file_name", "left")
    status = (
        F.when(F.col("_pending").isNull(), F.lit("landed"))
        .when(F.col("fetched"), F.lit("fetched"))
        .otherwise(F.lit("missing"))
    )
    return out.select("file_name", "month", status.alias("status"),
                      F.when(F.col("fetched"), F.col("bytes")).alias("bytes"))
