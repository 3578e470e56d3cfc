"""Reading monthly extracts whose schemas drift from month to month.

A plain folder scan fails when files disagree on a column's physical type,
and ``mergeSchema`` refuses to merge int with bigint. So files are grouped
by their footer schema, each group is one Parquet scan with that schema,
and the groups are stacked by lower-cased column name. The plan grows with
the number of distinct schemas, not with the number of files.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from fnmatch import fnmatchcase
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.conform import lowercase_columns
from starmart.sources import filesystems
from starmart.sources.filesystems import arrow_filesystem

# Task functions of this module run on executors that may not have the
# package installed, so they travel by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number types from narrow to wide.
NUMBERS = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()]
# Parquet suffix in any letter case.
PARQUET_GLOB = "*.[pP][aA][rR][qQ][uU][eE][tT]"


def target_columns(frames: Sequence[DataFrame]) -> list[tuple[str, T.DataType]]:
    """Lower-cased columns of all frames: the first frame's, then new ones in order.

    A number column takes the widest type that any frame has for it, other
    columns that of the first frame.
    """
    seen: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            before = seen.setdefault(f.name.lower(), f.dataType)
            if before in NUMBERS and f.dataType in NUMBERS:
                seen[f.name.lower()] = max(before, f.dataType, key=NUMBERS.index)
    return list(seen.items())


def fitted(name: str, have: T.DataType, want: T.DataType) -> Column:
    """The column cast to ``want``; a number with a fraction fails where ``want`` has none. NaN is NULL there."""
    column = F.col(name)
    if not (isinstance(have, (T.DoubleType, T.FloatType)) and isinstance(want, T.IntegralType)):
        return column.cast(want)
    message = F.concat(F.lit(f"{name}: "), column.cast("string"), F.lit(f" does not fit {want.simpleString()}"))
    return F.when(F.isnan(column), None).when(column == F.floor(column), column.cast(want)).otherwise(
        F.when(column.isNotNull(), F.raise_error(message).cast(want))
    )


def align(df: DataFrame, columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Select ``columns`` by lower-cased name, cast to their types; absent ones are NULL."""
    lower = lowercase_columns(df)
    have = {f.name: f.dataType for f in lower.schema.fields}
    return lower.select(
        [(fitted(n, have[n], t) if n in have else F.lit(None).cast(t)).alias(n) for n, t in columns]
    )


def union_extracts(frames: Sequence[DataFrame], columns: Sequence[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Stack extracts by lower-cased name: ``UNION ALL`` with missing columns as NULL.

    Values take the types of ``columns`` (default: ``target_columns``).
    """
    cols = list(columns) if columns is not None else target_columns(frames)
    return reduce(DataFrame.unionAll, [align(df, cols) for df in frames])


def list_folder(spark: SparkSession, folder: str, glob: str | None = PARQUET_GLOB, recursive: bool = False) -> DataFrame:
    """The files of a folder as a listing (path, is_dir, size_bytes, modified_at), empty ones included.

    Names that start with '.' or '_' are hidden, as in Spark's own reads.
    It returns files only, so ``is_dir`` is always false; the frame fits the
    selection rules of ``starmart.sources.listing``.
    """
    names = glob or "*"
    files = [
        (path, False, size, at) for path, size, at in filesystems.files_in(folder, recursive)
        if fnmatchcase(path.rpartition("/")[2], names) and path.rpartition("/")[2][0] not in "._"
    ]
    return spark.createDataFrame(files, "path string, is_dir boolean, size_bytes long, modified_at timestamp")


def below(path: Column, folder: str) -> Column:
    """The part of a file's path below ``folder``."""
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", folder).rstrip("/") + "/"
    return F.substr(path, F.instr(path, root) + F.lit(len(root)))


def _file_layouts(batches):
    import pyarrow as pa
    import pyarrow.parquet as pq

    for pdf in batches:
        out = []
        for path in pdf["path"]:
            fs, inner = arrow_filesystem(path)
            try:
                with fs.open_input_file(inner) as fh:
                    out.append(", ".join(f"{f.name} {f.type}" for f in pq.read_schema(fh)))
            except (OSError, pa.ArrowInvalid):
                out.append(None)
        yield pd.DataFrame({"path": pdf["path"], "layout": out})


def file_layouts(files: DataFrame) -> DataFrame:
    """(path, layout) of every listed file: its column names and types, NULL for a file that can't be read."""
    return files.select("path").mapInPandas(_file_layouts, "path string, layout string")


def read_files(spark: SparkSession, layouts: DataFrame, folder: str, name: str = "file_name") -> list[DataFrame]:
    """The readable files of ``layouts``, one frame for each layout.

    Each row carries ``name`` (the file's path below ``folder``), and
    ``source_file`` (the file's own name) and ``row_index`` (its position in
    the file) where the file doesn't hold them. The driver receives the paths,
    which it needs to plan the scan.
    """
    groups = layouts.where("layout IS NOT NULL").groupBy("layout").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    # Spark reports the path as a URI, in which only '+' keeps a meaning of its own.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    frames = []
    for group in sorted(groups, key=lambda r: r["paths"][0]):
        schema = spark.read.parquet(group["paths"][0]).schema
        df = spark.read.schema(schema).parquet(*group["paths"])
        have = {c.lower() for c in df.columns}
        arrival = {"source_file": F.col("_metadata.file_name"), "row_index": F.col("_metadata.row_index")}
        frames.append(df.withColumns({name: below(path, folder)} | {c: value for c, value in arrival.items() if c not in have}))
    return frames


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable Parquet file directly in ``folder`` (any suffix case), stacked by name."""
    frames = read_files(spark, file_layouts(list_folder(spark, folder)), folder)
    if not frames:
        raise FileNotFoundError(f"no Parquet file directly in {folder}")
    return union_extracts(frames).drop("file_name")


def file_row_counts(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows per landed file plus a total row (``source_file`` NULL), in one pass.

    A rollup over the file column: ``files`` counts the distinct files of
    each group, so it is 1 on file rows and the number of files on the
    total row. File names are never NULL, so the total row is the only one
    without a name.
    """
    return raw.rollup(file_col).agg(
        F.countDistinct(file_col).alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )
