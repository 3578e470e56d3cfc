"""Selecting files from a listing of a landing folder or a lake bucket.

A listing is a frame of (path, is_dir, size_bytes, modified_at), such as
``list_folder`` produces or an object-store inventory holds. Working on
the listing keeps the selection rules testable and distributed; the reads
themselves use the same rules through Spark's file options.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.months import file_month
from starmart.spec import EXTRACT_PREFIX, EXTRACT_SUFFIX

log = logging.getLogger(__name__)


def _folder(prefix: str) -> str:
    return prefix if prefix.endswith("/") else prefix + "/"


def directly_in(path: Column, folder: str) -> Column:
    """Paths right inside ``folder``: it is their prefix and no '/' follows."""
    folder = _folder(folder)
    rest = F.substring(path, len(folder) + 1, 1 << 30)
    return path.startswith(folder) & (F.length(rest) > 0) & ~rest.contains("/")


def landing_files(listing: DataFrame, folder: str, suffix: str = EXTRACT_SUFFIX) -> DataFrame:
    """Regular files directly in ``folder`` whose suffix matches in any case.

    Size is not checked; files in subfolders are not read.
    """
    path = F.col("path")
    return listing.where(
        ~F.col("is_dir") & directly_in(path, folder) & F.lower(path).endswith(suffix.lower())
    ).select("path", "size_bytes")


def _below(path: Column, prefix: str) -> Column:
    prefix = _folder(prefix)
    return path.startswith(prefix) & (F.length(path) > len(prefix))


def lake_objects(listing: DataFrame, prefix: str) -> DataFrame:
    """Regular files at any depth below ``prefix`` that can be read (size above zero)."""
    objects = listing.where(~F.col("is_dir") & _below(F.col("path"), prefix))
    return objects.where(F.col("size_bytes") > 0).select("path", "size_bytes")


def corrupt_lake_objects(listing: DataFrame, prefix: str) -> DataFrame:
    """Regular files below ``prefix`` that a read would skip: empty or of unknown size."""
    objects = listing.where(~F.col("is_dir") & _below(F.col("path"), prefix))
    return objects.where(F.coalesce(F.col("size_bytes") <= 0, F.lit(True))).select("path", "size_bytes")


def log_corrupt_objects(listing: DataFrame, prefix: str) -> int:
    """Count the corrupt objects below ``prefix`` and log them; returns the count."""
    n = corrupt_lake_objects(listing, prefix).count()
    if n:
        log.warning("skipping %d corrupt object(s) below %s", n, prefix)
    return n


def base_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def extract_name_pattern(prefix: str = EXTRACT_PREFIX, suffix: str = EXTRACT_SUFFIX) -> str:
    """Case-insensitive regular expression of a monthly extract file name."""
    return "(?i)^" + prefix.replace(".", r"\.") + r"\d{4}-\d{2}" + suffix.replace(".", r"\.") + "$"


def unpublished_extracts(listing: DataFrame, landing: str, lake: str) -> DataFrame:
    """Landed monthly extracts with no readable copy anywhere below the lake prefix.

    File names compare case-insensitively. A left anti join on the lower
    name: both sides are listings, so neither is collected.
    """
    pattern = extract_name_pattern()
    landed = listing.where(~F.col("is_dir") & directly_in(F.col("path"), landing)).where(
        base_name(F.col("path")).rlike(pattern)
    ).select("path", F.lower(base_name(F.col("path"))).alias("name"))
    published = lake_objects(listing, lake).select(F.lower(base_name(F.col("path"))).alias("name")).distinct()
    missing = landed.join(published, "name", "left_anti")
    return missing.select("path", file_month(F.lower(F.col("name"))).alias("month"))
