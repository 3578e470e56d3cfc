"""The stored star schema: create it, insert into it, load it with key checks.

Tables are Parquet files registered in the session catalog under one
namespace. The fact table and the time dimension, the two tables that grow
with time, are partitioned by ``pickup_month``, derived from each row's
pickup time (never from the file name), so a load or merge reads only the
months its batch touches; the partition column is dropped when they are
read back.

Parquet tables enforce no key, and several tables cannot change in one
transaction. ``load`` therefore stages the new rows once (written to the
shared folder, so the checks and the writes read the same rows without
recomputing them), checks every primary and foreign key against stored
plus staged rows, and writes only when nothing is violated: dimensions
first, then the fact. A crash during the writes leaves a partial load that
a rerun completes, since every write skips keys already stored. One writer
at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.months import month_text
from starmart.operators.conform import conformed, filter_complete_trips, first_of_complete, type_columns
from starmart.operators.dimensions import all_dimensions, dimension_members, distinct_codes
from starmart.operators.integrity import integrity_summary
from starmart.operators.merge import absent_rows
from starmart.plans.workspace import fresh_location, fresh_name, remove_staged, stage
from starmart.spec import DIMENSIONS, FACT_TABLE, KEY, MART_COLUMNS, MART_TABLES, MEASURES, mart_schema

PARTITION = "pickup_month"
# Tables partitioned by the pickup month of their rows: both grow with time.
MONTHLY_TABLES = (FACT_TABLE, "dim_time")
T = TypeVar("T")


def run_together(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions as concurrent jobs; returns each result by name.

    Small jobs are bound by scheduling latency, not work, so submitting them
    together keeps the cluster busy; the scheduler shares executors among
    them. The first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def stored_dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions of conformed raw rows, read in two passes instead of five.

    The combinations of codes are written to the shared folder once, and four
    dimensions are built from them.
    """
    codes = stage(distinct_codes(rows), "codes")
    return all_dimensions(codes, skip=("dim_time",)) | {"dim_time": dimension_members(rows, "dim_time")}


class MartIntegrityError(ValueError):
    """A load was refused because a primary or foreign key would be violated."""


def with_pickup_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(PARTITION, month_text(F.col("pickup_datetime")))


def _pickup_month(raw: DataFrame) -> Column:
    lower = {c.lower(): c for c in raw.columns}
    return month_text(F.col(lower.get("tpep_pickup_datetime", lower.get("pickup_datetime"))))


def in_months(raw: DataFrame, months: list[str]) -> DataFrame:
    """Raw extract rows with a pickup in one of ``months``."""
    return raw.where(_pickup_month(raw).isin(months))


def pickup_months(raw: DataFrame) -> list[str]:
    """The distinct pickup months of raw extract rows, read from the pickup column alone.

    A superset of the months of their fact rows, found without building
    them. The list has one entry per calendar month present, so it stays
    small however many rows the batch holds.
    """
    months = raw.select(_pickup_month(raw).alias("m")).where("m IS NOT NULL").distinct()
    return [r[0] for r in months.collect()]


def insert_select(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing catalog table, matching columns by name."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.insertInto(table)


@dataclass
class Mart:
    """A star schema stored as Parquet tables under ``location``, named ``database.table``."""

    spark: SparkSession
    database: str
    location: str

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def create(self, if_not_exists: bool = False) -> "Mart":
        """Create the namespace and the six empty tables; fail if one exists unless asked not to."""
        guard = "IF NOT EXISTS " if if_not_exists else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")
        for table in MART_TABLES:
            cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in mart_schema(table).fields)
            part = ""
            if table in MONTHLY_TABLES:
                cols += f", {PARTITION} string"
                part = f" PARTITIONED BY ({PARTITION})"
            self.spark.sql(
                f"CREATE TABLE {guard}{self.name(table)} ({cols}) USING parquet{part} "
                f"LOCATION '{self.location}/{table}'"
            )
        return self

    def _read(self, table: str) -> DataFrame:
        # Another session (a streaming query's) may have appended files
        # since this session last listed the table.
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def table(self, table: str, months: list[str] | None = None) -> DataFrame:
        """A mart table as stored, without the partition column of monthly tables.

        With ``months``, a monthly table is read only for those pickup
        months: the filter on its partition column prunes the scan.
        """
        df = self._read(table)
        if table not in MONTHLY_TABLES:
            return df
        if months is not None:
            df = df.where(F.col(PARTITION).isin(months))
        return df.drop(PARTITION)

    def stored_fact(self) -> DataFrame:
        """The fact table with its partition column, for month-pruned merges."""
        return self._read(FACT_TABLE)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a mart table by column name, adding the month of monthly tables."""
        if table in MONTHLY_TABLES:
            rows = with_pickup_month(rows.select(*mart_schema(table).fieldNames()))
        insert_select(rows, self.name(table))

    def append_fact(self, fact: DataFrame) -> None:
        self.append(FACT_TABLE, fact)

    def replace_month(self, month: str, facts: DataFrame) -> None:
        """Write one pickup month of the fact table anew from the rows of ``facts`` in that month, perhaps none."""
        columns = ", ".join(MART_COLUMNS)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name(FACT_TABLE)} PARTITION ({PARTITION} = '{month}') ({columns}) "
            f"SELECT {columns} FROM {{facts}} WHERE {PARTITION} = '{month}'", facts=facts,
        )

    def replace_months(self, months: list[str], facts: DataFrame) -> None:
        """Write the given pickup months of the fact table anew from ``facts``, a stored table with the month of each row.

        All months with rows are written in one pass; those without any are emptied.
        """
        written = facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION)
        written.parquet(f"{self.location}/{FACT_TABLE}")
        self.spark.catalog.recoverPartitions(self.name(FACT_TABLE))
        left = {r[0] for r in facts.select(PARTITION).distinct().collect()}
        for month in set(months) - left:
            self.replace_month(month, facts)

    def new_fact_rows(self, fact: DataFrame, months: list[str] | None = None) -> DataFrame:
        """Fact rows whose key is not stored yet, reading only the months they touch.

        ``months`` lists the pickup months the batch can hold (see
        ``pickup_months``); the stored table is filtered on its partition
        column with that list, so its scan skips every other month. Without
        it the months are taken from ``fact`` itself.
        """
        batch = with_pickup_month(fact.select(*MART_COLUMNS))
        if months is None:
            months = [r[0] for r in batch.select(PARTITION).distinct().collect()]
        stored = self.stored_fact().where(F.col(PARTITION).isin(months))
        return absent_rows(batch, stored, KEY).select(*MART_COLUMNS)

    def merge_facts(self, fact: DataFrame, months: list[str] | None = None) -> int:
        """Append the fact rows whose key is not stored yet; returns how many.

        Stored rows never change, and merging the same rows again adds
        nothing, so a retried merge is harmless. The count is observed
        during the write itself, without a second pass.
        """
        seen = Observation(f"merge_{uuid.uuid4().hex}")
        self.append_fact(self.new_fact_rows(fact, months).observe(seen, F.count(F.lit(1)).alias("rows")))
        return int(seen.get["rows"])

    def load(self, raw: DataFrame) -> DataFrame:
        """Load dimensions and facts of raw extract rows; returns rows added per table.

        Checks before any write: every new key unique and non-null, no new key
        already stored, and every new fact row matching a stored or new member
        of all five dimensions. A violation raises ``MartIntegrityError`` and
        writes nothing.
        """
        rows = conformed(raw)
        months = pickup_months(raw)
        new_rows = {
            table: absent_rows(dim, self.table(table, months), DIMENSIONS[table][1])
            for table, dim in stored_dimensions(rows).items()
        }
        new_rows[FACT_TABLE] = self.new_fact_rows(first_of_complete(filter_complete_trips(rows)), months)
        folders = {t: fresh_location(self.spark, f"staged-{t}") for t in new_rows}
        try:
            staged = run_together(
                {t: (lambda df=df, t=t: stage(df, t, folders[t])) for t, df in new_rows.items()}
            )
            return self._check_and_write(staged, months)
        finally:
            for folder in folders.values():
                remove_staged(self.spark, folder)

    def _check_and_write(self, staged: dict[str, DataFrame], months: list[str]) -> DataFrame:
        """Check every key of the staged rows, then write dimensions before the fact.

        New fact rows only have pickups in ``months``, so the stored time
        members they can reference are read for those months alone. Their
        measures are staged as they came and become decimals in the write.
        """
        dims = {t: staged[t] for t in DIMENSIONS}
        members = {t: self.table(t, months).unionAll(staged[t]) for t in DIMENSIONS}
        checks = integrity_summary(dims, staged[FACT_TABLE], members).where("violations > 0").collect()
        if checks:
            found = ", ".join(f"{r['constraint_name']}: {r['violations']}" for r in checks)
            raise MartIntegrityError("load refused, nothing written: " + found)

        def write(table: str) -> int:
            seen = Observation(f"load_{table}_{uuid.uuid4().hex}")
            rows = staged[table].observe(seen, F.count(F.lit(1)).alias("rows"))
            self.append(table, type_columns(rows, MEASURES))
            return int(seen.get["rows"])

        counts = run_together({t: (lambda t=t: write(t)) for t in DIMENSIONS})
        counts[FACT_TABLE] = write(FACT_TABLE)
        added = [(t, counts[t]) for t in MART_TABLES]
        return self.spark.createDataFrame(added, "table_name string, rows_added long")


def new_mart(spark: SparkSession, label: str = "mart") -> Mart:
    """An empty mart in a fresh namespace below the shared root."""
    return Mart(spark, fresh_name(label), fresh_location(spark, label)).create()
