"""Correcting the facts and the raw table when the origin republishes an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.conform import conformed, facts_of_complete, filter_complete_trips, type_columns
from starmart.plans.mart import PARTITION, Mart, in_months, with_pickup_month
from starmart.plans.raw_load import FILE_COLUMN, read_raw, replace_file
from starmart.plans.workspace import stage
from starmart.sources.extracts import union_extracts
from starmart.spec import FACT_TABLE, KEY, MART_COLUMNS


def _complete(raw: DataFrame) -> DataFrame:
    return type_columns(filter_complete_trips(conformed(raw)), KEY)


def replace_extract(mart: Mart, path: str, name: str, edition: DataFrame) -> None:
    """Put ``edition`` in the place of the extract ``name`` in the raw table at ``path``, and correct the facts.

    A fact can change only if its key is in the old or the new edition. The
    facts of these keys are built again from all raw rows that have them, so
    that the next arrival takes over where a row is gone, from whatever file.
    Only the pickup months they lie in are written anew. The old edition is
    replaced last: if the job is interrupted, running it again completes it,
    and replacing twice by the same edition changes nothing.
    """
    raw = read_raw(mart.spark, path)
    same = F.col(FILE_COLUMN) == name
    both = _complete(raw.where(same)).select(*KEY).unionAll(_complete(edition).select(*KEY))
    keys = stage(both.distinct(), "republished-keys")
    months = [r[0] for r in with_pickup_month(keys).select(PARTITION).distinct().collect()]
    now = _complete(in_months(union_extracts([raw.where(~same), edition]), months))
    facts = facts_of_complete(now.join(keys, list(KEY), "left_semi"))
    others = mart.table(FACT_TABLE, months).join(keys, list(KEY), "left_anti")
    corrected = stage(with_pickup_month(others.select(*MART_COLUMNS).unionAll(facts)), "corrected-facts")
    mart.replace_months(months, corrected)
    replace_file(mart.spark, path, name, edition)
