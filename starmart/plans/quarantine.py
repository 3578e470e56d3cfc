"""Quarantining the raw rows a fact load skips.

The fact load keeps only complete rows; the others are appended to a
quarantine table with the names of their missing columns, so they can be
inspected, repaired upstream and landed again instead of silently vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.conform import conformed
from starmart.operators.quality import rejected_rows


def quarantine_rejected(raw: DataFrame, path: str) -> DataFrame:
    """Append the incomplete rows of ``raw`` to the quarantine table at ``path``; returns that table.

    Each quarantined row keeps its ``source_file`` and ``row_index`` and
    lists its missing mart columns; complete rows never enter it.
    """
    rejected_rows(conformed(raw)).write.mode("append").parquet(path)
    return raw.sparkSession.read.parquet(path)
