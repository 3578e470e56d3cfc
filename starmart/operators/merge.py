"""Insert-if-absent merges: a stored row never changes, new keys are appended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.spec import KEY


def absent_rows(batch: DataFrame, target: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Batch rows whose key is not yet in ``target``.

    The target's keys are made distinct first: the partial aggregate
    collapses repeated keys before the shuffle, and its output is already
    hash-partitioned on the key, so the anti join adds no exchange of its
    own on that side. Narrow ``target`` to the partitions the batch can
    touch before calling this.
    """
    key = list(key)
    return batch.join(target.select(*key).distinct(), key, "left_anti")
