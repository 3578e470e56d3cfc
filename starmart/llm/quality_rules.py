"""Quality rules that compare a text's letters and common words with the usual ones of each language.

Two histograms describe a text: how its characters divide into classes, and
how its words divide into common function words and all others. The corpus
itself gives each language's reference histograms. A text far from its
language's reference, by Jensen-Shannon distance, is no running prose but a
word list, text full of symbols, or one word over and over.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_profile import CLASSES, COUNTS, N_COMMON, Profiler, matrix, profiles
from starmart.plans.workspace import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shorter texts fail, and so do those with more than this share of their words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Largest distances (0: same, 1: nothing in common) of a kept text from its language.
MAX_CLASS_DISTANCE = 0.3
MAX_COMMON_DISTANCE = 0.35
# Common words of a shorter text are too few to judge by.
MIN_WORDS_FOR_COMMON = 100

RESULTS = ("base_failed", "class_distance", "common_distance", "kept")
REFERENCE = ("usual_classes", "usual_common")


def failed(n_words, n_repeat_words):
    """Whether the base rules reject texts of so many words; for columns as for arrays."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def references(profiled: DataFrame) -> DataFrame:
    """A row for each ``lang`` with the summed histograms of its texts that pass the base rules, and one without a language for all texts.

    The row for all has no common words: there is no usual share of them across languages.
    """
    widths = dict(zip(REFERENCE, (len(CLASSES), N_COMMON + 1)))

    def summed(of: dict[str, str]) -> list[Column]:
        return [F.array(*(F.sum(F.col(of[usual])[i]) for i in range(n))).alias(usual) for usual, n in widths.items()]

    passing = profiled.where(~failed(F.col("n_words"), F.col("n_repeat_words"))).withColumn("lang", F.col("lang").cast("string"))
    each = stage(passing.groupBy("lang").agg(*summed(dict(zip(REFERENCE, ("classes", "common"))))), "language-histograms")
    overall = each.agg(*summed({usual: usual for usual in REFERENCE}))
    overall = overall.select(F.lit(None).cast("string").alias("lang"), REFERENCE[0], F.lit(None).cast("array<long>").alias(REFERENCE[1]))
    return stage(each.where("lang is not null").unionAll(overall), "language-references")


def with_reference(rows: DataFrame, known: DataFrame, lang: Column) -> DataFrame:
    """``rows`` with the reference of their language, or that of all texts where their language has none."""
    own = known.where("lang is not null").select(F.col("lang").alias("_lang"), *(F.col(c).alias(f"_{c}") for c in REFERENCE))
    overall = known.where("lang is null").first()
    usual = F.coalesce(f"_{REFERENCE[0]}", F.lit(overall[REFERENCE[0]]).cast("array<long>"))
    joined = rows.join(own, lang.cast("string") == own._lang, "left")
    return joined.withColumns({REFERENCE[0]: usual, REFERENCE[1]: F.col(f"_{REFERENCE[1]}")}).drop("_lang", *(f"_{c}" for c in REFERENCE))


def distances(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row from the same row of ``usual``; 0 if either is empty."""
    totals = counts.sum(axis=1, keepdims=True), usual.sum(axis=1, keepdims=True)
    p, q = counts / np.maximum(totals[0], 1), usual / np.maximum(totals[1], 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.where((totals[0] > 0) & (totals[1] > 0), np.sqrt(np.maximum(parts.sum(axis=1, keepdims=True) / 2, 0)), 0.0)[:, 0]


def usual_counts(column, width: int) -> np.ndarray:
    """A reference column as a matrix; null is a row of zeros."""
    rows = np.zeros((len(column), width))
    there = column.is_valid().to_numpy(zero_copy_only=False)
    if there.any():
        rows[there] = column.drop_null().flatten().fill_null(0).to_numpy().reshape(-1, width)
    return rows


def verdicts(counts: np.ndarray, classes: np.ndarray, common: np.ndarray, batch):
    """(base_failed, class distance, common-word distance, kept) of profiled texts; ``batch`` has their references."""
    n_words = counts[:, COUNTS.index("n_words")]
    short = failed(n_words, counts[:, COUNTS.index("n_repeat_words")])
    by_class, by_word = (distances(c, usual_counts(batch.column(r), c.shape[1])) for c, r in zip((classes, common), REFERENCE))
    unusual = (by_class > MAX_CLASS_DISTANCE) | (n_words >= MIN_WORDS_FOR_COMMON) & (by_word > MAX_COMMON_DISTANCE)
    return short, by_class, by_word, ~short & ~unusual


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Counts and verdict of every row's whole text.

    Columns: ``id_column``, ``COUNTS``, ``base_failed``, ``class_distance``,
    ``common_distance``, ``kept``. A null or empty text has no words and
    fails. A text is compared with the texts of its own language. One without a
    language, or whose language has no text that passes the base rules, is compared with all texts by its characters and
    not at all by its common words. Repeated rows are each judged and count
    each time; an empty table gives an empty one.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    profiled = stage(profiles(source, "id", "text", "lang"), "text-profiles")

    def judge(batches):
        import pyarrow as pa

        for batch in batches:
            if len(batch):
                counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
                found = verdicts(counts, *(matrix(batch.column(c)) for c in ("classes", "common")), batch)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("id", *COUNTS)), *map(pa.array, found)], ["id", *COUNTS, *RESULTS]
                )

    results = dict(zip(RESULTS, (F.lit(True), F.lit(0.0), F.lit(0.0), F.lit(True))))
    schema = profiled.select("id", *COUNTS).withColumns(results).schema
    compared = with_reference(profiled, references(profiled), F.col("lang")).drop("lang")
    return compared.mapInArrow(judge, schema).withColumnRenamed("id", id_column)


def kept_documents(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Texts are read twice, for the references and for the verdicts, so that they are not stored with their profiles.
    """
    known = references(profiles(docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")), "lang", "text").withColumnRenamed("id", "lang"))
    # Rows travel as one column, so that no name of theirs meets those of the references.
    rows = docs.select(F.struct("*").alias("row"), F.col(lang_column).alias("lang"))

    def keep(batches):
        import pyarrow as pa

        profiler = Profiler()
        for batch in batches:
            if len(batch):
                whole = pa.RecordBatch.from_struct_array(batch.column("row"))
                kept = verdicts(*profiler.profile_all(whole.column(text_column).to_pylist()), batch)[3]
                yield whole.filter(pa.array(kept))

    return with_reference(rows, known, F.col("lang")).mapInArrow(keep, docs.schema)
