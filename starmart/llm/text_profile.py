"""Counts that describe a text: its words, symbols, repeats, character classes and common words.

Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass "
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont "
    "el y los del las por con una su para es al lo como más o pero sus"
)
N_COMMON = len(set(COMMON_WORDS.split()))
SYMBOLS = "#*$%&|<>"
MARKS = ".,;:?'\"()-"
CLASSES = ("lower", "upper", "letter", "digit", "space", "mark", "symbol", "other")

# The whole numbers counted for every text, in order, before the two histograms.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_most_common")

# Words a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 400_000


def character_class(char: str) -> int:
    """Index in ``CLASSES``."""
    tests = (char.islower(), char.isupper(), char.isalpha(), char.isdigit(), char.isspace(), char in MARKS, char in SYMBOLS)
    return tests.index(True) if True in tests else len(tests)


class Ranks(dict):
    """Raw word -> number of the common word it is, else ``N_COMMON``; remembers the words met."""

    common = {w.encode(): i for i, w in enumerate(dict.fromkeys(COMMON_WORDS.split()))}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        rank = self[word] = self.common.get(word.strip(b".,;:?!").lower(), N_COMMON)
        return rank


class Profiler:
    """Profiles texts, remembering the class of each character it has met."""

    def __init__(self):
        self.ranks = Ranks()
        self.known = np.full(0x110000, 255, dtype=np.uint8)

    def classes(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        found = self.known[codes]
        for code in np.unique(codes[found == 255]).tolist():
            self.known[code] = character_class(chr(code))
            found = None
        return np.bincount(self.known[codes] if found is None else found, minlength=len(CLASSES))

    def profile(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """(``COUNTS``, characters per class, words per common word and, last, all others)."""
        raw = text.encode()
        words = raw.split()
        classes = self.classes(text)
        lines = [line for line in raw.split(b"\n") if line.strip()]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        order = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
        times = np.bincount(order, minlength=len(distinct))
        rank = np.fromiter(map(self.ranks.__getitem__, distinct), np.int64, len(distinct))
        common = np.bincount(rank, weights=times, minlength=N_COMMON + 1).astype(np.int64)
        counts = [
            len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")), int(classes[CLASSES.index("symbol")]),
            len(lines) - len(set(lines)), repeated_words(order, len(distinct)), len(distinct), int(times.max(initial=0)),
        ]
        return counts, classes, common

    def profile_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Profiles of many texts, a row each."""
        parts = zip(*(self.profile(t or "") for t in texts)) if texts else ([], [], [])
        widths = len(COUNTS), len(CLASSES), N_COMMON + 1
        return tuple(np.array(list(p), dtype=np.int64).reshape(-1, w) for p, w in zip(parts, widths))


def repeated_words(order: np.ndarray, distinct: int) -> int:
    """Words inside a three-word window that occurs twice or more; words are given by number, below ``distinct``."""
    if len(order) < 4:
        return 0
    pairs = order[:-1] * distinct + order[1:]
    if distinct >= 1 << 20:  # three numbers no longer fit 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + order[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    repeated = np.isin(windows, again)
    covered = np.zeros(len(order), dtype=bool)
    for shift in range(3):
        covered[shift:len(order) - 2 + shift] |= repeated
    return int(covered.sum())


def profiles(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *others: str) -> DataFrame:
    """``id``, the ``others``, ``COUNTS`` and both histograms of every row's whole text; a null text is an empty one."""
    source = docs.select(F.col(id_column).alias("id"), *others, F.col(text_column).alias("_text"))
    kept = source.drop("_text")
    names = kept.columns

    def measure(batches):
        import pyarrow as pa

        profiler = Profiler()
        for batch in batches:
            counts, classes, common = profiler.profile_all(batch.column("_text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *map(pa.array, counts.T), *map(lists, (classes, common))],
                [*names, *COUNTS, "classes", "common"],
            )

    measures = {c: F.lit(0).cast("long") for c in COUNTS} | {c: F.lit(None).cast("array<long>") for c in ("classes", "common")}
    return source.mapInArrow(measure, kept.withColumns(measures).schema)


def lists(rows: np.ndarray):
    """Rows of a matrix as an Arrow column of lists."""
    import pyarrow as pa

    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))


def matrix(column) -> np.ndarray:
    """The reverse of ``lists``, for an Arrow column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))
