"""Phrases whose words stand together more often than chance would have it, from a weighted de Bruijn graph.

Its edges are the longest phrases, of up to five words: one begins at every
word of a text. An edge leads from its first words to its last ones, so edges
overlap, and a shorter phrase occurs as often as edges flow through it, plus
the times that a piece of text ends within it. Where all that flows through
a phrase takes a single edge, the path is compacted: the longer phrase stands
for the shorter one.

A phrase can't occur more often than its words. Words are counted first, and
edges are cut where a word is too rare. The rest have numbers, the most frequent
ones the smallest. Edges are sorted by these numbers, so all that flow through
a phrase follow one another, and one pass counts phrases of every size. There is at
most one edge for each word of text, however many phrases are frequent.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.workspace import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST = 5
MIN_TIMES = 100
MOST_PHRASES = 2000
NO_LANGUAGE = "und"
# Characters of text whose words are in memory at a time, and distinct words counted before they are handed on.
SLICE = 4_000_000
MOST_HELD = 500_000
# Words of text whose edges one task sorts.
WORDS_A_TASK = 2_000_000

# A text's pieces end at these characters.
PIECE_END = re.compile(r"[.,;:!?\x0A-\x0D]")
# ASCII letters in lower case, a full stop for every end of a piece, blanks between words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 46 if PIECE_END.match(chr(c)) else c for c in range(256))


def slices(batches, most: int = SLICE) -> Iterator[tuple[str, list[str]]]:
    """(language, texts) of Arrow batches, about ``most`` characters at a time; longer texts are cut between pieces."""
    for batch in batches:
        waiting: dict[str, list[str]] = defaultdict(list)
        sizes: Counter[str] = Counter()
        for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text"))):
            low = 0
            while low < len(text or ""):
                end = PIECE_END.search(text, low + most)
                high = end.end() if end else len(text)
                waiting[lang].append(text[low:high])
                sizes[lang] += high - low
                low = high
                if sizes[lang] >= most:
                    yield lang, waiting.pop(lang)
                    del sizes[lang]
        yield from waiting.items()


def split_words(texts: Iterable[str]) -> list[bytes]:
    """All words in order, with ``b"."`` wherever a piece ends."""
    return "\n".join(texts).encode().translate(_PLAIN).replace(b".", b" . ").split()


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, phrase, times) of every single word of ``texts`` (lang, text)."""

    def count(batches):
        import pyarrow as pa

        def rows(counts):
            found = [(lang, word.decode(), n) for lang, words in counts.items() for word, n in words.items() if word != b"."]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, (pa.string(), pa.string(), pa.int64()))],
                ["lang", "phrase", "times"],
            )

        counts: dict[str, Counter[bytes]] = defaultdict(Counter)
        for lang, some in slices(batches):
            counts[lang].update(split_words(some))
            if sum(map(len, counts.values())) > MOST_HELD:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    counted = texts.mapInArrow(count, "lang string, phrase string, times long")
    return counted.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def vocabulary(usual: DataFrame):
    """Arrow array of ``language word`` for the words of ``usual`` (lang, phrase, times), most frequent first.

    A word's place in it is its number. At 100 occurrences or more each, these
    are few beside the text.
    """
    names = usual.orderBy(F.desc("times")).select(F.concat_ws(" ", "lang", "phrase").alias("name"))
    return names.toArrow().column("name").combine_chunks()


def edges(texts: DataFrame, known, longest: int) -> DataFrame:
    """(words_0, words_1, ..., times): from every word on, the longest phrase of 2 to ``longest`` words that are all ``known``.

    A column holds two words, each as its number in ``known`` plus one, or 0 after the phrase's end.
    """
    columns = [f"words_{i}" for i in range((longest + 1) // 2)]

    def count(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for lang, some in slices(batches):
            words = split_words(some)
            place = {w: i for i, w in enumerate(dict.fromkeys(words))}
            numbers = pc.index_in(pa.array([f"{lang} {w.decode()}" for w in place], known.type), known).fill_null(-1).to_numpy() + 1
            ids = np.zeros(len(words) + 2 * len(columns), dtype=np.int64)
            ids[:len(words)] = numbers[np.fromiter(map(place.__getitem__, words), np.int64, len(words))]
            at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
            gram = [ids[at], ids[at + 1]]
            for k in range(2, 2 * len(columns)):
                gram.append(np.where(gram[-1] > 0, ids[at + k], 0) if k < longest else np.zeros_like(at))
            packed = [first << 32 | second for first, second in zip(gram[::2], gram[1::2])]
            order = np.lexsort(packed[::-1])
            packed = [column[order] for column in packed]
            new = np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in packed], axis=0))[:len(at)])
            times = np.diff(new, append=len(at))
            yield pa.RecordBatch.from_arrays([pa.array(c[new]) for c in packed] + [pa.array(times.astype(np.int64))], [*columns, "times"])

    return texts.mapInArrow(count, ", ".join(f"{c} long" for c in [*columns, "times"]))


def phrase_counts(graph: DataFrame, known, longest: int, min_times: int, tasks: int) -> DataFrame:
    """(lang, phrase, size, times) of all phrases of two words or more that occur ``min_times`` or more.

    A phrase's count is the flow of the edges that begin with it. Sorted edges
    come in batches; only the first and the last phrase of a batch can go
    on in another one, so these are kept, however rare, and added up.
    """
    columns = graph.columns[:-1]

    def count(batches):
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            *packed, times = (c.to_numpy() for c in batch.columns)
            ids = np.stack([half for c in packed for half in (c >> 32, c & 0xFFFFFFFF)], axis=1)
            new = np.logical_or.accumulate(ids[1:] != ids[:-1], axis=1)
            found = []
            for size in range(2, longest + 1):
                first = np.append(0, np.flatnonzero(new[:, size - 1]) + 1)
                flow = np.add.reduceat(times, first)
                kept = flow >= min_times
                kept[[0, -1]] = True
                kept &= ids[first, size - 1] > 0
                names = [name.rpartition(" ") for name in known.take(pa.array(ids[first[kept], :size].ravel() - 1)).to_pylist()]
                for i, n in enumerate(flow[kept].tolist()):
                    words = names[i * size:(i + 1) * size]
                    found.append((words[0][0], " ".join(word for _, _, word in words), size, n))
            types = {"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "times": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, types.values())], list(types))

    in_order = graph.repartitionByRange(tasks, *columns).sortWithinPartitions(*columns)
    counted = in_order.mapInArrow(count, "lang string, phrase string, size int, times long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times")).where(F.col("times") >= min_times)


def compacted(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that occur only within a single longer one.

    A phrase that occurs as often as a longer one around it also occurs as
    often as one with just one more word, so only these are compared.
    """
    longer = phrases.where("size > 2")
    without_last, without_first = F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")
    within = reduce(DataFrame.unionAll, [longer.select("lang", part.alias("phrase"), "times") for part in (without_last, without_first)])
    return phrases.join(within, ["lang", "phrase", "times"], "left_anti")


def collocations(
    docs: DataFrame, longest: int = LONGEST, min_times: int = MIN_TIMES, most: int = MOST_PHRASES,
    text_column: str = "text", lang_column: str = "lang",
) -> DataFrame:
    """Each language's ``most`` phrases whose parts occur together most surprisingly often.

    Columns: lang (``und`` if null), rank (from 1), phrase, a, l, r, n, score.
    ``a`` counts the phrase, ``n`` all words of the language. Of the ways to cut
    the phrase in two, the one with the lowest score counts, the earliest of
    equal ones; ``l`` and ``r`` count its parts and the score is 1000 a n / (l r),
    rounded down. Equal scores are ordered by count, then by phrase. Phrases of 2 to
    ``longest`` words take part that occur ``min_times`` or more and not only
    within one longer phrase. Repeated rows count each time; null and empty
    texts have no words, and an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"))
    words = stage(word_counts(texts), "word-counts")
    usual = words.where(F.col("times") >= min_times)
    names = vocabulary(usual)
    tasks = (words.agg(F.sum("times")).first()[0] or 0) // WORDS_A_TASK + 1
    phrases = stage(phrase_counts(edges(texts, names, longest), names, longest, min_times, tasks), "frequent-phrases")

    known = usual.unionAll(phrases.select("lang", "phrase", "times"))
    parts = [known.select("lang", F.col("phrase").alias(part), F.col("times").alias(count)) for part, count in (("first", "l"), ("rest", "r"))]
    cuts = (
        compacted(phrases).withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - size)"))
    )
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    # Products take up to 38 digits.
    score = F.expr("(1000 * cast(times as decimal(18, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (
        cuts.join(parts[0], ["lang", "first"]).join(parts[1], ["lang", "rest"]).join(sizes, "lang")
        .groupBy("lang", "phrase", F.col("times").alias("a"), "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score").withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
