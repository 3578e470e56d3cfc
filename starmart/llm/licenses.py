"""Licence notices in texts, found through a positional index of their rarest words.

Each licence template is filed under its words that are rarest in the corpus,
with their positions. A text looks up its own occurrences of these words; the
difference of the two positions says where the template would start in the
text. There the rest of the template is compared word by word, and a notice
counts only if one of the template's key phrases stands at its place. Where
templates overlap, the best match counts.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Short names of licences: every place where the words stand together counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Creative Commons licences by the name that follows "Creative Commons", and the versions of them.
CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives", "by-nc": "attribution noncommercial",
    "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives",
}
VERSIONS = ("4 0", "3 0", "2 5", "2 0", "1 0")

# (label, key phrase, opening words of the notice), as words of letters and digits.
NOTICES = (
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("apache", "apache license",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("mpl", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "permission to use copy modify and distribute this software",
     "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("boost", "distributed under the boost software license", "distributed under the boost software license version 1 0"),
    ("boost", "boost software license version 1 0",
     "boost software license version 1 0 august 17th 2003 permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("zlib", "this software is provided as is without any express or implied warranty",
     "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain"),
    ("cc0", "cc0 1 0 universal", "creative commons cc0 1 0 universal public domain dedication"),
    ("cc0", "dedicated to the public domain under cc0", "this work is dedicated to the public domain under cc0 1 0"),
    ("epl", "eclipse public license",
     "this program and the accompanying materials are made available under the terms of the eclipse public license"),
)
# (label, key phrases that begin at the same word, opening words of the notice)
TEMPLATES = (
    *((label, (key,), text) for label, key, text in NOTICES),
    *((f"cc-{code}", tuple(f"creative commons {name} {v}" for v in VERSIONS),
       f"this work is licensed under a creative commons {name} 4 0 international license") for code, name in CREATIVE_COMMONS.items()),
    *((f"cc-{code}", tuple(f"cc {code} {v}" for v in VERSIONS), f"licensed under cc {code} 4 0") for code in CREATIVE_COMMONS),
)
# Words of each template that are filed in the index.
RARE_WORDS = 4
# Least share of a template's words that stand at their places in a notice.
MIN_SHARE = 0.6

# ASCII letters in lower case; every other ASCII character but digits separates words.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(_WORDS).split()


def vocabulary() -> frozenset[bytes]:
    return frozenset(split_words(" ".join([*PHRASES, *(words for _, _, words in TEMPLATES)])))


def rarity(docs: DataFrame, text_column: str = "text") -> dict[bytes, float]:
    """Inverse document frequency, over all rows, of every word of the phrases and templates."""
    words = vocabulary()

    def count(batches):
        import pyarrow as pa

        total, found = 0, dict.fromkeys(words, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += 1
                for word in words.intersection(split_words(text or "")):
                    found[word] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *(w.decode() for w in found)], pa.string()), pa.array([total, *found.values()], pa.int64())], ["word", "texts"]
        )

    counted = docs.select(text_column).mapInArrow(count, "word string, texts long").groupBy("word").agg(F.sum("texts")).collect()
    texts = dict(map(tuple, counted))
    total = texts.pop(None, 0)
    return {w: math.log((1 + total) / (1 + texts.get(w.decode(), 0))) for w in words}


class Index:
    """Phrases and templates filed under their rarest words."""

    def __init__(self, idf: dict[bytes, float]):
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)  # word -> (template, position)
        self.anchors: dict[bytes, list[tuple[int, list[bytes], str]]] = defaultdict(list)  # word -> (position, phrase, label)

        def rank(word: bytes) -> tuple[float, bytes]:
            return -idf[word], word

        for phrase, label in PHRASES.items():
            words = split_words(phrase)
            anchor = min(words, key=rank)
            self.anchors[anchor].append((words.index(anchor), words, label))
        self.templates = []
        for number, (label, keys, text) in enumerate(TEMPLATES):
            words, keys = split_words(text), [split_words(k) for k in keys]
            at = next(i for i in range(len(words)) if words[i:i + len(keys[0])] == keys[0])
            self.templates.append((label, words, at, keys))
            rare = sorted(set(words), key=rank)[:RARE_WORDS]
            for position, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((number, position))

    def scan(self, words: list[bytes]) -> dict:
        """What a text of these words holds: places of phrases, labels, and the best template's share."""
        places, base, notices, score = [], set(), [], 0.0
        starts: dict[tuple[int, int], int] = defaultdict(int)
        for at, word in enumerate(words):
            if word in self.anchors:
                for position, phrase, label in self.anchors[word]:
                    if at >= position and words[at - position:at - position + len(phrase)] == phrase:
                        places.append(at - position)
                        base.add(label)
            if word in self.postings:
                for template, position in self.postings[word]:
                    starts[template, at - position] += 1
        for (template, start), votes in starts.items():
            label, expected, at, keys = self.templates[template]
            if votes < 2 or start + at < 0 or not any(words[start + at:start + at + len(k)] == k for k in keys):
                continue
            there = words[max(start, 0):start + len(expected)]
            share = sum(map(bytes.__eq__, there, expected[max(-start, 0):])) / len(expected)
            score = max(score, share)
            if share >= MIN_SHARE:
                notices.append((start, start + len(expected), share, label))
        labels, best = set(), None
        for notice in sorted(notices):  # runs of overlapping notices, one after another
            if best and notice[0] >= end:
                labels.add(best[3])
                best = None
            end = max(end, notice[1]) if best else notice[1]
            best = max(best or notice, notice, key=lambda n: (n[2], n[1] - n[0]))
        if best:
            labels.add(best[3])
        return {
            "n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
            "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | labels)), "score": 1.0 if base else score,
        }


def scanned(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence findings of every row's whole text; a null text has no words.

    Columns: ``id_column``, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (where the first and last of them start,
    in words from 0, else null), ``base_labels`` (theirs), ``labels`` (also
    those of notices), ``score`` (share of the best matching notice; 1 with
    a phrase). Repeated rows each have a row, and an empty table gives an empty one.
    """
    idf = rarity(docs, text_column)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    found = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan(batches):
        import pyarrow as pa

        index = Index(idf)
        types = {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}
        columns = [c.split() for c in found.split(", ")]
        for batch in batches:
            rows = [index.scan(split_words(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([r[c] for r in rows], types[kind]) for c, kind in columns)],
                ["id", *(c for c, _ in columns)],
            )

    return source.mapInArrow(scan, f"id {id_type}, {found}").withColumnRenamed("id", id_column)
