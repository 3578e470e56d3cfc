"""BPE encoding and packing against the tokenizer libraries themselves. All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
import tokenizers

from starmart.llm import bpe, packing

TEXTS = [
    None, "", " ", "  two  spaces ", "it's 12 o'clock\n\n\n at last", "word " * 300, "x" * 500, "a\t b\r\n c  d \n",
    "größer 東京 \U0001f600 " * 40, "tail   ", "<|endoftext|> is plain text", "no-break" + " \n" * 50 + "end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "other"), (5, "same id, other text", "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def ranks(name):
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("chunk", [40, bpe.CHUNK])
def test_encoding_equals_the_library_and_decodes_to_the_text(docs, chunk):
    data = ranks("byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=bpe.parse_ranks(data), special_tokens={})
    found = bpe.decode(bpe.encode(docs, data, chunk=chunk, overlap=8), data).collect()
    expected = [(r.doc_id, encoding.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect()]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_packing_is_whole_gapless_and_close_to_the_bound(spark, docs):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = packing.packed_documents(docs, ranks("byte_bpe_50k.tiktoken"), capacity=64).toPandas()
    for doc_id, text in enumerate(TEXTS):
        if doc_id == 5:
            continue
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        pieces = rows[rows.doc_id == doc_id].sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length.iloc[1:] == 64).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
    ordered = rows.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length
    assert (filled.cumsum() - ordered.length == ordered.offset).all() and filled.sum().max() <= 64
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) + 1
    assert packing.packed_documents(docs.limit(0), ranks("byte_bpe_50k.tiktoken")).count() == 0


def test_plan_gives_every_piece_a_slot_of_its_own():
    rng = np.random.default_rng(1)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 60), rng.integers(1, 500, 60))}
    used = {}
    plan = packing.plan_slots(counts, 100)
    for length, count in counts.items():
        steps = plan[plan[:, 0] == length]
        for rank in range(count):
            _, first, each, sequence, offset = steps[np.searchsorted(steps[:, 1], rank, side="right") - 1]
            nth = rank - first
            used.setdefault(sequence + nth // each, []).append((offset + nth % each * length, length))
    for slots in used.values():
        slots.sort()
        assert [a for a, _ in slots] == [sum(n for _, n in slots[:i]) for i in range(len(slots))]
        assert sum(n for _, n in slots) <= 100
