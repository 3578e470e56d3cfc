"""Quality, licence, page and chat operators on small made-up rows."""

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import chat, html_text, licenses, quality_model, quality_rules
from starmart.llm.text_profile import COUNTS

PROSE = "The cat and the dog went to the house of the man, and it was not far from there to the river. "
TEXTS = [
    None, "", "a b c a b c", "one\n\none\n \ntwo one\n one", "x y x y x y x y", PROSE * 4, "*** $$$ ### " * 40,
    " ".join(f"tree{i} of the hill{i} and" for i in range(60)), "word joined \x1c apart", "wort " * 80,
]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    times = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if times[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_rule_counts_and_verdicts(spark):
    docs = spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], None, 0)], "doc_id long, text string, lang string, n_words int")
    rows = quality_rules.judged(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        counts = plain_counts(TEXTS[r.doc_id] or "")
        assert [r[c] for c in COUNTS[:5]] == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    kept = {r.doc_id for r in rows if r.kept}
    assert kept == {7}
    assert {r.doc_id for r in quality_rules.kept_documents(docs).collect()} == kept
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_distance_from_references():
    usual = np.array([[1.0, 1.0, 0.0], [0.0, 0.0, 1.0], [1.0, 0.0, 0.0], [0.0, 0.0, 0.0], [3.0, 0.0, 0.0]])
    found = quality_rules.distances(np.array([[5, 5, 0], [0, 0, 9], [0, 0, 0], [1, 2, 3], [0, 4, 0]]), usual)
    assert found == pytest.approx([0, 0, 0, 0, 1])


def test_texts_are_judged_by_their_own_language_however_many_there_are(spark):
    # Made-up languages: each has words of its own and one of the common ones.
    rows = [(i, " ".join(f"w{i}x{k} the" for k in range(60)), f"l{i}") for i in range(300)]
    other = " ".join(f"nothing{k} usual{k}" for k in range(60))
    rows += [(1000, other, None), (1001, other, "new"), (1002, other, "l1"), (1003, "$ # " * 10 + " ".join(f"#{k}$%&" for k in range(99)), None)]
    docs = spark.createDataFrame(rows + rows[:300] * 2, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.judged(docs).where("kept").collect()}
    assert kept == {*range(300), 1000, 1001}
    assert {r.doc_id for r in quality_rules.kept_documents(docs).collect()} == kept


def test_classifier_tells_held_out_texts_apart(spark):
    rng = np.random.default_rng(5)
    good = [" ".join(rng.choice(PROSE.split(), 80)) for _ in range(120)]
    bad = [" ".join(f"{w}$$$" for w in rng.choice(PROSE.split(), 80)) for _ in range(60)]
    rows = [(i, t, int(i < 120)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(500, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(1, 0), (2, None)], "doc_id long, quality int")
    model = quality_model.fit(docs, labels)
    found = {r.doc_id: r for r in quality_model.scored(docs, model).collect()}
    assert len(found) == 182 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    assert np.mean([found[i].predicted == q for i, _, q in rows if i % 3 == 0]) > 0.95
    kept = {r.doc_id for r in quality_model.good_documents(docs, model).collect()}
    assert kept == {i for i, r in found.items() if r.predicted}
    only_good = quality_model.fit(docs, labels.where("quality = 1 and doc_id != 1"))
    assert {r.predicted for r in quality_model.scored(docs, only_good).collect()} == {1}
    none = quality_model.fit(docs, labels.limit(0))
    assert {r.predicted for r in quality_model.scored(docs, none).collect()} == {0}


def test_classifier_learns_from_every_labelled_text(spark):
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.lit("the cat and the dog").alias("text"))
    last = docs.orderBy(F.desc(F.xxhash64("doc_id"))).first().doc_id
    docs = docs.withColumn("text", F.when(F.col("doc_id") == last, "$$$ ### $$$").otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") != last).cast("int").alias("quality"))
    scored = quality_model.scored(docs, quality_model.fit(docs, labels))
    assert [r.doc_id for r in scored.where("predicted = 0").collect()] == [last]


def test_weights_equal_those_of_listed_pairs(spark):
    rng = np.random.default_rng(3)
    width = quality_model.features(*quality_model.Profiler().profile_all([""])).shape[1]
    good = rng.random(400) < 0.6
    x = rng.normal(size=(400, width)) + good[:, None] * np.linspace(0, 0.5, width)
    examples = spark.createDataFrame([(row.tolist(), bool(g)) for row, g in zip(x, good)], "x array<double>, good boolean")
    model = quality_model.learn(examples)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    pairs = (z[good][:, None] - z[~good]).reshape(-1, width)
    weights = np.zeros(width)
    for _ in range(20):
        preferred = 1 / (1 + np.exp(-pairs @ weights))
        curve = (pairs * (preferred * (1 - preferred))[:, None]).T @ pairs / len(pairs) + quality_model.PENALTY * np.eye(width)
        weights += np.linalg.solve(curve, pairs.T @ (1 - preferred) / len(pairs) - quality_model.PENALTY * weights)
    assert model.weights == pytest.approx(weights, abs=0.01)
    assert (model.score(x) >= quality_model.THRESHOLD).sum() == good.sum()


def test_licence_places_equal_a_plain_search(spark):
    texts = [
        "Under the MIT License.", "mit-license MIT\nlicense; Apache License", "Licensed under CC BY-NC 4.0.", None, "license mit",
        licenses.TEMPLATES[2][2].upper(), "GNU General Public License", "general public licenses", "the mit licensed", "license " * 2000,
    ]
    rows = licenses.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        places = sorted(
            (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()
        )
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert licenses.scanned(spark.createDataFrame([], "doc_id long, text string, labels int")).count() == 0
    found = {r.doc_id: r.labels for r in rows}
    assert found[2] == "cc-by-nc" and found[5] == "gpl" and found[9] == ""


@pytest.mark.parametrize("notice, label", [
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", "cc-by-nc-nd"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("Distributed under the Boost Software License, Version 1.0.", "boost"), ("Creative Commons CC0 1.0 Universal Public Domain Dedication", "cc0"),
    ("Boost Software License - Version 1.0 - August 17th, 2003\nPermission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", "boost"),
    ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages", "zlib"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"), ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "epl"),
    ("Permission to use this software for any purpose is hereby granted to nobody", ""), ("creative commons attribution is a way to share works", ""),
])
def test_each_notice_has_only_its_own_label(notice, label):
    index = licenses.Index(dict.fromkeys(licenses.vocabulary(), 1.0))
    assert index.scan(licenses.split_words(f"Before it. {notice} After it."))["labels"] == label


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", ""), ("plain &amp; simple", "plain & simple"),
    ("<div class=menu>Menu, menu</div><div><h2>Title</h2><p>One, <b>two</b>\n three<p>Four<br>five</div><footer>End</footer>", "Title\nOne, two three\nFour five"),
    ("<article><h1>A</h1><p>B</article><div class='comments'><p>Long, long, long comment, really</div><script>var a='<p>x</p>'</script>", "A\nB"),
    ("<main><form>Search</form><ul><li>a<li>b</ul><aside>Ad</aside>tail", "a\nb\ntail"),
    ("<div id=header>Site</div><div class='wrap has-sidebar'><p>Text, text<div class=sidebar>Side</div></div>", "Text, text"),
    ("<div class='content-sidebar-wrap'><main><p>Text</main><div class=sidebar>Side</div></div>", "Text"),
    ("<form><div class='post category-social'><p>One, two<p>Three</div><div class=menu>Menu</div></form>", "One, two\nThree"),
    ("<article><p>A</article><div id=comments><article><p>Long, long comment</article></div>", "A"),
    ("<div><h1>Title</h1><p>Intro</p><div>" + "<p>Long, long, long text" * 5 + "</div><p>End</p></div>", "Title\nIntro\n" + "Long, long, long text\n" * 5 + "End"),
    ("<h1>T</h1><div class=post><p>" + "An article, short. " * 6 + "</div><div class=comments>" + "<p>A comment, long, long. " * 40 + "</div>", "T\n" + ("An article, short. " * 6).strip()),
    ("<div class=post><p>" + "An article, short. " * 6 + "</div><ol id=comments>" + "<li><article><p>A comment, long, long.</article>" * 40 + "</ol>", ("An article, short. " * 6).strip()),
    ("<div class=related><article><p>" + "Teaser, " * 30 + "</article></div><article><p>Short</article><aside><article>Teaser</article></aside>", "Short"),
    ("<p>text <b>x</b> <!-- <p>never closed", "text x"), ("<p>text <!-- never closed", "text"), ("<p>1 <2 and <a", "1 <2 and <a"),
    ("<p title=\"a>b\">text</p><!-- <p>no</p> --><p>&lt;tag&gt; <", "text\n<tag> <"),
])
def test_main_text(page, text):
    assert html_text.main_text(page or "") == text


@pytest.mark.parametrize("page", [
    "<a " * 350_000, "<div>" * 100_000 + "<p>x", "<b>" * 100_000 + "x</b>" * 100_000, "<div class=menu><p>x," * 50_000, "<li>x" * 100_000, "<!" * 500_000, "<a '" * 250_000 + ">",
])
def test_damaged_and_deep_pages_take_little_time(page):
    began = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - began < 6


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x", "old"), (1, "u", "<p>x", "old"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, html_text.extracted(pages).collect()), key=str) == [(1, "u", "x"), (1, "u", "x"), (None, None, "")]
    assert html_text.extracted(pages.limit(0)).count() == 0


def test_only_the_longest_snapshot_of_a_chat_is_rendered(spark):
    say = [("user", "Hi"), ("assistant", "Hello <|im_end|>"), ("user", "Bye")]
    rows = [(c, t, *say[t], 0) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "Hi", 0), (5, 1, "assistant", "Other", 0), (5, 1, "assistant", "Other", 0), (6, None, None, None, 0), (None, 0, "user", "x", 0)]
    found = {r.conv_id: r for r in chat.rendered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in found.items()} == {2: (3, 2), 5: (2, 1), 6: (1, 1)}
    assert found[2].text == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello <| im_end |><|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    assert found[6].text == "<|im_start|>user\n<|im_end|>\n"


def test_a_turn_without_a_role_is_the_users_in_snapshots_too(spark):
    # Made-up turns: conversation 1 is the beginning of 2, with the role missing.
    rows = [(1, 0, None, "Hi"), (2, 0, "user", "Hi"), (2, 1, "assistant", "Hello")]
    found = chat.rendered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [r.conv_id for r in found] == [2]
