"""Small made-up rows with known answers, odd rows included; brute-force versions where needed."""

import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, extraction, fingerprints, language_model, licenses, lines, mixing, near_duplicates, quality, url_filter
from strata.llm.words import word_hashes

DOCS = "doc_id long, text string, source string, word string, size long"


def docs(spark, texts, sources=None):
    """Documents 0, 1, ... with two extra columns whose names operators use themselves."""
    rows = [(i, t, (sources or ["s"] * len(texts))[i], "extra", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_word_hashes_depend_on_the_word_only():
    texts = ["One two\tTWO", None, "", "ünï two", "x" * 10]
    hashes, at = word_hashes(pa.array(texts))
    assert list(at) == [0, 3, 3, 3, 5, 6]
    assert hashes[1] == hashes[2] == hashes[4] and len(set(hashes)) == 4


def test_license_scan(spark):
    texts = ["Licensed under the Apache License, Version 2.0. CC BY CC BY!", "all rights reserved", None, "", "cc byte"]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs(spark, texts), {"cc by": "cc-by"}).collect()}
    assert [(d["label"], d["first_word"]) for d in got[0]["detections"] if d["phrase"]] == [("cc-by", 8), ("cc-by", 10)]
    assert "apache-2.0" in {d["label"] for d in got[0]["detections"]} and "apache" not in {d["label"] for d in got[0]["detections"]}
    assert [d["label"] for d in got[1]["detections"]] == ["reserved"]
    assert [(got[i]["n_words"], got[i]["detections"]) for i in (2, 3, 4)] == [(0, []), (0, []), (2, [])]


@pytest.mark.parametrize("label, text", [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
    (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software"""),
    ("bsd-2-clause", "under the FreeBSD License"), ("bsd-2-clause", "Simplified BSD License"), ("beerware", "Beerware License"), ("beerware", "BEER-WARE LICENSE"),
    ("gpl-1.0", "GNU GPLv1"), ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc-by-nc-nd", "Attribution-NonCommercial-No Derivatives 4.0"), ("proprietary", "Unauthorized copying of this file is strictly prohibited"),
])
def test_license_rules_find_their_texts(label, text):
    assert label in {found[0] for found in licenses.detect(text.encode(), licenses.signature_rules())[1]}


def test_language_model_counts_and_learns_order(spark):
    texts = ["a b a b a b"] * 30 + ["b a b", None, "", "new words"]
    out = language_model.class_model_scores(docs(spark, texts), F.col("doc_id") >= 30, classes=4)
    got = {r["doc_id"]: r for r in out.collect()}
    assert got[0]["train_tokens"] == 210 and got[0]["n_tokens"] == 7 and got[33]["n_known"] == 1 and got[31]["n_tokens"] == 1
    share = lambda c: np.log10((c + 0.5) / (210 + 0.5 * 4))
    assert got[0]["base_score"] == pytest.approx(3 * share(90) * 2 + share(30))
    assert got[0]["score"] > got[0]["base_score"]


def test_language_model_reads_long_texts_in_portions():
    texts = ["a b " * 300_000, None, "", *["c d " * 100_000] * 12, "e " * 3_000_000, "f"]
    parts = list(language_model.portions(iter([pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])]), 1))
    assert [x for part in parts for x in part.column(1).to_pylist()] == texts
    assert [len(part) for part in parts] == [10, 5, 1, 1]


def test_language_model_gives_rare_words_their_own_class(spark):
    # Made-up words: those ending in zz follow "the" or "of", which their ending doesn't tell. Two words are frequent enough for groups of their own.
    texts = [f"the f{i}aa of g{i}bb" for i in range(60)] + [f"the k{i % 6}zz of m{i % 6}zz" for i in range(60)]
    asked = ["the k3zz of m3zz", "the m3zz of k3zz"]
    for hot_words in (2, 1000):
        out = language_model.class_model_scores(docs(spark, texts + asked), F.col("doc_id") >= 120, classes=6, units=258, hot_words=hot_words)
        usual, swapped = (r for r in out.orderBy("doc_id").collect()[-2:])
        assert usual["base_score"] == pytest.approx(swapped["base_score"]) and usual["score"] > swapped["score"] + 0.5


def test_quality_separates_classes_it_has_not_seen(spark):
    rng = random.Random(1)
    good = [f"{words(rng, 40)}. {words(rng, 30)}." for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in words(rng, 50).split()) for _ in range(60)]
    table = docs(spark, [t for pair in zip(good, bad) for t in pair] + [None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(table, labels)
    score = {r[0]: r[1] for r in table.select("doc_id", quality.quality_score(model)).collect()}
    assert all((score[i] > 0.5) == (i % 2 == 0) for i in range(80, 120)) and 0 <= score[120] == score[121] <= 1
    assert quality.fit_quality(table, labels.limit(0)).score(np.zeros((1, 12)))[0] == 0.5


def test_benchmark_matches(spark):
    rng = random.Random(2)
    item = [f"b{i}" for i in range(14)]
    texts = [f"{words(rng, 20)} {' '.join(item[2:13]).upper()}, {words(rng, 5)}", " ".join(item[:9]), "short one", None, "", words(rng, 50)]
    items = spark.createDataFrame([("i1", " ".join(item), 1), ("i2", "short one", 2), ("i3", "", 3), ("i1", " ".join(item), 4)], "item_id string, text string, term int")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.benchmark_matches(docs(spark, texts), items).collect()}
    assert got == {0: (36, 11, ["i1"]), 1: (9, 0, []), 2: (2, 2, ["i2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (50, 0, [])}


def test_mix_meets_targets(spark):
    assert mixing.source_targets([10, 100, 100], [3, 1, 2], 1.5, 2.0) == pytest.approx([20, 295 / 3, 590 / 3])
    rng = random.Random(3)
    texts = [words(rng, rng.randrange(1, 60)) for _ in range(200)] + [None, ""]
    table = docs(spark, texts, [rng.choice(["a", "b", None]) for _ in texts])
    rows = mixing.mix_sources(table).select("source", "mix.*").collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1 and all(r["taken"] <= 2 * r["size"] for r in own)


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <article><h1>Big &amp; small</h1><p>First  <b>bold</b>\nwords<p>Second &lt;one&gt;<div class="ad-box">Buy</div></article>
    <div id="comments"><p>I liked this article very much indeed</p></div><aside>More</aside><footer>&copy; us</footer></body>"""
    tree = extraction.train_tree()
    assert extraction.main_text(page, tree) == "Big & small\nFirst bold words\nSecond <one>"
    assert extraction.main_text("", tree) == "" and extraction.main_text("<article><p>cut &am", tree) == "cut &am"


@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_is_told_from_menus_by_words_and_links(element):
    # made-up page for the test: two menus without any telling name, one of them inside the text's element
    menu = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(6))
    text = ["A short title", "The first paragraph has a link to a source and goes on for a while after it.", "Short.", "More on the second source", "And so it ends, after some more words."]
    body = f'<h1>{text[0]}</h1><p>{text[1].replace("a source", "<a>a source</a>")}<p>{text[2]}<p><a href="/s">{text[3]}</a><p>{text[4]}'
    page = f"<body><div><ul>{menu}</ul></div><{element}>{body}<ul>{menu}</ul></{element}></body>"
    assert extraction.main_text(page, extraction.train_tree()).split("\n") == text


def test_pages_without_an_article_element_keep_their_text(medium):
    pages = [p for p in pd.read_parquet(f"{medium}/pages.parquet")["html"] if p]
    tree = extraction.train_tree()
    whole = [extraction.main_text(p, tree).split("\n") for p in pages]
    plain = [extraction.main_text(re.sub(r"<(/?)article\b", r"<\1div", p), tree).split("\n") for p in pages]
    lost = sum(len(a) - len(set(a) & set(b)) - (len(a) - len(set(a))) for a, b in zip(whole, plain))
    assert lost <= 0.02 * sum(map(len, whole))


def test_main_text_keeps_all_parts_of_an_article():
    page = """<article><h2 id="related-work">Related work</h2><p>Others did this.</p><section id="discussion"><h2>Discussion</h2><p>We did that.</p></section>
    <div class="section" id="notice"><p>Where <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> holds.</p></div>
    <div class="related-posts">More posts</div><div class="social">Follow us</div><svg><text>Drawn</text></svg><p><button>Go</button><button></p><p>The end.</p></article>"""
    assert extraction.main_text(page, extraction.train_tree()).split("\n") == [
        "Related work", "Others did this.", "Discussion", "We did that.", "Where x=1 holds.", "The end."
    ]


def expected_groups(texts, size=2):
    """Number of shingles and smallest reachable document of each text, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "one", "one", "ONE two", "a b c"]
    for _ in range(25):
        base = words(rng, rng.randrange(20, 200)).split()
        for _ in range(rng.randrange(1, 6)):
            base = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 15)):
                base[rng.randrange(len(base))] = f"new{rng.random()}"
            texts.append(" ".join(base))
    got = near_duplicates.near_duplicates(docs(spark, texts), size=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected_groups(texts)


def test_near_duplicates_in_a_large_group_of_edited_copies(spark):
    """Copies near the threshold, half of them edited with words that all texts use, beside texts that share a passage."""
    rng = random.Random(7)
    base, passage = words(rng, 120, 40).split(), words(rng, 70)
    texts = [f"{words(rng, 30, 60)} {passage} {words(rng, 20, 60)}" for _ in range(60)]
    for i in range(240):
        copy = list(base)
        for at in rng.sample(range(len(base)), rng.choice([0, 2, 5, 9, 13, 18])):
            copy[at] = f"w{rng.randrange(40)}" if i % 2 else f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    want = expected_groups(texts)
    assert 10 < len({g for _, g in want.values()}) < 200
    got = near_duplicates.near_duplicates(docs(spark, texts), size=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want


def test_differences_are_recovered_exactly():
    rng = random.Random(5)
    left = [". ".join(words(rng, 4) for _ in range(rng.randrange(0, 80))) for _ in range(40)]
    right = [t.replace("w1", "v1") if i % 2 else "" for i, t in enumerate(left)]
    a, b = fingerprints.digests(pa.array(left)), fingerprints.digests(pa.array(right))
    keys, row, sign = fingerprints.differences(a, b, 40)
    for i in range(40):
        x, y = set(a[0][a[1] == i]), set(b[0][b[1] == i])
        assert set(keys[(row == i) & (sign > 0)]) == x - y and set(keys[(row == i) & (sign < 0)]) == y - x


def test_repeated_lines(spark):
    shared = "First shared line. Second shared line. Third shared line. Fourth one.\n"
    texts = [f"Own start. {shared}Own end.", f"Other start.\n{shared}Other end.", "Alone.", "Alone.", None, ""]
    got = {r["doc_id"]: (r["text"], r["lines"]["n_removed"]) for r in lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("Other start.\nOther end.", 4), 2: ("Alone.", 0), 3: ("", 1), 4: (None, 0), 5: ("", 0)}


def test_lines_whatever_the_white_space(spark):
    # Made-up texts: plain ones and such with tabs, full-width stops or accents are split in different ways.
    texts = ["a  b. c\n\n d! \n", "a\tb. c\r\n\td!", "é b. c。d！e", " \n\t", None]
    got = docs(spark, texts).select("doc_id", lines.text_lines(F.col("text")).alias("lines")).collect()
    assert {r["doc_id"]: r["lines"] for r in got} == {0: ["a  b.", "c", "d!"], 1: ["a\tb.", "c", "d!"], 2: ["é b.", "c。", "d！", "e"], 3: [], 4: []}


def test_places_of_windows_are_shuffled_once(spark, capsys):
    lines.repeated_windows(docs(spark, ["One. Two. Three."] * 2)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(window") == 1


def test_windows_of_a_copied_text(spark):
    rng = random.Random(8)
    sizes = [rng.randrange(1, 30) for _ in range(20)]
    text = " ".join(f"{words(rng, n)}." for n in sizes)
    both = docs(spark, [text, text])
    assert lines._places(both, 3).columns == ["doc_id", "doc", "span", "window"]
    [row] = lines.repeated_windows(both).collect()
    spans, at = {(s["at"], s["end"]) for s in row["spans"]}, [sum(sizes[:i]) for i in range(21)]
    of_lines = {(at[i], at[i + 3]) for i in range(18)}
    assert of_lines <= spans
    begins = sorted({a for a, b in spans if b - a == lines.PASSAGE})
    assert all(b - a == lines.PASSAGE for a, b in spans - of_lines)
    assert begins[0] < lines.REACH and all(b - a <= lines.REACH for a, b in zip(begins, begins[1:])) and begins[-1] > sum(sizes) - lines.PASSAGE - lines.REACH


def test_repeated_passages_within_lines(spark):
    rng = random.Random(6)
    passage = f"{words(rng, 25)}. {words(rng, 26)}"
    characters = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(60))
    texts = [f"{words(rng, 9)} {passage} {words(rng, 7)}.", f"{words(rng, 30)} {passage} {words(rng, 40)}.", f"{characters[:55]}一二三", f"四五{characters}"]
    got = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert [got[i]["text"] for i in (0, 2)] == [texts[0], texts[2]]
    for i, unit in ((1, str.split), (3, list)):
        before, after, shared = unit(texts[i]), unit(got[i]["text"]), unit(passage if i == 1 else characters)
        assert 26 <= len(before) - len(after) <= len(shared) and set(before) - set(after) <= set(shared)
        assert got[i]["lines"]["n_shortened"] > 0


def test_url_rules_and_templates(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/")]
    urls = ["http://a.Example.org/es/1?x", "http://b.org/x", "http://organic/x", "no url", None, "http://a.example.org/ES/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, template string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("b.org", "/x", "org/"), 2: ("organic", "/x", None), 3: ("", "", None), 4: ("", "", None),
        5: ("a.example.org", "/ES/1", "org/"),
    }


@pytest.mark.parametrize("operator", [
    lambda d: licenses.scan_licenses(d), lambda d: language_model.class_model_scores(d, F.lit(False), classes=4), lambda d: mixing.mix_sources(d),
    lambda d: near_duplicates.near_duplicates(d), lambda d: fingerprints.compare_edits(d), lambda d: lines.drop_repeated_lines(d),
    lambda d: decontamination.benchmark_matches(d, d.select(F.col("doc_id").alias("item_id"), "text")),
])
def test_empty_tables(spark, operator):
    assert operator(docs(spark, ["x"]).limit(0)).count() == 0
