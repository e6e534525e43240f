"""Operators applied to small made-up tables in a folder, compared with plain-Python versions."""

import hashlib
import random
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm import centroids, exact_duplicates, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, copies int"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def odd_documents(rng):
    """Copies of several sizes, texts on both sides of each filter, nulls and an empty text."""
    texts = [None, "", "", "One two", "one two", "Price $5 " * 60, "AB " + "cd " * 130, "x" * 300_000]
    texts += [" ".join(f"w{rng.randrange(k)}" for _ in range(n)) for n, k in [(99, 10**6), (100, 10**6), (100, 100), (400, 10**5), (130, 400)]]
    texts += [" ".join(["Xy", f"v{i}", "Z" * (i % 4)]) * (30 + i) for i in range(8)]
    return [t for t in texts for _ in range(rng.choice([1, 1, 2, 5]))] + ["hot text"] * 60


def test_exact_duplicates_equal_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = odd_documents(rng)
    ids = rng.sample(range(1000), len(texts))
    write(spark, tmp_path, "documents", [(i, t, "en", "s", 0, "x", 1) for i, t in zip(ids, texts)], DOCS)
    groups = {}
    for i, t in zip(ids, texts):
        groups.setdefault(t or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in queries.exact_duplicate_groups(spark, str(tmp_path)).collect()} == want


def test_exact_duplicates_with_few_counters_keep_one_row_each(spark):
    rows = [(i % 50 if i % 7 else None, f"text {min(i % 40, 8)}", "en", "s", i, "x", 1) for i in range(600)]
    docs = spark.createDataFrame(rows + rows[:100], DOCS).repartition(5)
    kept = exact_duplicates.mark_copies(docs, docs.columns, counters=4).where("copies.kept")
    assert sorted(r["text"] for r in kept.collect()) == [f"text {i}" for i in range(9)]
    assert all(r["doc_id"] == r["copies"]["keep_id"] for r in kept.collect())
    smallest = exact_duplicates.mark_copies(docs, first=True, counters=4).where("copies.kept").agg(F.max("doc_id")).first()[0]
    assert smallest == max(min(r[0] for r in rows if r[0] is not None and r[1] == f"text {i}") for i in range(9))


def test_misra_gries_keeps_every_frequent_value():
    rng = random.Random(2)
    values = [b"hot"] * 300 + [b"warm"] * 150 + [b"%d" % rng.randrange(5000) for _ in range(550)]
    rng.shuffle(values)
    summary = exact_duplicates.misra_gries((pa.array(values[i : i + 37]) for i in range(0, 1000, 37)), 9).to_pydict()
    left = dict(zip(summary["digest"], summary["n"]))
    assert len(left) <= 9 and 200 <= left[b"hot"] <= 300 and 50 <= left[b"warm"] <= 150


def test_filter_interactions_equal_brute_force(spark, tmp_path):
    rng = random.Random(3)
    docs = [(i, t, rng.choice(["en", "de", None, ""]), "s", 0, "x", 1) for i, t in enumerate(odd_documents(rng))]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs), 2)] + [(None, 1, 1), (0, 1, 0)]
    write(spark, tmp_path, "documents", docs, DOCS)
    write(spark, tmp_path, "labels", labels, "doc_id long, quality int, toxic int")
    good, toxic = {r[0] for r in labels if r[1] == 1}, {r[0] for r in labels if r[2] == 1}
    fails, seen = {}, set()
    for i, text, part, *_ in docs:
        text = text or ""
        words = text.split()
        fails[i] = part or "", {name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": text in seen,
        }.items() if failed}
        seen.add(text)
    want = {}
    for part in {p for p, _ in fails.values()}:
        own = {i: f for i, (p, f) in fails.items() if p == part}
        removed = {
            (order, step): [i for i, f in own.items() if order[step] in f and not f & set(order[:step])] for order in permutations("ABCDE") for step in range(5)
        }
        for (order, step), gone in removed.items():
            name = order[step]
            want[part, "".join(order), step + 1] = (
                sum(not f & set(order[: step + 1]) for f in own.values()), len(gone), sum(name in f for f in own.values()) - len(gone),
                sum(f == {name} for f in own.values()), len(good.intersection(gone)), len(toxic.intersection(gone)),
                sum(len(g) for (o, s), g in removed.items() if o[s] == name),
            )
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = queries.filter_interactions(spark, str(tmp_path)).collect()
    assert len(got) == len(want) and {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in got} == want


def test_vector_clusters_equal_full_search(spark, tmp_path):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(9, 64))
    vectors = [(middles[i % 9] + rng.normal(size=64) * 0.3).tolist() for i in range(500)] + [[0.5] * 64] * 150
    odd = [None, [], [1.0] * 63, [1.0] * 65, [1.0] * 63 + [None], [float("nan")] * 64, [float("inf")] + [0.0] * 63, [1e30] * 64]
    write(spark, tmp_path, "embeddings", [(i, v, 0) for i, v in enumerate(odd + vectors)], "vec_id long, embedding array<float>, cluster int")
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int)
    ids = np.arange(len(x)) + len(odd)
    start = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:16]
    middle = x[start]
    for _ in range(3):
        own = np.square(x[:, None] - middle[None]).sum(2).argmin(1)
        middle = np.array([x[own == k].sum(0) // (own == k).sum() if (own == k).any() else middle[k] for k in range(16)])
    distance = np.square(x[:, None] - middle[None]).sum(2)
    own, least = distance.argmin(1), distance.min(1)
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middle]
    want = {(int(i), int(k), int(d), int(least[own == k].sum()), int(least.sum()), digest[k]) for i, k, d in zip(ids, own, least)}
    got = queries.vector_clusters(spark, str(tmp_path))
    assert {tuple(r) for r in got.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256").collect()} == want


def test_nearest_centroid_of_ties_has_the_smaller_number():
    vectors = np.array([[0] * 8, [3] * 8, [1, -1] * 4])
    assert [x.tolist() for x in centroids.nearest(vectors, np.array([[1] * 8, [-1] * 8, [1] * 8]))] == [[0, 0, 0], [8, 32, 16]]


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, "documents", [], DOCS)
    write(spark, tmp_path, "labels", [], "doc_id long, quality int, toxic int")
    write(spark, tmp_path, "embeddings", [], "vec_id long, embedding array<float>")
    for query in (queries.exact_duplicate_groups, queries.filter_interactions, queries.vector_clusters):
        assert query(spark, str(tmp_path)).count() == 0
