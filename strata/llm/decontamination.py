"""Benchmark decontamination with a positional inverted index.

The index holds a posting (document, position, term) for every place where a training text uses a
term of the benchmark, and one end posting per document that carries its length. A window is
``size`` consecutive words of an item, or the whole item if it is shorter. For each window, the
postings of its two rarest terms are intersected at their distance; around the places that remain,
the postings of all the item's other terms are matched at their offsets. Windows whose words
all stand in place are phrase matches; those with at least ``near`` of them are proximity matches.

Terms are compared by 64-bit hash. Null and empty texts have no words and match nothing; an item
without words has no window. Repeated documents each get their row, repeated items count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import row_key, terms
from strata.llm.storage import stored

_END = ""


def item_words(items: DataFrame) -> DataFrame:
    """Benchmark words: item (key), item_id, at, term, length; one row per word of each distinct item."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), terms(F.col("text")).alias("words")).distinct()
    key = F.xxhash64(F.coalesce("item_id", F.lit("-")), "words").alias("item")
    return words.select(key, F.coalesce("item_id", F.lit("")).alias("item_id"), F.size("words").alias("length"), F.posexplode("words").alias("at", "word")).select(
        "item", "item_id", "length", "at", F.xxhash64("word").alias("term")
    )


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Store the postings (doc, doc_id, at, term) of the terms in ``vocabulary`` (term) and each document's end."""
    end = docs.sparkSession.range(1).select(F.xxhash64(F.lit(_END)).alias("term"))
    words = docs.select(row_key().alias("doc"), "doc_id", F.posexplode(F.array_append(terms(F.col("text")), F.lit(_END))).alias("at", "word"))
    postings = words.select("doc", "doc_id", "at", F.xxhash64("word").alias("term"))
    return stored(postings.join(vocabulary.select("term").union(end).distinct(), "term", "left_semi"), "postings")


def window_anchors(words: DataFrame, frequency: DataFrame, size: int) -> DataFrame:
    """The two rarest terms of every window that the index can hold, with their places in the item."""
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, size - 1)
    rarest = F.sort_array(F.collect_list(F.struct("n", "at", "term")).over(ahead))
    known = words.join(frequency, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    windows = known.withColumn("r", rarest).where((F.col("at") == 0) | (F.col("at") <= F.col("length") - size)).where(F.col("r")[0]["n"] > 0)
    other = F.when(F.size("r") > 1, F.get("r", F.lit(1))).otherwise(F.col("r")[0])
    return windows.select("item", F.col("r")[0].alias("a"), other.alias("b")).select(
        "item", F.col("a.at").alias("at"), F.col("a.term").alias("term"), (F.col("b.at") - F.col("a.at")).alias("apart"), F.col("b.term").alias("other")
    ).distinct()


def find_matches(index: DataFrame, words: DataFrame, size: int = 10, near: float = 0.8) -> DataFrame:
    """Places where an item's windows stand in a document: doc, item, item_id, at, exact.

    One row per matched word: ``exact`` if it belongs to a phrase match, else to a proximity match.
    """
    frequency = stored(index.groupBy("term").agg(F.count("*").alias("n")), "term-frequencies")
    anchors = stored(window_anchors(words, frequency, size), "anchors")
    places = index.select("doc", F.col("at").alias("place"), "term")
    first = places.join(anchors, "term").select("doc", "item", F.col("at").alias("from"), "place", (F.col("place") + F.col("apart")).alias("next"), "other")
    second = places.join(anchors.select(F.col("other").alias("term")).distinct(), "term", "left_semi").select("doc", F.col("place").alias("next"), F.col("term").alias("other"))
    both = stored(first.join(second, ["doc", "next", "other"], "left_semi").select("doc", "item", "from", "place").distinct(), "candidates")

    around = anchors.select("item", F.col("at").alias("from")).distinct().join(words, "item").where(F.abs(F.col("at") - F.col("from")) < size)
    wanted = both.join(around, ["item", "from"]).select(
        "doc", "item", "item_id", "length", (F.col("place") - F.col("from")).alias("shift"), "at", "term"
    ).distinct().withColumn("place", F.col("shift") + F.col("at"))
    nearby = places.join(both.select("doc").distinct(), "doc", "left_semi").distinct()
    matched = wanted.join(nearby, ["doc", "place", "term"]).drop("term")

    line = Window.partitionBy("doc", "item", "shift").orderBy("at")
    inside = F.count("*").over(line.rangeBetween(0, size - 1))
    need = F.least(F.col("length"), F.lit(size))
    begins = (F.col("at") == 0) | (F.col("at") <= F.col("length") - size)
    runs = matched.withColumn("exact", begins & (inside == need)).withColumn("near", inside >= F.ceil(need * near))
    back = line.rangeBetween(1 - size, 0)
    covered = runs.withColumn("exact", F.max("exact").over(back)).withColumn("near", F.max("near").over(back))
    return covered.where("exact or near").select("doc", "item", "item_id", F.col("place").alias("at"), "exact")


def benchmark_matches(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: doc (key), doc_id, n_words, n_hit (words inside phrase matches), items, near_items.

    ``items`` are the sorted ids of the items with phrase matches, ``near_items`` of those with
    proximity matches only.
    """
    words = stored(item_words(items), "benchmark-words")
    index = build_index(docs, words)
    found = find_matches(index, words, size)
    places = found.groupBy("doc", "at").agg(F.max("exact").alias("exact")).groupBy("doc").agg(F.count_if("exact").alias("n_hit"))
    named = found.groupBy("doc", "item_id").agg(F.max("exact").alias("exact")).groupBy("doc").agg(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_list(F.when(~F.col("exact"), F.col("item_id")))).alias("near_items"),
    )
    none = F.array().cast("array<string>")
    ends = index.where(F.col("term") == F.xxhash64(F.lit(_END))).select("doc", "doc_id", F.col("at").cast("long").alias("n_words"))
    return ends.join(places.join(named, "doc"), "doc", "left").select(
        "doc", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a phrase match."""
    matches = benchmark_matches(docs.select("doc_id", "text"), items, size)
    hit = stored(matches.where("n_hit > 0").select("doc").distinct(), "contaminated")
    whole = docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("doc"))
    return whole.join(hit, "doc", "left_anti").select("row.*")
