"""The operators of this package applied to the tables of a folder, each ``fn(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    centroids, decontamination, exact_duplicates, extraction, filter_audit, fingerprints, language_model, licenses, lines, mixing, near_duplicates,
    quality, url_filter,
)
from strata.sources.tables import read_table

LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

URL_RULES = (
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"),
)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions of every document.

    Places count the three common phrases; labels name what the phrases and signatures found.
    ``score`` is the chance that at least one detection is real, where a match of n words is
    trusted with n / (n + 2). A document without words or detections has null places, empty
    labels and score 0.
    """
    found = licenses.scan_licenses(read_table(spark, folder, "documents"), LICENSE_PHRASES)
    base = F.filter("detections", lambda d: d["phrase"])
    labels = lambda d: F.array_join(F.array_sort(F.array_distinct(F.transform(d, lambda x: x["label"]))), ",")
    doubt = F.aggregate(
        F.filter("detections", lambda d: ~d["phrase"]), F.lit(1.0),
        lambda rest, d: rest * 2.0 / (d["end_word"] - d["first_word"] + 2.0),
    )
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["first_word"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        (1.0 - doubt).alias("score"), "detections",
    )


def _fold(folds: int = 5) -> Column:
    """A document's fold: its id's checksum, so that it stays the same in every run."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class-model and word-frequency log10 probabilities of every document, learnt without fold 1."""
    return language_model.class_model_scores(read_table(spark, folder, "documents"), _fold() == 1)


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document by a classifier that learns from the labels outside fold 0."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs.where(_fold() != 0), read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", (_fold() == 0).alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of all sources at weights 3, 1, 2 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select("doc_id", "mix.*", "source")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand inside ten-word passages of benchmark items."""
    matches = decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return matches.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones, and how many went."""
    cleaned = lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_removed", "text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's path templates."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, by its two-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=2).drop("row")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", extraction.extract_main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text after an edit, with their likeness."""
    return fingerprints.compare_edits(read_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of the documents with the same text stays, and how many there are."""
    marked = exact_duplicates.mark_copies(read_table(spark, folder, "documents"))
    return marked.select(
        "doc_id", "copies.keep_id", F.col("copies.size").alias("group_size"), "copies.kept", F.col("copies.digest").alias("text_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five usual document filters remove per language, in each order in which they can be applied.

    A: under 100 words; B: under 80% of the words are distinct; C: over 10% of the characters are capitals
    A-Z; D: a symbol of ``#$%&*|``; E: a copy of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
    ).select(
        "doc_id", "text", "part", (F.size("words") < 100).alias("short"), (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("repetitive"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text)).alias("capitals"), text.rlike("[#$%&*|]").alias("symbols"),
    )
    marked = exact_duplicates.mark_copies(docs, ["doc_id", "part", "short", "repetitive", "capitals", "symbols"], first=True)
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("copies.keep_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("copies.keep_id")))
    return filter_audit.audit_filters(
        marked.join(labels, "doc_id", "left"), F.col("part"),
        {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("capitals"), "D": F.col("symbols"), "E": copy},
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding, with its distance and a digest of the cluster's centroid."""
    found = centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
