"""From raw documents to a training mix: quality, repeated lines, near-duplicates, benchmarks, mixing.

``STAGES`` lists the steps in order. Each takes the session, the documents so far and the folder of the
input tables, and returns the documents it keeps; the last adds what each document gives to the mix.
``run`` applies them all, with a written table between one step and the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, lines, mixing, near_duplicates, quality
from strata.llm.storage import stored
from strata.sources.tables import read_table

# Documents less likely than this to be of good quality are dropped.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from all labelled documents."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.quality_score(model) >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that repeat earlier ones, and documents that consist of nothing else."""
    cleaned = lines.drop_repeated_lines(docs)
    kept = cleaned.where((F.col("lines.n_removed") == 0) | (F.col("lines.n_removed") < F.col("lines.n_lines")))
    length = F.when(F.col("lines.n_removed") + F.col("lines.n_shortened") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes words from, with how many it takes from each."""
    return mixing.mix_sources(docs).where("mix.taken > 0").select(*docs.columns, "mix.*")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return STAGES[-1][1](spark, docs, folder)
