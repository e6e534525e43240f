"""Loading raw files into bronze tables and merging batches into keyed silver tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.modeling import Rule, judge_batches, split_expectations
from strata.session import checkpoint
from strata.sources.catalog import check_name, ensure_schema, quote, replace_table, set_documentation, table_exists, with_column_comments
from strata.sources.files import scan_files


def raw_to_bronze(
    spark: SparkSession,
    raw_path: str,
    fmt: str,
    schema_name: str,
    table: str,
    schema: StructType,
    comment: str,
    column_comments: dict[str, str],
) -> DataFrame:
    """Load the ``*.<fmt>`` files of a raw folder into ``schema_name.table`` if it is absent.

    Rows are kept as read, repeats included. An existing table is returned untouched and
    nothing is read, so loading twice gives the same table. The table carries ``comment`` and
    the column comments.
    """
    name = f"{check_name(schema_name)}.{check_name(table)}"
    ensure_schema(spark, schema_name)
    if not table_exists(spark, name):
        rows = with_column_comments(scan_files(spark, raw_path, fmt, schema), column_comments)
        rows.write.format("parquet").mode("ignore").saveAsTable(quote(name))
        set_documentation(spark, name, comment)
    return spark.table(quote(name))


def merge_new_keys(spark: SparkSession, batch: DataFrame, name: str, key: str, buckets: int = 16) -> int:
    """Insert-only merge: rows of ``batch`` whose ``key`` is not yet in table ``name``.

    An existing key keeps its row, so a replayed batch is a no-op. The table is bucketed by
    ``key``, so the anti join reads the table already partitioned by key and only the batch
    is shuffled; new rows are checkpointed before they are appended (the append must not
    re-read the table it adds to). Returns the number of rows inserted.
    """
    rows = batch.dropDuplicates([key])
    if not table_exists(spark, name):
        rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).mode("ignore").saveAsTable(quote(name))
        return spark.table(quote(name)).count()
    existing = spark.table(quote(name)).select(key)
    new = checkpoint(rows.join(existing, key, "left_anti"))
    n = new.count()
    if n:
        new.select(*spark.table(quote(name)).columns).write.format("parquet").bucketBy(buckets, key).sortBy(key).mode(
            "append"
        ).saveAsTable(quote(name))
    return n


def silver_campaign_rows(events: DataFrame) -> DataFrame:
    """Silver campaign events for the keyed merge: event_type trimmed and lower-cased."""
    return events.withColumn("event_type", F.lower(F.trim("event_type")))


def merge_ordered_batches(spark: SparkSession, rows: DataFrame, name: str, key: str, batch: str, buckets: int = 16) -> int:
    """Apply many batches (``batch`` orders them) to an insert-only merge in one pass.

    The result equals merging the batches one after another: a key already in the table
    keeps its row, otherwise its row from the earliest batch is inserted. ``min_by`` picks
    that row per key with a map-side partial aggregate, so a key repeated across many
    batches is reduced before the shuffle.
    """
    columns = [c for c in rows.columns if c != batch]
    first = rows.groupBy(key).agg(F.min_by(F.struct(*columns), F.col(batch)).alias("_row")).select("_row.*")
    return merge_new_keys(spark, first, name, key, buckets)


def _overwrite_batches(rows: DataFrame, name: str, batch: str, comment: str) -> None:
    """Write the batches in ``rows`` to a table partitioned by ``batch``; other batches stay as they are."""
    spark = rows.sparkSession
    if not table_exists(spark, name):
        # The option is stored with the table, so inserts replace single batches in any session.
        rows.limit(0).write.format("parquet").option("partitionOverwriteMode", "dynamic").partitionBy(batch).saveAsTable(quote(name))
        set_documentation(spark, name, comment)
    # Rebalancing writes few files per batch and still spreads a very large one over several tasks.
    rows.select(*spark.table(quote(name)).columns).hint("rebalance", batch).write.insertInto(quote(name), overwrite=True)


def gated_load(spark: SparkSession, tagged: DataFrame, rules: Sequence[Rule], batch: str, name: str) -> DataFrame:
    """Load rows into table ``name`` batch by batch, each of them whole or not at all; returns the log.

    ``tagged`` has its rules applied (``tag_expectations``). Batches that fail a 'fail' rule load nothing.
    Of all others, quarantined rows go to ``<name>_quarantine`` with the rules they failed, the rest to
    ``name``. ``<name>_log`` has one row per batch (``judge_batches``).

    A batch that the log calls loaded is never loaded again; an aborted one is judged anew, so that
    it loads once its data are put right. The rows are read once, so all steps see the same. The log is
    written last: a run that breaks off before leaves its batches to the next run, which replaces them.
    """
    log, quarantine = f"{name}_log", f"{name}_quarantine"
    earlier = checkpoint(spark.table(quote(log))) if table_exists(spark, log) else None
    same = lambda other: tagged[batch].eqNullSafe(other[batch])
    if earlier is not None:
        tagged = tagged.join(earlier.where("status = 'loaded'"), same(earlier), "left_anti")
    rows = checkpoint(tagged)
    judged = checkpoint(judge_batches(rows, rules, batch))
    accepted = judged.where("status = 'loaded'")
    valid, held = split_expectations(rows.join(accepted, rows[batch].eqNullSafe(accepted[batch]), "left_semi"))
    _overwrite_batches(valid.drop("failed_rules", "quarantined"), name, batch, "Rows of loaded batches that passed the rules.")
    _overwrite_batches(held.drop("quarantined"), quarantine, batch, "Rows of loaded batches held back, with the rules they failed.")
    if earlier is not None:
        judged = judged.unionByName(earlier.join(judged, earlier[batch].eqNullSafe(judged[batch]), "left_anti"))
    replace_table(spark, judged, log, "What happened to each batch.")
    return spark.table(quote(log))
