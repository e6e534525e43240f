"""Table modelling operators: cleaning, key audits, surrogate keys, change capture, type-2
history, expectations and row-level security.

All of them are compositions of joins, aggregates and windows that Spark plans and
distributes; none collects rows to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.normalize import blank_to_null
from strata.operators.neighbours import with_neighbour
from strata.session import checkpoint

# ---------------------------------------------------------------------------------------------
# Cleaning


def clean_table(
    df: DataFrame,
    derived: Mapping[str, Column] | None = None,
    required: Sequence[str] = (),
    trim_text: bool = True,
) -> DataFrame:
    """Silver step: trim every text column (empty -> null), apply derived columns, and drop
    rows whose required columns are null after that."""
    out = df
    if trim_text:
        out = out.select(
            [blank_to_null(c).alias(c) if t == "string" else F.col(c) for c, t in out.dtypes]
        )
    for name, expr in (derived or {}).items():
        out = out.withColumn(name, expr)
    for name in required:
        out = out.filter(F.col(name).isNotNull())
    return out


# ---------------------------------------------------------------------------------------------
# Key audits


@dataclass(frozen=True)
class PrimaryKey:
    table: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


AUDIT_COLUMNS = ["constraint_name", "kind", "rows", "null_keys", "duplicate_keys", "orphans"]


def audit_primary_key(df: DataFrame, name: str, column: str) -> DataFrame:
    """Rows, null keys and key values held by more than one row.

    One aggregation per key value (partially combined map-side) and a second tiny one over
    its output; no key list is ever collected.
    """
    per_key = df.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(name).alias("constraint_name"),
        F.lit("primary_key").alias("kind"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("duplicate_keys"),
        F.lit(0).cast("long").alias("orphans"),
    )


def audit_foreign_key(child: DataFrame, name: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows, null references (not orphans) and non-null references absent from the parent.

    References are first reduced to one row per value with its count, so the anti join
    shuffles distinct values only, however many rows repeat a hot reference.
    """
    refs = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_column).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    matched = refs.join(parents.withColumn("_found", F.lit(True)), "_k", "left")
    orphan_rows = F.when(F.col("_k").isNotNull() & F.col("_found").isNull(), F.col("_n"))
    return matched.agg(
        F.lit(name).alias("constraint_name"),
        F.lit("foreign_key").alias("kind"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.lit(0).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(orphan_rows), F.lit(0)).cast("long").alias("orphans"),
    )


def audit_keys(tables: Mapping[str, DataFrame], primary_keys: Sequence[PrimaryKey], foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """One row per declared constraint: rows, null keys, duplicate keys and orphans."""
    parts = [audit_primary_key(tables[pk.table], pk.name, pk.column) for pk in primary_keys]
    parts += [
        audit_foreign_key(tables[fk.table], fk.name, fk.column, tables[fk.parent], fk.parent_column)
        for fk in foreign_keys
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*AUDIT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Surrogate keys


def assign_keys(
    existing: DataFrame,
    incoming: DataFrame,
    natural_key: str = "natural_key",
    surrogate: str = "surrogate_id",
    partitions: int | None = None,
) -> DataFrame:
    """Give each new natural key the next surrogate id, in ascending key order, without gaps.

    ``existing`` holds (natural_key, surrogate) pairs already issued; they never change.
    New keys are range-partitioned and checkpointed (which fixes the sampled boundaries),
    numbered inside each range, and offset by the sizes of the ranges before them -- a
    table with one row per partition. There is no global single-task ``row_number``, and
    the ids do not depend on how the data is partitioned.
    """
    keys = incoming.select(F.col(natural_key).alias(natural_key)).filter(F.col(natural_key).isNotNull()).distinct()
    new = keys.join(existing.select(natural_key), natural_key, "left_anti")
    # Without an explicit count adaptive execution may merge neighbouring ranges, which keeps
    # them in key order, so partition ids still follow the keys.
    by_key = F.col(natural_key).cast("binary")
    split = new.repartitionByRange(partitions, by_key) if partitions else new.repartitionByRange(by_key)
    ranged = checkpoint(split.withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    # The highest id issued so far: one number, read once.
    base = existing.agg(F.max(surrogate)).first()[0] or 0
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(F.col(natural_key).cast("binary")))
    )
    numbered = (
        local.join(F.broadcast(offsets), "_part")
        .select(natural_key, (F.lit(base) + F.col("_offset") + F.col("_local")).cast("long").alias(surrogate))
    )
    return existing.select(natural_key, F.col(surrogate).cast("long"), F.lit(False).alias("is_new")).unionByName(
        numbered.withColumn("is_new", F.lit(True))
    )


def number_rows(df: DataFrame, group: str, order: str, number: str) -> DataFrame:
    """``df`` with the place of each row within its ``group`` by ``order``, from 0, as column ``number``.

    Rows are dealt out by ranges of (group, order) and numbered within each; a range starts where the
    group's earlier ranges end. So a large group is numbered by many tasks. Null groups are left out.
    """
    ranged = checkpoint(df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows")).select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order)) - 1
    return ranged.withColumn("_place", place).join(starts, [group, "_part"]).withColumn(number, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start")


# ---------------------------------------------------------------------------------------------
# Change capture


def apply_changes(
    target: DataFrame | None,
    changes: DataFrame,
    key: Sequence[str],
    sequence: str,
    op: str,
    values: Sequence[str],
    delete_value: str = "DELETE",
    keep_tombstones: bool = False,
) -> DataFrame:
    """Current rows after applying a change feed on top of ``target``.

    Target rows are versions with a null sequence, so any change outranks them. The highest
    sequence wins; a winning delete removes the key (or, with ``keep_tombstones``, stays as a
    tombstone row so a later batch with a lower sequence cannot revive it).
    """
    rank_col = "_rank"
    lowest = F.lit(-(2**63)).cast("long")
    feed = changes.select(*key, sequence, op, *values).withColumn(rank_col, F.coalesce(F.col(sequence), lowest))
    if target is not None:
        base = target.select(
            *key,
            F.lit(None).cast("long").alias(sequence),
            F.lit(None).cast("string").alias(op),
            *[F.col(v) if v in target.columns else F.lit(None).alias(v) for v in values],
        ).withColumn(rank_col, lowest)
        feed = feed.unionByName(base, allowMissingColumns=True)
    winner = F.max_by(F.struct(*[F.col(c) for c in [sequence, op, *values]]), F.col(rank_col))
    current = feed.groupBy(*key).agg(winner.alias("_w")).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in [sequence, op, *values]]
    )
    if keep_tombstones:
        return current
    return current.filter(F.col(op).isNull() | (F.col(op) != delete_value)).drop(op)


def scd2_history(
    changes: DataFrame,
    key: Sequence[str],
    sequence: str,
    op: str,
    tracked: Sequence[str],
    changed_at: str,
    delete_value: str = "DELETE",
    chunk_size: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Type-2 history with [valid_from, valid_to) intervals from a change feed.

    Walking a key's changes in sequence order: an upsert opens a version unless the open
    version already has the same tracked values (null-safe); a new version closes the open
    one; a delete closes the open version and opens none. The open version always carries the
    values of the latest upsert since the last delete, so each decision needs only the
    previous change; ``valid_to`` is the time of the next opening or closing change.

    With ``chunk_size`` a key's changes are split into sequence ranges of that width, so a key
    holding a large share of the feed is walked by many tasks. The result does not depend on
    it. ``keep`` names columns of the opening change to return as well.
    """
    keys = list(key)
    part = F.floor(F.col(sequence) / F.lit(chunk_size)) if chunk_size else F.lit(0).cast("long")
    rows = changes.select(*dict.fromkeys([*keys, sequence, op, changed_at, *tracked, *keep]))
    rows = with_neighbour(rows, keys, sequence, part, F.struct(op, *tracked), "_before")
    before = F.col("_before")
    is_open = before.isNotNull() & (before[op] != delete_value)
    same = F.lit(True)
    for c in tracked:
        same = same & before[c].eqNullSafe(F.col(c))
    is_delete = F.col(op) == delete_value
    effective = rows.where(F.when(is_delete, is_open).otherwise(~(is_open & same)))
    bounded = with_neighbour(effective, keys, sequence, part, F.col(changed_at), "valid_to", following=True)
    return bounded.where(~is_delete).select(
        *keys, *tracked, F.col(changed_at).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), *keep
    )


# ---------------------------------------------------------------------------------------------
# Expectations


@dataclass(frozen=True)
class Rule:
    """A named row check; a null result fails. ``action`` is 'warn', 'quarantine' (the row)
    or 'fail' (its whole batch, see :func:`judge_batches`)."""

    name: str
    check: Column
    action: str = "warn"


def tag_expectations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` (names in rule order, empty if none) and ``quarantined``."""
    failed = F.array_compact(
        F.array(*[F.when(~F.coalesce(r.check, F.lit(False)), F.lit(r.name)) for r in rules])
    )
    quarantine = [r.name for r in rules if r.action in ("quarantine", "fail")]
    tagged = df.withColumn("failed_rules", failed)
    flag = F.arrays_overlap(F.col("failed_rules"), F.array(*[F.lit(n) for n in quarantine])) if quarantine else F.lit(False)
    return tagged.withColumn("quarantined", F.coalesce(flag, F.lit(False)))


def split_expectations(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of a tagged table; together they are the input."""
    return tagged.filter(~F.col("quarantined")), tagged.filter(F.col("quarantined"))


def rule_failure_counts(tagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Failures per rule, one row per rule (zero included), in rule order."""
    counts = tagged.agg(
        *[F.count_if(F.array_contains("failed_rules", r.name)).alias(f"_{i}") for i, r in enumerate(rules)]
    )
    stacked = ", ".join(f"{i}, '{r.name}', '{r.action}', `_{i}`" for i, r in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule_order, rule, action, failures)")


def judge_batches(tagged: DataFrame, rules: Sequence[Rule], batch: str) -> DataFrame:
    """One row per value of ``batch``: whether it may be loaded, its rows, and the failures of each rule.

    A batch in which any row fails a rule whose action is 'fail' is ``aborted``: none of its rows counts
    as loaded or quarantined. Others are ``loaded``. Each rule has a column of its name.
    """
    fatal = [F.array_contains("failed_rules", r.name) for r in rules if r.action == "fail"]
    aborted = F.bool_or(F.greatest(*fatal, F.lit(False), F.lit(False)))
    count = lambda c: F.when(aborted, 0).otherwise(F.count_if(c)).cast("long")
    return tagged.groupBy(batch).agg(
        F.when(aborted, "aborted").otherwise("loaded").alias("status"), F.count(F.lit(1)).alias("input_rows"),
        count(~F.col("quarantined")).alias("loaded_rows"), count(F.col("quarantined")).alias("quarantined_rows"),
        *[F.count_if(F.array_contains("failed_rules", r.name)).alias(r.name) for r in rules],
    )


# ---------------------------------------------------------------------------------------------
# Row-level security


def secure_view(
    df: DataFrame,
    grants: DataFrame,
    principal: str,
    row_key: Column,
    grant_key: str = "value",
    masks: Mapping[str, Column] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``df`` whose ``row_key`` is granted to ``principal``, with masked columns.

    ``grants`` has columns (principal, ``grant_key``). No grant means no rows; a null key never
    matches. This shapes data for one reader; it does not stop anyone reading the base table.
    """
    allowed = grants.filter(F.col("principal") == principal).select(F.col(grant_key).alias("_granted")).distinct()
    shown = df.withColumn("_row_key", row_key).join(allowed, F.col("_row_key") == F.col("_granted"), "left_semi")
    for name, expr in (masks or {}).items():
        shown = shown.withColumn(name, expr)
    return shown.drop("_row_key", *drop)


def grants_table(spark: SparkSession, grants: Mapping[str, Sequence[str]], grant_key: str = "value") -> DataFrame:
    """A (principal, value) grants table from a mapping of principal to granted values."""
    rows = [(p, v) for p, values in grants.items() for v in values]
    return spark.createDataFrame(rows, f"principal string, {grant_key} string")
