"""Tables in the session catalog: create-if-absent loads and documented rebuilds.

Schemas are created with an explicit location under the shared folder, so their tables live
on storage every executor can reach and survive the loss of any one of them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import shared_dir

_NAME = re.compile(r"^[A-Za-z0-9_]+$")


def check_name(name: str) -> str:
    """Reject names that would need quoting; a '-' in particular is refused."""
    if "-" in name:
        raise ValueError(f"name {name!r} contains '-', which is not allowed")
    if not _NAME.match(name):
        raise ValueError(f"name {name!r} must hold only letters, digits and '_'")
    return name


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """CREATE SCHEMA IF NOT EXISTS, placed under the shared folder unless told otherwise.

    A schema the catalog already knows is used as it is. A new one gets a folder of its own
    for this application, so a session whose catalog does not outlive it (no persistent
    metastore) never collides with the tables of an earlier session.
    """
    check_name(schema)
    if spark.catalog.databaseExists(schema):
        return
    app = re.sub(r"[^A-Za-z0-9_-]", "_", spark.sparkContext.applicationId)
    location = location or f"{shared_dir(spark)}/warehouse/{app}/{schema}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)} LOCATION '{location}'")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def load_table(spark: SparkSession, df: DataFrame, schema: str, table: str, create_schema: bool = True) -> DataFrame:
    """Write ``df`` as ``schema.table`` only if that table does not exist yet.

    An existing table keeps its rows even when ``df`` differs, so calling twice is the same as
    calling once. With ``create_schema`` off a missing schema is an error.
    """
    check_name(schema)
    check_name(table)
    name = f"{schema}.{table}"
    if create_schema:
        ensure_schema(spark, schema)
    elif not spark.catalog.databaseExists(schema):
        raise ValueError(f"schema {schema!r} does not exist")
    if not table_exists(spark, name):
        df.write.format("parquet").mode("ignore").saveAsTable(quote(name))
    return spark.table(quote(name))


def with_column_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach column comments as column metadata; they reach the catalog on save."""
    unknown = set(comments) - set(df.columns)
    if unknown:
        raise ValueError(f"comments for unknown columns: {sorted(unknown)}")
    return df.select(
        [F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c) for c in df.columns]
    )


def _sql_text(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    comment: str | None = None,
    column_comments: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rebuild ``name`` from ``df`` with a table comment, column comments and properties.

    Whatever the table held before is replaced. ``df`` must not read the table it replaces;
    build it from another table or checkpoint it first. Returns one row per column with its
    name, type and comment.
    """
    for part in name.split("."):
        check_name(part)
    if "." in name:
        ensure_schema(spark, name.split(".")[0])
    out = with_column_comments(df, column_comments or {})
    out.write.format("parquet").mode("overwrite").saveAsTable(quote(name))
    set_documentation(spark, name, comment, properties)
    return describe_columns(spark, name)


def set_documentation(spark: SparkSession, name: str, comment: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Set the table comment and table properties of a catalog table."""
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {quote(name)} IS {_sql_text(comment)}")
    if properties:
        assignments = ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ({assignments})")


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Column name, type and comment of a catalog table."""
    described = spark.sql(f"DESCRIBE TABLE {quote(name)}")
    return described.filter(~F.col("col_name").startswith("#") & (F.col("col_name") != "")).select(
        "col_name", "data_type", "comment"
    )
