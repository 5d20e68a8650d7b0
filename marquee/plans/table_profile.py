"""A profile of every column of the published tables, to spot empty or broken ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import marts, staging


def _text(name: str, kind: str) -> Column:
    """A value as text that is equal exactly where values are: instants by their microseconds, -0 as 0."""
    value = F.unix_micros(name) if kind == "timestamp" else F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)
    return value.cast("string")


def _values(table: DataFrame) -> DataFrame:
    """Per column position: rows, nulls and distinct values, all counted in one pass."""
    items = [F.struct(F.lit(k).alias("position"), _text(name, kind).alias("value")) for k, (name, kind) in enumerate(table.dtypes, 1)]
    counted = table.select(F.inline(F.array(*items))).groupBy("position", "value").agg(F.count("*").alias("n"))
    return counted.groupBy("position").agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                                           F.count("value").alias("distinct_values"))


def profile_tables(spark: SparkSession, names) -> DataFrame:
    """One row per column of the tables or views with these names; those of empty tables count zero."""
    tables = {name: spark.table(name) for name in names}
    columns = [(t, name, k, kind) for t, df in tables.items() for k, (name, kind) in enumerate(df.dtypes, 1)]
    listed = spark.createDataFrame(columns, "table_name string, column_name string, position int, column_type string")
    found = reduce(DataFrame.unionByName, (_values(df).withColumn("table_name", F.lit(t)) for t, df in tables.items()))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "nulls", "distinct_values")]
    return listed.join(found, ["table_name", "position"], "left").select("table_name", "column_name", "position", "column_type", *counts)


def _profile_sql() -> str:
    tables = {
        "stg_event": staging.STG_EVENT_SQL, "stg_event_prices": staging.STG_EVENT_PRICES_SQL,
        "stg_event_classifications": staging.STG_EVENT_CLASSIFICATIONS_SQL, "stg_event_presales": staging.STG_EVENT_PRESALES_SQL,
        "stg_event_venues": staging.STG_EVENT_VENUES_SQL, "stg_event_attractions": staging.STG_EVENT_ATTRACTIONS_SQL,
        "prod_event_details": marts.PROD_EVENT_DETAILS_SQL, "prod_event_attractions": marts.PROD_EVENT_ATTRACTIONS_SQL,
    }
    built = ", ".join(f"built_{name} AS MATERIALIZED (SELECT * FROM ({sql}))" for name, sql in tables.items())
    rows = [
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {k}::INT AS position, '{kind}' AS column_type, count(*) AS row_count, "
        f"count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values FROM built_{table}"
        for table in tables for k, (column, kind) in enumerate((c.split() for c in schemas.TABLE_SCHEMAS[table].split(", ")), 1)
    ]
    return f"WITH {built} " + " UNION ALL ".join(rows)


# Reference SQL (DuckDB).
TABLE_PROFILE_SQL = _profile_sql()
