"""Profile of the source feeds before loading: gaps, distinct values, padding, range and skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.conform import WHITESPACE
from cardledger.sources.feeds import FEED_SCHEMAS, Feeds

PROFILED_FEEDS = ("src_transactions", "src_cards", "src_accounts", "src_customers", "src_blocklist", "src_terminals")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``tables``, over all their rows as they stand.

    Each table is read once. Equal values are counted before they are moved, so a value that fills
    a column is one row per task, and distinct values and the most frequent one are exact.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = [t.select(F.lit(name).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), t[c].cast("string").alias("value")) for c in t.columns])).alias("cell"))
        for name, t in tables.items()]
    counted = (reduce(DataFrame.union, cells).select("table_name", "cell.*")
               .groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n")))
    # Columns of empty tables have no cells, but still a row in the profile.
    every = spark.createDataFrame([(name, c, None, 0) for name, t in tables.items() for c in t.columns], counted.schema)
    numbers = [f"{name}.{f.name}" for name, t in tables.items() for f in t.schema.fields if isinstance(f.dataType, T.NumericType)]
    # Text sorts by code point, and so do dates and times as they are written here; numbers don't.
    by_value = F.when(F.concat_ws(".", "table_name", "column_name").isin(numbers), F.col("value").cast("decimal(38,9)"))
    value, n = F.col("value"), F.col("n")
    ordered = F.when(value.isNotNull(), F.struct(by_value.alias("number"), value.alias("text")))
    padded = value.rlike(rf"\A{WHITESPACE}|{WHITESPACE}\z")

    def rows_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, n).otherwise(0))

    return counted.union(every).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), rows_where(value.isNull()).alias("nulls"), F.count("value").alias("distinct_values"),
        rows_where(padded).alias("padded"), F.coalesce(F.max(F.when(value.isNotNull(), n)), F.lit(0)).alias("top_rows"),
        F.min(ordered)["text"].alias("min_value"), F.max(ordered)["text"].alias("max_value"))


def feed_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return profile_columns({name: getattr(feeds, name.removeprefix("src_")) for name in PROFILED_FEEDS})


def _column_sql(table: str, column: str) -> str:
    ws = r"[\t\n\x0B\f\r\p{Z}]"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS nulls,
       count(DISTINCT {column}) AS distinct_values,
       count(*) FILTER (regexp_matches(CAST({column} AS VARCHAR), '^{ws}|{ws}$')) AS padded,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}) g) AS top_rows,
       CAST(min({column}) AS VARCHAR) AS min_value, CAST(max({column}) AS VARCHAR) AS max_value
FROM {table}"""


FEED_PROFILE_SQL = "\nUNION ALL".join(_column_sql(t, c) for t in PROFILED_FEEDS for c in FEED_SCHEMAS[t].names)
