"""String, date, numeric, collection and JSON functions applied to warehouse rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.plans.dimensions import CUSTOMER_DIMENSION_STEP
from cardledger.plans.enrich import Warehouse
from cardledger.plans.sqlsteps import with_steps
from cardledger.plans.staging import LATEST_TRANSACTIONS_STEP


def _initial(c: str) -> F.Column:
    return F.concat(F.substring(c, 1, 1), F.lit("."))


def phone_digits(phone: str) -> F.Column:
    """The digits before the first letter; a number that starts with the trunk prefix 8 gets 7."""
    before_letter = F.regexp_extract(phone, r"^[^\p{L}]*", 0)
    digits = F.regexp_replace(before_letter, r"[^0-9]", "")
    return F.when((F.length(digits) == 11) & digits.startswith("8"),
                  F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits)


def client_name_parts(customers: DataFrame) -> DataFrame:
    initial = _initial
    short = F.concat(F.col("last_name"), F.lit(" "), initial("first_name"),
                     F.when(F.col("patronymic").isNotNull(), initial("patronymic"))
                     .otherwise(F.lit("")))
    digits = phone_digits("phone")
    return customers.select(
        "client_id", F.upper("last_name").alias("last_upper"), short.alias("short_name"),
        F.substring("document_no", 1, 4).alias("doc_series"),
        F.expr("substring(document_no, 5)").alias("doc_number"),
        digits.alias("phone_digits"),
        F.when((F.length(digits) == 11) & digits.startswith("7"), F.concat(F.lit("+"), digits))
        .alias("phone_e164"),
        F.char_length("full_name").alias("name_chars"))


def calendar_fields(latest: DataFrame) -> DataFrame:
    d = F.col("txn_date")
    return latest.select(
        "txn_id", "txn_date", (F.weekday(d) + 1).alias("iso_weekday"),
        F.date_sub(d, F.weekday(d)).alias("week_start"), F.last_day(d).alias("month_end"),
        F.datediff(F.last_day(d), d).alias("days_to_month_end"),
        (F.hour("txn_ts") * 60 + F.minute("txn_ts")).alias("minute_of_day"),
        F.date_format("txn_ts", "dd.MM.yyyy HH:mm:ss").alias("ts_text"))


def amount_math(latest: DataFrame) -> DataFrame:
    """Rounding, bucketing, logarithm, safe ratio. The day totals are one row per day and are
    joined back rather than computed by a window over a whole day."""
    day_sum = latest.groupBy("txn_date").agg(F.sum("amount").alias("_day_sum"))
    a = F.col("amount")
    return latest.join(F.broadcast(day_sum), "txn_date").select(
        "txn_id", F.round(a, -2).cast("decimal(18,2)").alias("rounded_100"),
        (F.floor(a / 1000) * 1000).cast("decimal(18,2)").alias("floor_1000"),
        F.when(a > 0, F.log10(a.cast("double"))).alias("log10_amount"),
        F.when(a < 100000, F.floor(a / 5000) + 1).otherwise(21).cast("int").alias("bucket"),
        F.try_divide(a.cast("double"), F.col("_day_sum").cast("double")).alias("day_share"),
        (F.col("txn_id") % 7).cast("int").alias("id_mod_7"))


MONTH_FIRST = dt.date(2025, 9, 1)
MONTH_LAST = dt.date(2025, 9, 30)


def card_collections(latest: DataFrame, first_day=MONTH_FIRST, last_day=MONTH_LAST) -> DataFrame:
    """Per card: active and idle days, terminals, and a map of counts per operation type.

    The first aggregation is per (card, op_type) with partial sets, so a busy card is reduced
    map-side before its rows meet; sets are bounded by days and terminals."""
    per_op = latest.groupBy("card_no", "op_type").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("txn_date").alias("d"),
        F.collect_set("terminal_id").alias("t"))
    per_card = per_op.groupBy("card_no").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("d")))).alias("active_days"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("t")))).alias("terminals"),
        F.map_from_entries(F.collect_list(F.struct("op_type", "n"))).alias("op_counts"))
    month = F.sequence(F.lit(first_day), F.lit(last_day))
    return per_card.select("card_no", "active_days",
                           F.array_except(month, F.col("active_days")).alias("idle_days"),
                           "terminals", "op_counts")


def json_member_k(events: DataFrame) -> DataFrame:
    """``k`` when ``props`` is a JSON object whose member "k" is a 64-bit integer; ``has_k``
    when the object has a member "k" of any value."""
    keys = F.json_object_keys("props")
    # Spark's JSON functions forgive single quotes or text after the object, but not the same ones.
    # A stray bracket closes the list around the text early, but not an object around it.
    alone = F.json_array_length(F.concat(F.lit("["), "props", F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"all":'), "props", F.lit("}"))) == F.array(F.lit("all"))
    well_formed = alone & member & F.try_parse_json("props").isNotNull()
    has_k = F.coalesce(well_formed & F.array_contains(keys, "k"), F.lit(False))
    k = F.from_json("props", "k bigint", {"mode": "PERMISSIVE"}).getField("k")
    return events.select("event_id", F.when(has_k, k).alias("k"), has_k.alias("has_k"))


def fn_string_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return client_name_parts(Warehouse.of(spark, source_dir).customers())


def fn_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar_fields(Warehouse.of(spark, source_dir).latest())


def fn_math_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_math(Warehouse.of(spark, source_dir).latest())


def fn_array_map_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_collections(Warehouse.of(spark, source_dir).latest())


def fn_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return json_member_k(Warehouse.of(spark, source_dir).feeds.events)


FN_STRING_SQL = with_steps("""
SELECT client_id, upper(last_name) AS last_upper,
       last_name || ' ' || substr(first_name, 1, 1) || '.'
         || CASE WHEN patronymic IS NOT NULL THEN substr(patronymic, 1, 1) || '.' ELSE '' END AS short_name,
       substr(document_no, 1, 4) AS doc_series, substr(document_no, 5) AS doc_number,
       d AS phone_digits, CASE WHEN length(d) = 11 AND d LIKE '7%' THEN '+' || d END AS phone_e164,
       CAST(length(full_name) AS INTEGER) AS name_chars
FROM (SELECT *, CASE WHEN length(d0) = 11 AND d0 LIKE '8%' THEN '7' || substr(d0, 2) ELSE d0 END AS d
      FROM (SELECT *, regexp_replace(regexp_extract(phone, '^[^\\p{L}]*', 0), '[^0-9]', '', 'g') AS d0
            FROM customer_dimension) a) b
""", CUSTOMER_DIMENSION_STEP)

FN_DATE_SQL = with_steps("""
SELECT txn_id, txn_date, CAST(isodow(txn_date) AS INTEGER) AS iso_weekday,
       CAST(date_trunc('week', txn_date) AS DATE) AS week_start, last_day(txn_date) AS month_end,
       CAST(last_day(txn_date) - txn_date AS INTEGER) AS days_to_month_end,
       CAST(hour(txn_ts) * 60 + minute(txn_ts) AS INTEGER) AS minute_of_day,
       strftime(txn_ts, '%d.%m.%Y %H:%M:%S') AS ts_text
FROM latest_transactions
""", LATEST_TRANSACTIONS_STEP)

FN_MATH_SQL = with_steps("""
SELECT txn_id,
       CAST(CASE WHEN amount >= 0 THEN floor(amount / 100 + 0.5) ELSE ceil(amount / 100 - 0.5) END * 100
            AS DECIMAL(18,2)) AS rounded_100,
       CAST(floor(amount / 1000) * 1000 AS DECIMAL(18,2)) AS floor_1000,
       CASE WHEN amount > 0 THEN log10(CAST(amount AS DOUBLE)) END AS log10_amount,
       CAST(CASE WHEN amount < 100000 THEN floor(amount / 5000) + 1 ELSE 21 END AS INTEGER) AS bucket,
       CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER (PARTITION BY txn_date) AS DOUBLE), 0) AS day_share,
       CAST(txn_id % 7 AS INTEGER) AS id_mod_7
FROM latest_transactions
""", LATEST_TRANSACTIONS_STEP)

FN_ARRAY_MAP_SQL = with_steps("""
SELECT a.card_no, a.active_days,
       list_sort(list_filter(cal.days, lambda x: NOT list_contains(a.active_days, x))) AS idle_days,
       a.terminals, o.op_counts
FROM (SELECT card_no, list_sort(list_distinct(list(txn_date))) AS active_days,
             list_sort(list_distinct(list(terminal_id))) AS terminals
      FROM latest_transactions GROUP BY card_no) a
JOIN (SELECT card_no, map_from_entries(list(struct_pack(k := op_type, v := n))) AS op_counts
      FROM (SELECT card_no, op_type, count(*) AS n FROM latest_transactions GROUP BY 1, 2) x
      GROUP BY card_no) o ON o.card_no = a.card_no
CROSS JOIN (SELECT list(CAST(d AS DATE)) AS days
            FROM generate_series(DATE '2025-09-01', DATE '2025-09-30', INTERVAL 1 DAY) s(d)) cal
""", LATEST_TRANSACTIONS_STEP)

FN_JSON_SQL = """
SELECT event_id,
       CASE WHEN is_obj AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS k,
       coalesce(is_obj AND json_exists(props, '$.k'), false) AS has_k
FROM (SELECT event_id, props,
             coalesce(json_valid(props) AND json_type(props) = 'OBJECT', false) AS is_obj
      FROM events) e
"""
