"""The fraud report: four rules over the clean, enriched transactions.

1. ``invalid_document`` - the client's passport expired before the transaction day, or is on the
   blocklist from a date on or before it.
2. ``expired_account`` - the transaction day is after the last valid day of the account.
3. ``city_change`` - the same card has a transaction in a different known city within the
   preceding ``city_minutes`` (both ends included); unknown cities are ignored.
4. ``amount_probing`` - an approval directly after ``probe_declines`` declines of the same card,
   the amounts strictly falling, the first at most ``probe_minutes`` before the approval.

Rules 3 and 4 are per-card windows over a bounded look-back. They are evaluated together in one
shuffle over ``(card_no, time slice)`` partitions (see ``operators.timeslice``), so a card with
a huge number of transactions is spread over many tasks, and only cumulative windows are used,
so the work per task is linear in its rows. A daily run reads its day plus the
look-back and gives the same hits as a full run; every flag is ``coalesce``d to false so rows
near the start of the input never differ between the two.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cardledger import schemas
from cardledger.operators.timeslice import MICROS_PER_MINUTE, epoch_micros, time_sliced
from cardledger.plans.enrich import (
    TXN_ENRICH_STEP,
    Warehouse,
    with_profile,
    with_terminal_city,
)
from cardledger.plans.sqlsteps import SqlStep, with_steps
from cardledger.plans.staging import LATEST_TRANSACTIONS_STEP
from cardledger.session import new_work_dir
from cardledger.sources.tables import overwrite_partition, read_table, write_partitioned

RULES = ("invalid_document", "expired_account", "city_change", "amount_probing")

REPORT_COLUMNS = ("txn_id", "txn_ts", "card_no", "client_id", "full_name", "document_no",
                  "amount", "rule", "report_date")


@dataclass(frozen=True)
class FraudRules:
    """Rule thresholds, and the time-slice width used to spread per-card windows."""

    city_minutes: int = 60
    probe_declines: int = 3
    probe_minutes: int = 20
    slice_minutes: int = 240

    @property
    def lookback_minutes(self) -> int:
        return max(self.city_minutes, self.probe_minutes)


DEFAULT_RULES = FraudRules()


def invalid_document_flag(df: DataFrame) -> Column:
    d = F.col("txn_date")
    return (F.coalesce(d > F.col("document_valid_to"), F.lit(False))
            | F.coalesce(d >= F.col("listed_on"), F.lit(False)))


def expired_account_flag(df: DataFrame) -> Column:
    return F.coalesce(F.col("txn_date") > F.col("account_valid_to"), F.lit(False))


def probing_us(declines: int, rows: WindowSpec) -> Column:
    """The time from the first of ``declines`` declines to the approval directly after them, with
    strictly falling amounts throughout; NULL for all other rows."""
    probed = F.col("result") == "APPROVED"
    for k in range(1, declines + 1):
        newer = F.col("amount") if k == 1 else F.lag("amount", k - 1).over(rows)
        probed = probed & (F.lag("result", k).over(rows) == "DECLINED") & (F.lag("amount", k).over(rows) > newer)
    return F.when(probed, F.col("_ts_us") - F.lag("_ts_us", declines).over(rows))


def city_gap_us() -> Column:
    """The time since the card's latest transaction in another known city, from the columns of
    ``with_city_edges``; NULL without one."""
    return F.when(F.col("city").isNotNull(), F.when(F.col("_elsewhere_now"), F.lit(0)).otherwise(
        F.col("_ts_us") - F.col("_before_run_us")))


def with_sequence_flags(txns: DataFrame, rules: FraudRules = DEFAULT_RULES,
                        city: bool = True, probing: bool = True, apart: tuple[str, ...] = ()) -> DataFrame:
    """Add ``city_change`` and ``amount_probing`` flags to transactions carrying ``city``.

    Needs ``txn_id, txn_ts, card_no, amount, result`` and, for the city rule, ``city``. Rows that
    differ in the columns ``apart`` don't see each other.
    """
    look_us = rules.lookback_minutes * MICROS_PER_MINUTE
    slice_us = max(rules.slice_minutes * MICROS_PER_MINUTE, look_us)
    base = txns.withColumn("_ts_us", epoch_micros("txn_ts"))
    sliced = time_sliced(base, "_ts_us", look_us, slice_us)
    part = ["card_no", *apart, "_slice"]
    flags = {}
    if probing:
        w_rows = Window.partitionBy(*part).orderBy("_ts_us", "txn_id")
        flags["amount_probing"] = F.coalesce(
            probing_us(rules.probe_declines, w_rows) <= rules.probe_minutes * MICROS_PER_MINUTE, F.lit(False))
    if city:
        sliced = with_city_edges(sliced, part)
        flags["city_change"] = F.coalesce(city_gap_us() <= rules.city_minutes * MICROS_PER_MINUTE, F.lit(False))
    return sliced.withColumns(flags).where("_own").drop(
        "_ts_us", "_slice", "_own", "_before_run_us", "_elsewhere_now")


def card_velocity(latest: DataFrame, minutes: int = 60, most: int = 4, slice_minutes: int = 240) -> DataFrame:
    """Transactions whose card was used more than ``most`` times in the ``minutes`` up to them.

    Both ends of the interval count, and so do all transactions of the same second. Each
    transaction adds one at its own time and takes it back after the interval, so a running sum per
    (card, time slice) gives the count, with work linear in a card's transactions.
    """
    look = minutes * MICROS_PER_MINUTE
    base = latest.select("txn_id", "card_no", "txn_date", epoch_micros("txn_ts").alias("_ts_us"))
    sliced = time_sliced(base, "_ts_us", look, max(slice_minutes * MICROS_PER_MINUTE, look))
    at = F.col("_ts_us")
    events = sliced.select("txn_id", "card_no", "txn_date", "_slice", F.explode(F.array(
        F.struct(at.alias("at"), F.lit(1).alias("n"), "_own"),
        F.struct((at + look + 1).alias("at"), F.lit(-1).alias("n"), F.lit(False).alias("_own")))).alias("e"))
    w = Window.partitionBy("card_no", "_slice").orderBy("e.at").rangeBetween(Window.unboundedPreceding, 0)
    return events.withColumn("txns_1h", F.sum("e.n").over(w)).where(F.col("e._own") & (F.col("txns_1h") > most)).select(
        "txn_id", "card_no", "txns_1h", F.lit("card_velocity").alias("rule"), F.col("txn_date").alias("report_date"))


def with_city_edges(rows: DataFrame, part: list[str]) -> DataFrame:
    """For each row with a known city, what other known cities came up to it within ``part``.

    In (time, id) order, known cities form runs of equal values. The latest earlier row with another
    city is the row just before the current run (``_before_run_us``, its time). ``_elsewhere_now``
    tells whether a row of the same time has another city, be it earlier or later in the order. All
    windows share one sort, and each is one pass over it, whatever the number of rows in a time frame.
    """
    known_ts = F.when(F.col("city").isNotNull(), F.col("_ts_us"))
    in_order = Window.partitionBy(*part).orderBy("_ts_us", "txn_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "_pc": F.last("city", ignorenulls=True).over(before),
        "_pt": F.last(known_ts, ignorenulls=True).over(before)})
    rows = rows.withColumn("_mark", F.when(
        F.col("city").isNotNull() & (F.col("_pc").isNull() | (F.col("_pc") != F.col("city"))),
        F.struct(F.when(F.col("_pc").isNotNull(), F.col("_pt")).alias("t"))))
    rows = rows.withColumn("_before_run_us", F.when(
        F.col("city").isNotNull(), F.last("_mark", ignorenulls=True).over(upto).getField("t")))
    now = Window.partitionBy(*part, "_ts_us")
    rows = rows.withColumn("_elsewhere_now", F.min("city").over(now) != F.max("city").over(now))
    return rows.drop("_pc", "_pt", "_mark")


def evaluate_rules(latest: DataFrame, profiles: DataFrame, history: DataFrame,
                   rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Clean transactions, enriched, with one boolean column per rule."""
    with_city = with_terminal_city(latest, history)
    flagged = with_sequence_flags(with_city, rules)
    full = with_profile(flagged, profiles)
    return full.withColumns({"invalid_document": invalid_document_flag(full),
                             "expired_account": expired_account_flag(full)})


def hits_of(flagged: DataFrame, *also: str) -> DataFrame:
    """One report row per transaction and rule that fired, with the columns ``also``."""
    any_hit = None
    for r in RULES:
        any_hit = F.col(r) if any_hit is None else any_hit | F.col(r)
    fired = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return (flagged.where(any_hit)
            .select("*", F.explode(fired).alias("rule"))
            .select("txn_id", "txn_ts", "card_no", "client_id", "full_name", "document_no",
                    "amount", "rule", F.col("txn_date").alias("report_date"), *also))


def fraud_report(latest: DataFrame, profiles: DataFrame, history: DataFrame,
                 rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    return hits_of(evaluate_rules(latest, profiles, history, rules))


def report_from_fact(spark: SparkSession, fact_path: str, profiles: DataFrame,
                     history: DataFrame, day: dt.date,
                     rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """The report rows of ``day``, reading only that day and the rules' look-back from the
    fact table partitioned by ``txn_date``."""
    start = dt.datetime.combine(day, dt.time()) - dt.timedelta(minutes=rules.lookback_minutes)
    fact = read_table(spark, fact_path, schemas.TRANSACTIONS).where(
        F.col("txn_date").between(F.lit(start.date()), F.lit(day))
        & (F.col("txn_ts") >= F.lit(start)))
    return fraud_report(fact, profiles, history, rules).where(F.col("report_date") == F.lit(day))


def refresh_report_day(spark: SparkSession, fact_path: str, report_path: str,
                       profiles: DataFrame, history: DataFrame, day: dt.date,
                       rules: FraudRules = DEFAULT_RULES) -> None:
    """Recompute ``day`` and replace only its report partition (emptied when no hits remain)."""
    rows = report_from_fact(spark, fact_path, profiles, history, day, rules)
    overwrite_partition(rows.drop("report_date"), report_path, "report_date", day)


def rule_rows(flagged: DataFrame, rule: str) -> DataFrame:
    return flagged.where(F.col(rule)).select(
        "txn_id", F.lit(rule).alias("rule"), F.col("txn_date").alias("report_date"))


def fraud_invalid_document_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.of(spark, source_dir)
    e = with_profile(wh.latest(), wh.card_profiles())
    return rule_rows(e.withColumn("invalid_document", invalid_document_flag(e)),
                     "invalid_document")


def fraud_expired_account_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.of(spark, source_dir)
    contracts = wh.cards().select("card_no", "account_no").join(
        wh.accounts().select("account_no", F.col("valid_to").alias("account_valid_to")), "account_no")
    e = wh.latest().join(contracts, "card_no")
    return rule_rows(e.withColumn("expired_account", expired_account_flag(e)), "expired_account")


def fraud_city_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.of(spark, source_dir)
    t = with_terminal_city(wh.latest(), wh.terminal_history())
    return rule_rows(with_sequence_flags(t, probing=False), "city_change")


def fraud_amount_probing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.of(spark, source_dir)
    return rule_rows(with_sequence_flags(wh.latest(), city=False), "amount_probing")


def full_report(wh: Warehouse, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    return fraud_report(wh.latest(), wh.card_profiles(), wh.terminal_history(), rules)


def card_velocity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_velocity(Warehouse.of(spark, source_dir).latest())


def fraud_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the report partitioned by ``report_date`` and return it as stored."""
    path = new_work_dir(spark, "fraud-report")
    write_partitioned(full_report(Warehouse.of(spark, source_dir)), path, "report_date")
    return read_table(spark, path, schemas.FRAUD_REPORT).select(*REPORT_COLUMNS)


DAILY_REPORT_DAY = dt.date(2025, 9, 15)


def fraud_report_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact by day, then refresh the report of 2025-09-15 from it alone."""
    wh = Warehouse.of(spark, source_dir)
    root = new_work_dir(spark, "fraud-daily")
    fact_path, report_path = f"{root}/transactions", f"{root}/fraud_report"
    write_partitioned(wh.latest(), fact_path, "txn_date")
    refresh_report_day(spark, fact_path, report_path, wh.card_profiles(), wh.terminal_history(),
                       DAILY_REPORT_DAY)
    return read_table(spark, report_path, schemas.FRAUD_REPORT).select(*REPORT_COLUMNS)


def fraud_summary(report: DataFrame) -> DataFrame:
    """Per day and rule: hits, distinct cards, distinct known clients, amount involved."""
    return report.groupBy("report_date", "rule").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("card_no").alias("cards"),
        F.count_distinct("client_id").alias("clients"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"))


def fraud_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud_summary(full_report(Warehouse.of(spark, source_dir)))


GRID_FIRST_DAY = dt.date(2025, 9, 1)
GRID_LAST_DAY = dt.date(2025, 9, 30)


def fraud_daily_grid(spark: SparkSession, report: DataFrame, latest: DataFrame,
                     first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every day of the period by every rule, with hits, the day's clean transactions and the
    share; zeros where nothing happened. The grid is generated, not joined: days x rules."""
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("report_date")
    ).select("report_date", F.explode(F.array(*[F.lit(r) for r in RULES])).alias("rule"))
    hits = report.groupBy("report_date", "rule").agg(F.count(F.lit(1)).alias("hits"))
    txns = latest.groupBy(F.col("txn_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("txns"))
    g = (grid.join(hits, ["report_date", "rule"], "left").join(txns, "report_date", "left")
         .select("report_date", "rule", F.coalesce("hits", F.lit(0)).alias("hits"),
                 F.coalesce("txns", F.lit(0)).alias("txns")))
    return g.withColumn("hit_share", F.when(F.col("txns") == 0, F.lit(0.0)).otherwise(
        F.col("hits").cast("double") / F.col("txns")))


def fraud_daily_grid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.of(spark, source_dir)
    return fraud_daily_grid(spark, full_report(wh), wh.latest(), GRID_FIRST_DAY, GRID_LAST_DAY)


def rule_overlap(report: DataFrame) -> DataFrame:
    """Which rules fire together: one row per combination of rules hitting a transaction
    (names sorted, joined with '+'), with the transactions and money involved."""
    per_txn = report.groupBy("txn_id").agg(
        F.array_join(F.array_sort(F.collect_set("rule")), "+").alias("rules"),
        F.first("amount").alias("amount"))
    return per_txn.groupBy("rules").agg(F.count(F.lit(1)).alias("txns"),
                                        F.sum("amount").cast("decimal(28,2)").alias("amount"))


def fraud_rule_overlap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rule_overlap(full_report(Warehouse.of(spark, source_dir)))


# DuckDB formulation: the window rules as self joins over the enriched rows.
FRAUD_REPORT_STEP = SqlStep("fraud_report", """
SELECT e.txn_id, e.txn_ts, e.card_no, e.client_id, e.full_name, e.document_no, e.amount, r.rule,
       e.txn_date AS report_date
FROM txn_enrich e JOIN (
  SELECT txn_id, 'invalid_document' AS rule FROM txn_enrich
  WHERE txn_date > document_valid_to OR txn_date >= listed_on
  UNION ALL
  SELECT txn_id, 'expired_account' FROM txn_enrich WHERE txn_date > account_valid_to
  UNION ALL
  SELECT DISTINCT a.txn_id, 'city_change' FROM txn_enrich a JOIN txn_enrich b
    ON a.card_no = b.card_no AND b.txn_ts BETWEEN a.txn_ts - INTERVAL 60 MINUTE AND a.txn_ts
   AND a.city IS NOT NULL AND b.city IS NOT NULL AND a.city <> b.city
  UNION ALL
  SELECT txn_id, 'amount_probing' FROM (
    SELECT txn_id, result, amount, txn_ts,
           lag(result, 1) OVER w AS r1, lag(result, 2) OVER w AS r2, lag(result, 3) OVER w AS r3,
           lag(amount, 1) OVER w AS a1, lag(amount, 2) OVER w AS a2, lag(amount, 3) OVER w AS a3,
           lag(txn_ts, 3) OVER w AS t3
    FROM latest_transactions WINDOW w AS (PARTITION BY card_no ORDER BY txn_ts, txn_id)) p
  WHERE result = 'APPROVED' AND r1 = 'DECLINED' AND r2 = 'DECLINED' AND r3 = 'DECLINED'
    AND a3 > a2 AND a2 > a1 AND a1 > amount AND t3 >= txn_ts - INTERVAL 20 MINUTE
) r ON r.txn_id = e.txn_id
""", (TXN_ENRICH_STEP,))


def _rule_sql(rule: str) -> str:
    return with_steps(f"SELECT txn_id, rule, report_date FROM fraud_report WHERE rule = '{rule}'",
                      FRAUD_REPORT_STEP)


FRAUD_INVALID_DOCUMENT_SQL = _rule_sql("invalid_document")
FRAUD_EXPIRED_ACCOUNT_SQL = _rule_sql("expired_account")
FRAUD_CITY_CHANGE_SQL = _rule_sql("city_change")
FRAUD_AMOUNT_PROBING_SQL = _rule_sql("amount_probing")
FRAUD_REPORT_SQL = with_steps("SELECT * FROM fraud_report", FRAUD_REPORT_STEP)
FRAUD_REPORT_DAILY_SQL = with_steps(
    f"SELECT * FROM fraud_report WHERE report_date = DATE '{DAILY_REPORT_DAY}'", FRAUD_REPORT_STEP)
FRAUD_SUMMARY_SQL = with_steps("""
SELECT report_date, rule, count(*) AS hits, count(DISTINCT card_no) AS cards,
       count(DISTINCT client_id) AS clients, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM fraud_report GROUP BY report_date, rule
""", FRAUD_REPORT_STEP)
FRAUD_DAILY_GRID_SQL = with_steps(f"""
SELECT g.report_date, g.rule, coalesce(h.hits, 0) AS hits, coalesce(t.txns, 0) AS txns,
       CASE WHEN coalesce(t.txns, 0) = 0 THEN 0.0 ELSE coalesce(h.hits, 0) / t.txns END AS hit_share
FROM (SELECT CAST(d AS DATE) AS report_date, rule
      FROM generate_series(DATE '{GRID_FIRST_DAY}', DATE '{GRID_LAST_DAY}', INTERVAL 1 DAY) s(d),
           (VALUES ('invalid_document'), ('expired_account'), ('city_change'), ('amount_probing')) r(rule)) g
LEFT JOIN (SELECT report_date, rule, count(*) AS hits FROM fraud_report GROUP BY 1, 2) h
  ON h.report_date = g.report_date AND h.rule = g.rule
LEFT JOIN (SELECT txn_date, count(*) AS txns FROM latest_transactions GROUP BY 1) t
  ON t.txn_date = g.report_date
""", FRAUD_REPORT_STEP)

FRAUD_RULE_OVERLAP_SQL = with_steps("""
SELECT rules, count(*) AS txns, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT txn_id, string_agg(rule, '+' ORDER BY rule) AS rules, any_value(amount) AS amount
      FROM fraud_report GROUP BY txn_id) t
GROUP BY rules
""", FRAUD_REPORT_STEP)

CARD_VELOCITY_SQL = with_steps("""
SELECT txn_id, card_no, txns_1h, 'card_velocity' AS rule, txn_date AS report_date
FROM (SELECT *, count(*) OVER (PARTITION BY card_no ORDER BY txn_ts
                               RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW) AS txns_1h
      FROM latest_transactions) t
WHERE txns_1h > 4
""", LATEST_TRANSACTIONS_STEP)
