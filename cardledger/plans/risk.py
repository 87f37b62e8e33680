"""How likely each card is to raise a fraud alert in the next ten days, learned from its past use.

A model is trained on what the cards did up to a day and what happened in the ten days after it. The
stored model then scores the cards of any later day from the same features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.plans.enrich import Warehouse, with_terminal_city
from cardledger.plans.fraud import with_sequence_flags
from cardledger.plans.staging import conform_transactions, latest_from_conformed
from cardledger.plans.terminals import terminal_history
from cardledger.session import new_work_dir
from cardledger.sources.tables import stored

DAYS = 10  # both of past use and of what is foretold
KNOWN_UNTIL = dt.date(2025, 9, 20)
FEATURES = ("txns", "declined", "active_days", "idle_days", "cities", "terminals", "alerts", "far_apart", "amount", "busiest_day")


def daily_use(latest: DataFrame, history: DataFrame) -> DataFrame:
    """One row per card and day: its transactions, places and alerts of the two rules on card use."""
    flagged = with_sequence_flags(with_terminal_city(latest, history))
    return flagged.groupBy("card_no", "txn_date").agg(
        F.count("*").alias("txns"), F.count_if(F.col("result") == "DECLINED").alias("declined"),
        F.count_if(F.col("city_change") | F.col("amount_probing")).alias("alerts"), F.collect_set("city").alias("cities"),
        F.approx_count_distinct("terminal_id").alias("terminals"), F.sum("amount").cast("double").alias("amount"))


def card_features(daily: DataFrame, day: dt.date) -> DataFrame:
    """One row per card used by the end of ``day``, with the ``FEATURES`` of its last ten days.

    Amounts and counts go in by their logarithm. A card not used in these days has zeros.
    """
    recent = F.col("txn_date") > F.lit(day - dt.timedelta(days=DAYS))
    values = {name: F.sum(F.when(recent, F.col(name))) for name in ("txns", "declined", "alerts", "terminals", "amount")} | {
        "far_apart": F.sum(F.when(recent & (F.size("cities") > 1), F.col("txns") * (F.size("cities") - 1))),
        "active_days": F.count_if(recent), "busiest_day": F.max(F.when(recent, F.col("txns"))),
        "idle_days": F.datediff(F.lit(day), F.max("txn_date")),
        "cities": F.size(F.array_distinct(F.flatten(F.collect_list(F.when(recent, F.col("cities"))))))}
    return daily.where(F.col("txn_date") <= F.lit(day)).groupBy("card_no").agg(
        *[F.log1p(F.coalesce(values[name], F.lit(0)).cast("double")).alias(name) for name in FEATURES])


def with_outcome(cards: DataFrame, daily: DataFrame, day: dt.date, name: str) -> DataFrame:
    """``cards`` and whether each has an alert in the ten days after ``day``."""
    after = F.col("txn_date").between(F.lit(day + dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=DAYS)))
    alerted = daily.where(after & (F.col("alerts") > 0)).select("card_no").distinct().withColumn(name, F.lit(True))
    return cards.join(alerted, "card_no", "left").withColumn(name, F.coalesce(name, F.lit(False)))


def train(daily: DataFrame, day: dt.date) -> PipelineModel:
    """A model of the alerts of the ten days up to ``day``, from the use of cards before these."""
    before = day - dt.timedelta(days=DAYS)
    cards = with_outcome(card_features(daily, before), daily, before, "alerted").withColumn("alerted", F.col("alerted").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(labelCol="alerted", regParam=0.01)]).fit(cards)


def scores(model: PipelineModel, cards: DataFrame) -> DataFrame:
    """``card_no`` and ``score``, the estimated probability of an alert, for a table of ``card_features``."""
    return model.transform(cards).select("card_no", F.round(vector_to_array("probability")[1], 6).alias("score"))


def versions_by_delivery(transactions: DataFrame, known_until: dt.date) -> DataFrame:
    """The newest version of each operation among the files up to ``known_until`` (``delivery`` 1), and
    among the later ones (2) and those without a date (0); ``newest`` marks the newest of all."""
    until = F.lit(known_until)
    delivery = F.when(F.col("file_date") > until, 2).when(F.col("file_date") <= until, 1).otherwise(0)
    lines = conform_transactions(transactions.repartition("txn_id")).withColumn("delivery", delivery)
    return latest_from_conformed(lines, "delivery").drop("op_type", "file_name").withColumn(
        "newest", F.col("delivery") == F.max("delivery").over(Window.partitionBy("txn_id")))


def card_risk_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on what was known on 2025-09-20, store the model, and score all cards of that day with it."""
    wh, root = Warehouse.of(spark, source_dir), new_work_dir(spark, "card-risk")
    versions = stored(versions_by_delivery(wh.feeds.transactions, KNOWN_UNTIL), "card-risk-versions", "zstd")
    lists = wh.feeds.terminals.where(F.col("snapshot_date") <= F.lit(KNOWN_UNTIL))
    daily_use(versions.where("delivery = 1"), terminal_history(lists)).write.parquet(f"{root}/daily-use")
    daily = spark.read.parquet(f"{root}/daily-use")
    train(daily, KNOWN_UNTIL).save(f"{root}/model")
    found = scores(PipelineModel.load(f"{root}/model"), card_features(daily, KNOWN_UNTIL))
    # The rules look back by an hour at most, so the last known day is all they need of what came before.
    later = versions.where(F.col("newest") & (F.col("txn_date") >= F.lit(KNOWN_UNTIL)))
    return with_outcome(found, daily_use(later, wh.terminal_history()), KNOWN_UNTIL, "flagged_later")
