"""Analysts' free SQL over the warehouse: every table registered as a temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.plans.enrich import Warehouse, txn_enrich
from cardledger.plans.fraud import fraud_report
from cardledger.plans.staging import transaction_rejects
from cardledger.sources.tables import stored


def register_views(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Expose the warehouse tables under their names; returns the names."""
    latest = stored(wh.latest(), "analysts-transactions", "zstd")  # three views build on it
    profiles, history = wh.card_profiles(), wh.terminal_history()
    views = {
        "transactions": latest,
        "customers": wh.customers(),
        "accounts": wh.accounts(),
        "cards": wh.cards(),
        "blocklist": wh.blocklist(),
        "terminal_history": history,
        "txn_enrich": txn_enrich(latest, profiles, history),
        "rejects": transaction_rejects(wh.feeds.transactions),
        "fraud_report": fraud_report(latest, profiles, history),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


# A typical analyst question: per city, how much approved money moved and how much of it was
# reported as fraud, over the registered views.
CITY_FRAUD_EXPOSURE_SQL = """
SELECT e.city,
       count(*) AS txns,
       sum(CASE WHEN e.result = 'APPROVED' THEN e.amount ELSE 0 END) AS approved_amount,
       count(DISTINCT f.txn_id) AS flagged_txns,
       sum(CASE WHEN f.txn_id IS NOT NULL AND e.result = 'APPROVED' THEN e.amount ELSE 0 END)
         AS flagged_approved_amount
FROM txn_enrich e
LEFT JOIN (SELECT DISTINCT txn_id FROM fraud_report) f ON f.txn_id = e.txn_id
GROUP BY e.city
"""


def adhoc_sql_job(spark: SparkSession, source_dir: str) -> DataFrame:
    register_views(spark, Warehouse.of(spark, source_dir))
    return spark.sql(CITY_FRAUD_EXPOSURE_SQL)
