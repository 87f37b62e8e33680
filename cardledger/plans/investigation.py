"""Searches for fraud investigators: clients tied together by shared data, and terminals where
cards were probably copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.conform import strip_whitespace
from cardledger.operators.components import connected_components
from cardledger.plans.enrich import Warehouse, with_terminal_city
from cardledger.plans.fraud import DEFAULT_RULES, FRAUD_REPORT_STEP, FraudRules, with_sequence_flags
from cardledger.plans.scalar import phone_digits
from cardledger.plans.sqlsteps import with_steps
from cardledger.plans.staging import LATEST_TRANSACTIONS_STEP
from cardledger.session import use_checkpoints
from cardledger.sources.feeds import Feeds
from cardledger.sources.tables import stored


def shared_values(customers: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """``kind``, ``value``, ``client_id``: each passport, phone and card that a client ever had."""
    own = customers.select("client_id", F.explode(F.array(
        F.struct(F.lit("passport").alias("kind"), strip_whitespace("document_no").alias("value")),
        F.struct(F.lit("phone").alias("kind"), phone_digits("phone").alias("value")))).alias("v"))
    held = (cards.select(strip_whitespace("card_no").alias("value"), F.trim("account_no").alias("account_no")).distinct()
            .join(accounts.select(F.trim("account_no").alias("account_no"), "client_id").distinct(), "account_no")
            .join(customers.select("client_id").distinct(), "client_id", "left_semi"))
    values = own.select("v.kind", "v.value", "client_id").union(held.select(F.lit("card"), "value", "client_id"))
    return values.where("value <> ''").distinct()


def linked_clients(customers: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Groups of two or more clients that shared values tie together, directly or through others.

    Each client is linked to the smallest one with the same value, so a value that many clients
    share gives as many links, not one for each pair.
    """
    values = shared_values(customers, accounts, cards)
    hubs = values.groupBy("kind", "value").agg(F.min("client_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    links = values.join(hubs, ["kind", "value"]).select(F.col("client_id").alias("a"), F.col("hub").alias("b"))
    members = connected_components(links)
    groups = members.groupBy("component").agg(F.min("node").alias("group_id"), F.count("*").alias("clients"))
    return members.join(groups, "component").select(F.col("node").alias("client_id"), "group_id", "clients")


def compromised_terminals(latest: DataFrame, terminals: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Terminals that later misused cards had visited before their misuse began.

    A card is misused from its first city change or amount probing on. ``lift`` compares the share of
    such cards at a terminal with their share among all cards. Visits are first reduced to one row
    per terminal and card.
    """
    flagged = with_sequence_flags(with_terminal_city(latest, terminals), rules)
    misuse = F.when(F.col("city_change") | F.col("amount_probing"), F.col("txn_ts"))
    visits = stored(flagged.groupBy("terminal_id", "card_no").agg(
        F.min("txn_ts").alias("first_visit"), F.min(misuse).alias("misuse")), "terminal-visits", "zstd")
    cards = visits.groupBy("card_no").agg(F.min("misuse").alias("misused_from"))
    overall = cards.agg(F.count("misused_from") / F.count("*")).scalar()
    before = F.count_if(F.col("first_visit") < F.col("misused_from"))
    found = visits.join(cards, "card_no").groupBy("terminal_id").agg(F.count("*").alias("cards"), before.alias("misused_later"))
    found = found.where("misused_later > 0").withColumn("share", F.col("misused_later") / F.col("cards"))
    return found.withColumn("lift", F.col("share") / overall)


def linked_clients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_checkpoints(spark)
    feeds = Feeds(spark, source_dir)
    return linked_clients(feeds.customers, feeds.accounts, feeds.cards)


def compromised_terminals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.of(spark, source_dir)
    return compromised_terminals(wh.latest(), wh.terminal_history())


_WS = r"[\t\n\x0B\f\r\p{Z}]"

LINKED_CLIENTS_SQL = f"""
WITH RECURSIVE phones AS (
  SELECT client_id, regexp_replace(regexp_extract(phone, '^[^\\p{{L}}]*', 0), '[^0-9]', '', 'g') AS d FROM src_customers),
v AS (
  SELECT client_id, 'passport ' || nullif(regexp_replace(document_no, '{_WS}', '', 'g'), '') AS value FROM src_customers
  UNION SELECT client_id, 'phone ' || CASE WHEN length(d) = 11 AND d LIKE '8%' THEN '7' || substr(d, 2) ELSE nullif(d, '') END FROM phones
  UNION SELECT a.client_id, 'card ' || nullif(regexp_replace(c.card_no, '{_WS}', '', 'g'), '')
  FROM src_cards c JOIN src_accounts a ON trim(a.account_no) = trim(c.account_no)
  WHERE a.client_id IN (SELECT client_id FROM src_customers)),
e AS (SELECT DISTINCT x.client_id AS a, y.client_id AS b FROM v x JOIN v y ON x.value = y.value),
reached(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reached r JOIN e ON e.a = r.b)
SELECT a AS client_id, min(b) AS group_id, count(*) AS clients FROM reached GROUP BY a HAVING count(*) > 1
"""

COMPROMISED_TERMINALS_SQL = with_steps("""
SELECT terminal_id, cards, misused_later, misused_later / cards AS share,
       misused_later / cards / ((SELECT count(DISTINCT card_no) FROM fraud_report WHERE rule IN ('city_change', 'amount_probing'))
                                / (SELECT count(DISTINCT card_no) FROM latest_transactions)) AS lift
FROM (SELECT t.terminal_id, count(DISTINCT t.card_no) AS cards,
             count(DISTINCT CASE WHEN t.txn_ts < m.since THEN t.card_no END) AS misused_later
      FROM latest_transactions t
      LEFT JOIN (SELECT card_no, min(txn_ts) AS since FROM fraud_report
                 WHERE rule IN ('city_change', 'amount_probing') GROUP BY 1) m ON m.card_no = t.card_no
      GROUP BY 1) x
WHERE misused_later > 0
""", FRAUD_REPORT_STEP, LATEST_TRANSACTIONS_STEP)
