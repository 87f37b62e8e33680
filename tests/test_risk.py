"""Card risk scores: better than one score for all, and blind to what comes later."""

import datetime as dt

from cardledger.plans import risk

DAY = risk.KNOWN_UNTIL


def test_scores_foretell_alerts_and_cover_idle_cards(spark, data_root):
    rows = risk.card_risk_score_job(spark, f"{data_root}/sf0.01").collect()
    share = sum(r.flagged_later for r in rows) / len(rows)
    error = sum((r.score - r.flagged_later) ** 2 for r in rows) / len(rows)
    assert len({r.card_no for r in rows}) == len(rows) >= 1000
    assert all(0 <= r.score <= 1 for r in rows)
    assert error <= 0.75 * share * (1 - share)


def test_features_and_outcomes_keep_to_their_days(spark):
    def use(card, ago, txns, alerts, *cities):
        return card, DAY - dt.timedelta(days=ago), txns, 0, alerts, list(cities), 1, 10.0

    daily = spark.createDataFrame([use("a", 0, 3, 0, "X", "Y"), use("a", 9, 1, 1, "X"), use("a", 10, 50, 5, "Z"), use("b", 15, 2, 0),
                                   use("a", -1, 7, 0), use("b", -10, 1, 1), use("a", -11, 1, 1), use("c", -1, 1, 1)],
                                  "card_no string, txn_date date, txns long, declined long, alerts long, cities array<string>, terminals long, amount double")
    cards = risk.with_outcome(risk.card_features(daily, DAY), daily, DAY, "alerted")
    got = {r.card_no: r for r in cards.selectExpr("card_no", "alerted", *[f"CAST(round(expm1({f})) AS int) AS {f}" for f in risk.FEATURES]).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].txns, got["a"].active_days, got["a"].cities, got["a"].alerts, got["a"].far_apart, got["a"].busiest_day) == (4, 2, 2, 1, 3, 3)
    assert (got["b"].txns, got["b"].active_days, got["b"].cities, got["b"].idle_days) == (0, 0, 0, 15)
    assert (got["a"].alerted, got["b"].alerted) == (False, True)
