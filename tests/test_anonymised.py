"""The developers' copy: one-to-one replacements of the same form, and the same fraud alerts."""

from pyspark.sql import functions as F

from cardledger.functions.pseudonyms import replaced_id, replaced_number
from cardledger.plans import anonymised, enrich, etl, fraud
from cardledger.session import new_work_dir
from cardledger.sources.feeds import Feeds


def test_replacements_of_all_short_numbers_are_a_reordering_without_fixed_points(spark):
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("n"))
    pairs = {key: dict(numbers.select("n", replaced_number(F.col("n"), 4, "test", F.lit(key))).collect()) for key in ("a", "b")}
    for found in pairs.values():
        assert sorted(found.values()) == sorted(found)
        assert all(old != new for old, new in found.items())
    assert sum(pairs["a"][n] == pairs["b"][n] for n in pairs["a"]) < 20


def test_values_of_another_form_and_null(spark):
    rows = spark.createDataFrame([(1, "12"), (2, None), (3, "12x4"), (4, ""), (0, "1234")], "id long, n string")
    got = {r.id: r for r in rows.select("id", replaced_number(F.col("n"), 4, "test", F.lit("k")).alias("n"),
                                        replaced_id(F.col("id"), "test", F.lit("k")).alias("new")).collect()}
    assert got[2].n is None and got[0].new is None
    assert len({got[i].n for i in (1, 3, 4)}) == 3 and all(len(got[i].n) == 64 for i in (1, 3, 4))
    assert all(got[i].new > 0 and got[i].new != i for i in (1, 2, 3, 4))


def test_repeated_values_are_replaced_once_and_every_row_stays(spark):
    # Cards and people are made up for the test.
    people = [("1" * 16, 7, "Ann Example"), ("2" * 16, 8, None), ("3" * 16, None, None), (None, None, "No Card")]
    rows = spark.createDataFrame([(i, *people[i // 2 % 4]) for i in range(64)] * 2, "n long, card_no string, client_id long, full_name string")
    secret = spark.createDataFrame([("made up for the test",)], "secret string")
    replaced = anonymised.anonymised_rows(rows, secret)
    assert replaced.columns == rows.columns
    assert sorted(map(str, replaced.collect())) == sorted(map(str, anonymised.anonymised(rows, secret).collect()))
    plan = replaced._jdf.queryExecution().optimizedPlan().toString().split("\n")
    enciphered = [i for i, line in enumerate(plan) if "sha2(" in line]
    assert enciphered and all("Aggregate" in plan[i + 1] for i in enciphered)


def test_copy_joins_like_the_original_and_raises_the_same_alerts(spark, small_dir):
    feeds, root = Feeds(spark, small_dir), new_work_dir(spark, "test-copy")
    wr = etl.WarehouseRoot(spark, root)
    etl.build_warehouse(spark, etl.Sources(feeds), root)
    secret = spark.createDataFrame([("made up for the test",)], "secret string")
    copy = anonymised.copy_warehouse(wr, "full", f"{root}-copy", secret)

    def enriched(w, of):
        d = {n: w.dimension(n, "full", s) for n, s in etl.DIM_SCHEMAS.items()}
        profiles = enrich.card_profiles(*[d[n] for n in ("cards", "accounts", "customers", "blocklist")])
        return of(w.fact(), profiles, d["terminal_history"])

    old, new = ({r.txn_id: r.asDict() for r in enriched(w, enrich.txn_enrich).collect()} for w in (wr, copy))
    assert old.keys() == new.keys()
    replaced = {"card_no": 16, "account_no": 20, "document_no": 10, "client_id": None, "full_name": None}
    for column in old[next(iter(old))]:
        pairs = {(old[i][column], new[i][column]) for i in old}
        if column not in replaced:
            assert all(a == b for a, b in pairs)
            continue
        known = {(a, b) for a, b in pairs if a is not None}
        assert all((a is None) == (b is None) and (a is None or a != b) for a, b in pairs)
        if column != "full_name":
            assert len({a for a, _ in known}) == len({b for _, b in known}) == len(known)
        if replaced[column]:
            assert all(len(b) == replaced[column] and b.isdigit() for _, b in known)
    assert len({(r["client_id"], r["full_name"]) for r in new.values()}) == len({r["client_id"] for r in new.values()})

    alerts = [{(r.txn_id, r.rule) for r in enriched(w, fraud.fraud_report).collect()} for w in (wr, copy)]
    assert alerts[0] == alerts[1] == {(r.txn_id, r.rule) for r in copy.report().collect()}
    people = [w.dimension("customers", "full", etl.CUSTOMER_SCHEMA) for w in (wr, copy)]
    for column in ("phone", "birth_date", "last_name", "first_name", "patronymic"):
        values = [{r[0] for r in p.where(F.col(column).isNotNull()).select(F.col(column).cast("string")).collect()} for p in people]
        assert values[0] and values[1] and (column == "birth_date" or not values[0] & values[1])
    assert "made up for the test" not in anonymised.anonymised(wr.fact(), secret)._jdf.queryExecution().toString()
