"""Appending to a stored warehouse and repairing it."""

import pytest

from cartwheel import jobs
from cartwheel.plans import appending, cleaning, repair, validation
from cartwheel.plans.star_sql import WAREHOUSE_APPEND
from cartwheel.sources import landing
from cartwheel.sources.tables import stored_warehouse
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from tests.golden import PURCHASES, landing_frames


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_append_matches_statement(spark, data_dir, name):
    path = f"{data_dir}/{name}"
    found = jobs.warehouse_append(spark, path)
    keys = [r.transaction_sk for r in found.collect()]
    assert len(set(keys)) == len(keys) and min(keys) > stored_warehouse(spark, path)["fact_transactions"].agg({"transaction_sk": "max"}).first()[0]
    assert diff(rows_of_spark(found.drop("transaction_sk")), rows_of_duckdb(duckdb_over(path), WAREHOUSE_APPEND)) is None


def stored(spark):
    """A small warehouse made up for the test: spaced and repeated members, missing values."""
    return {
        "dim_customer": spark.createDataFrame([(5, 3, "Male"), (9, 1, "Male"), (7, 1, "Male"), (12, None, None)], "customer_sk long, customer_id long, gender string"),
        "dim_product": spark.createDataFrame([(2, " boots", "FOOTWEAR"), (4, None, "Clothing")], "product_sk long, item_purchased string, category string"),
        "dim_location": spark.createDataFrame([(1, "texas ", "South"), (3, None, None)], "location_sk long, state string, region string"),
        "dim_season": spark.createDataFrame([(1, "Winter", 1), (4, "fall", 4), (6, "Fall", 5), (8, "Spring", 2)], "season_sk long, season_name string, sort_order int"),
        "fact_transactions": spark.createDataFrame(
            [(20, 9, 2, 1, 6, 10, 3.5), (21, 12, 4, 3, 1, 5, None), (22, 99, 2, None, 4, 7, 4.0), (23, 7, 2, 1, 8, None, 4.0)],
            "transaction_sk long, customer_sk long, product_sk long, location_sk long, season_sk long, purchase_amount_usd int, review_rating double"),
    }


def test_appending_again_after_a_stop_doubles_nothing(spark, scratch_dir, monkeypatch):
    lines, files = landing_frames(spark)
    clean = cleaning.clean_transactions(landing.landed_purchases(lines, files))
    target = appending.AppendedWarehouse(stored(spark), scratch_dir)
    early = clean.where("line_no <= 6")
    first = {r.line_no: r for r in target.append(early, "monday").collect()}
    # Lines 2, 3 and 4 have a stored season; customers 3 and 1 and boots in Texas are known.
    assert set(first) == {2, 3, 4}
    assert [(first[n].customer_sk, first[n].product_sk, first[n].location_sk, first[n].season_sk) for n in (2, 3, 4)] == [
        (5, 2, 1, 4), (7, 5, 4, 1), (13, 2, 5, 8)]
    assert {r.transaction_sk for r in first.values()} == {24, 25, 26}

    with monkeypatch.context() as patch:  # the second load stops before it is recorded
        patch.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            target.append(clean, "tuesday")
    assert target.loads() == ["monday"] and target.table("fact_transactions").count() == 4 + 3
    second = target.append(clean, "tuesday")
    sold = sum(p[9].strip().title() in ("Winter", "Fall", "Spring") for p in PURCHASES)
    assert second.count() == sold - 3 and target.table("fact_transactions").count() == 4 + sold
    assert target.append(clean, "tuesday").count() == sold - 3 and target.append(clean, "wednesday").count() == 0
    members = [r.customer_sk for r in target.table("dim_customer").collect()]
    assert len(set(members)) == len(members)


def test_repair_by_hand_and_again(spark):
    fixed = repair.repaired_warehouse(stored(spark))
    rows = {tuple(r) for r in repair.fact_columns(fixed["fact_transactions"]).collect()}
    assert rows == {(20, 7, 2, 1, 4, 10), (21, None, None, None, 1, 5), (22, None, 2, None, 4, 7)}
    changes = {(r.tbl, r.sk, r.kept_sk, r.reason) for r in fixed["dimension_changes"].collect()}
    assert changes == {("dim_customer", 9, 7, "repeated member"), ("dim_customer", 12, None, "no business key"),
                       ("dim_product", 4, None, "no business key"), ("dim_location", 3, None, "no business key"),
                       ("dim_season", 6, 4, "repeated member")}
    again = repair.repaired_warehouse(fixed)
    assert again["dimension_changes"].count() == again["quarantine"].count() == 0
    assert {tuple(r) for r in again["fact_transactions"].collect()} == {tuple(r) for r in fixed["fact_transactions"].collect()}


def test_unresolved_keys_joins_counts_not_rows(spark):
    tables = stored(spark)
    found = validation.unresolved_keys(tables["fact_transactions"], tables)
    assert {tuple(r) for r in found.collect()} == {
        ("customer_sk", 0, 1), ("product_sk", 0, 0), ("location_sk", 1, 0), ("season_sk", 0, 0)}
    assert "count(1)" not in found._jdf.queryExecution().optimizedPlan().toString()
