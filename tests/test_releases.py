"""Sets of tables that become current together: the dashboard's tables, the normalised model, and exports side by side."""

import pytest
from pyspark.sql import functions as F

from feira.plans import dashboard, remodel
from feira.plans.exports import review_csv_round_trip_job
from feira.sources.releases import current, publish_tables, read_released
from feira.sources.tables import Market


def test_dashboard_tables_are_published_together(spark, small, monkeypatch):
    first = {r.table_name: r.n_rows for r in dashboard.publish_dashboard_tables(spark, small).collect()}
    assert first.keys() == dashboard.TABLES.keys() and first["dashboard_headline"] == 1
    parts = {name: dashboard.TABLES[name] for name in ("dashboard_headline", "on_time_share")}
    monkeypatch.setattr(dashboard, "TABLES", parts)
    counts = {r.table_name: r.n_rows for r in dashboard.publish_dashboard_tables(spark, small).collect()}
    assert counts == {name: first[name] for name in parts}
    before = current(spark, "dashboard")

    def broken(spark, data_dir):
        raise OSError("storage is full")

    # The run stops after some tables are built: all old ones stay readable.
    monkeypatch.setattr(dashboard, "TABLES", {**parts, "review_density": broken})
    with pytest.raises(OSError):
        dashboard.publish_dashboard_tables(spark, small)
    assert current(spark, "dashboard") == before
    assert {name: read_released(spark, "dashboard", name).count() for name in parts} == counts


def test_a_table_that_fails_while_it_is_written_leaves_the_old_set(spark):
    numbers = spark.range(3)
    publish_tables(spark, "numbers", {"a": numbers, "b": numbers})
    with pytest.raises(Exception):
        publish_tables(spark, "numbers", {"a": spark.range(9), "b": numbers.select(F.raise_error(F.lit("no")).alias("id"))})
    assert [read_released(spark, "numbers", name).count() for name in "ab"] == [3, 3]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_references_of_the_normalised_model_resolve(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    tables = remodel.remodel(Market(spark, data_dir))
    m = Market(spark, data_dir)
    orders = tables["orders"]
    for name in ("customers", "products", "sellers", "orders"):
        assert tables[name].where("id IS NULL").count() == 0
        assert tables[name].select("id").distinct().count() == tables[name].count()
    for name, parent in (("orders", "customers"), ("items", "orders"), ("items", "products"), ("items", "sellers"), ("payments", "orders"),
                         ("reviews", "orders")):
        key = f"{parent[:-1]}_id"
        assert tables[name].join(tables[parent].select(F.col("id").alias(key)), key, "left_anti").count() == 0
    assert tables["customers"].count() == m.buyers.select("customer_unique_id").distinct().count()
    expected = m.shop_orders.join(m.buyers.select("customer_id", "customer_unique_id"), "customer_id").select("order_id", "customer_unique_id").distinct()
    assert sorted(map(tuple, orders.select("source_order_id", "source_person_id").collect())) == sorted(map(tuple, expected.collect()))
    assert orders.select("customer_id", "source_person_id").distinct().count() == orders.select("customer_id").distinct().count()
    units = m.order_items.distinct().join(expected, "order_id", "left_semi")
    assert tables["items"].agg(F.sum("quantity")).first()[0] == units.select("order_id", "order_item_id").distinct().count()
    assert orders.agg(F.sum("total")).first()[0] == units.agg(F.sum(F.col("price") + F.col("freight_value"))).first()[0]


def test_two_exports_can_be_read_side_by_side(spark, small):
    first, second = review_csv_round_trip_job(spark, small), review_csv_round_trip_job(spark, small)
    assert first.count() == second.count() == Market(spark, small).order_reviews.count()
