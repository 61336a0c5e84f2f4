"""The quarantining load: every distinct raw row lands in exactly one of the clean and
quarantine tables, clean tables keep unique keys, and a rerun replaces rather than appends."""

import datetime as dt

from pyspark.sql import functions as F

from feira.plans import etl
from feira.plans.commerce import with_calendar
from feira.sources.tables import RAW_MARKET_TABLES, SCHEMAS, Market


def _summary(spark, data_dir):
    return {r["table_name"]: r for r in etl.etl_load_marketplace_job(spark, data_dir).collect()}


def test_load_partitions_rows_and_is_idempotent(spark, odd):
    first = _summary(spark, odd)
    m = Market(spark, odd)
    for raw in RAW_MARKET_TABLES:
        target = etl.TARGETS[raw]
        r = first[target]
        distinct_rows = m.table(raw).distinct().count()
        assert r["rows_read"] == m.table(raw).count()
        assert r["rows_written"] + r["rows_quarantined"] == distinct_rows
        quarantine = spark.table(f"feira.{target}_quarantine")
        assert quarantine.where(F.size("rules") == 0).count() == 0
        key = etl.LOADED_KEYS.get(raw)
        if key:
            clean = spark.table(f"feira.{target}")
            assert clean.select(key).distinct().count() == clean.count()
    again = _summary(spark, odd)
    assert {t: tuple(r) for t, r in again.items()} == {t: tuple(r) for t, r in first.items()}
    assert spark.table("feira.foreign_key_orphans").count() == len(etl.FOREIGN_KEYS)


def test_rows_that_disagree_about_an_order_are_all_quarantined(spark):
    day = dt.datetime(2018, 1, 2)
    rows = [("o1", "c1", "shipped", day, day, None, None, day), ("o1", "c1", "delivered", day, day, None, None, day),
            ("o2", "c2", None, day, None, None, None, day)]
    orders = with_calendar(spark.createDataFrame(rows, SCHEMAS["shop_orders"]))
    rules = {(r.order_id, r.order_status): r["__rules"] for r in etl.checked_rows("shop_orders", orders).collect()}
    assert rules == {("o1", "shipped"): ["primary_key:order_id"], ("o1", "delivered"): ["primary_key:order_id"],
                     ("o2", "created"): []}


def test_repeated_buyer_ids_are_loaded(spark):
    buyers = spark.createDataFrame([("c1", "p1", 1, "a", "SP"), ("c1", "p1", 2, "b", "SP")], SCHEMAS["buyers"])
    assert [r["__rules"] for r in etl.checked_rows("buyers", buyers).collect()] == [[], []]
