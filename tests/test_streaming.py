"""Streaming jobs over a landing folder: upserts follow the latest version of each order,
and a restart from the checkpoint neither loses nor repeats rows.

Orders below are made up for the tests.
"""

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq

from feira.sources.buckets import read_buckets, upsert
from feira.sources.releases import completed
from feira.sources.tables import SCHEMAS
from feira.streaming import jobs

_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]


def _order(order_id, status, day=1):
    bought = dt.datetime(2018, 3, day, 10, 30)
    return (order_id, "c" + order_id, status, bought, None, None, None, dt.datetime(2018, 3, day + 10))


def _land(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    types = [pa.string(), pa.string(), pa.string()] + [pa.timestamp("us")] * 5
    table = pa.table({c: pa.array(v, type=t) for c, v, t in zip(_COLUMNS, cols, types)})
    pq.write_table(table, os.path.join(folder, name))
    stamp = 1_700_000_000 + len(os.listdir(folder))
    os.utime(os.path.join(folder, name), (stamp, stamp))


def _statuses(spark, table_dir):
    return {r["order_id"]: r["order_status"] for r in jobs.enriched_orders(spark, table_dir).collect()}


def test_upsert_follows_latest_version_across_restarts(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    _land(landing, "a.parquet", [_order("o1", "shipped"), _order("o2", None, 2)])
    _land(landing, "b.parquet", [_order("o1", "delivered")])
    jobs.enrich_orders_stream(spark, landing, table, ckpt).awaitTermination()
    assert _statuses(spark, table) == {"o1": "delivered", "o2": "created"}
    # After a restart: o1 returns to a version it had before, and a repeated file row changes nothing.
    _land(landing, "c.parquet", [_order("o1", "shipped"), _order("o2", None, 2), _order("o3", "invoiced", 3)])
    jobs.enrich_orders_stream(spark, landing, table, ckpt).awaitTermination()
    assert _statuses(spark, table) == {"o1": "shipped", "o2": "created", "o3": "invoiced"}
    versions = completed(spark, f"{table}/versions")
    jobs.enrich_orders_stream(spark, landing, table, ckpt).awaitTermination()
    assert completed(spark, f"{table}/versions") == versions


def test_update_reads_only_the_buckets_it_touches(spark, tmp_path):
    table = str(tmp_path / "table")
    schema = "id int, v string"
    upsert(spark.createDataFrame([(k, "old") for k in range(200)], schema), table, ["id"], 0, 16)
    shared = spark.createDataFrame([(7, "new"), (500, None)], schema)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{table}/data/*/*/*.parquet")}
    upsert(shared, table, ["id"], 1, 16)
    assert len(glob.glob(f"{table}/data/*1-*/__bucket=*")) <= 2
    assert all(os.path.getmtime(p) == t for p, t in before.items())
    rows = {r.id: r.v for r in read_buckets(spark, table).collect()}
    assert rows == {**{k: "old" for k in range(200)}, 7: "new", 500: None}
    # A version that is complete is not written again; one without a manifest doesn't count.
    upsert(spark.createDataFrame([(7, "late")], schema), table, ["id"], 1, 16)
    spark.createDataFrame([(7, "lost")], schema).write.parquet(f"{table}/data/00000000000000000002-x/__bucket=7")
    assert {r.id: r.v for r in read_buckets(spark, table).collect()} == rows


def test_a_history_of_many_files_is_one_batch(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    for day, status in enumerate(("created", "approved", "shipped", "invoiced", "delivered"), 1):
        _land(landing, f"{9 - day}.parquet", [_order("o1", status), _order(f"own{day}", status, day)])
    jobs.enrich_orders_stream(spark, landing, table, ckpt).awaitTermination()
    assert len(completed(spark, f"{table}/versions")) == 1
    found = _statuses(spark, table)
    assert found["o1"] == "delivered" and len(found) == 6


def test_daily_scores_of_many_files_are_one_batch(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    day = dt.datetime(2018, 3, 1)
    reviews = [(f"r{i}", f"o{i}", i % 5 + 1, None, "bom" if i % 2 else None, day, day) for i in range(10)]
    for i in range(0, 10, 2):
        spark.createDataFrame(reviews[i:i + 2], SCHEMAS["order_reviews"]).coalesce(1).write.mode("append").parquet(landing)
    jobs.daily_review_scores_stream(spark, landing, table, ckpt).awaitTermination()
    assert len(glob.glob(f"{table}/batch_id=*")) == 1
    assert [tuple(r) for r in jobs.daily_review_scores(spark, table).collect()] == [(day.date(), 10, 5, 3.0)]
