"""Landed CSV files against Python's own CSV reader, and merges in one step against merges file by file.

The broken records below are made up for the test.
"""

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from feira.plans.landed import latest_news, load_csv_extracts, merge_landed_extracts_job, read_landed, typed_records
from feira.sources.buckets import read_buckets, upsert
from feira.sources.releases import read_released
from feira.sources.tables import SCHEMAS, Market

FILES = "file_id long, table_name string, file_name string, landed_at timestamp_ntz, content string"
DAY = dt.datetime(2018, 10, 1)
HEAD = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


def landed(spark, *contents, table="sellers"):
    return spark.createDataFrame([(i, table, f"{i}.csv", DAY + dt.timedelta(hours=i), c) for i, c in enumerate(contents)], FILES)


def counts(df):
    return [(r.n_records, r.n_loaded, r.n_quarantined) for r in df.orderBy("file_id").collect()]


def test_records_that_are_hard_to_read(spark):
    files = landed(
        spark,
        "\ufeff" + HEAD + '\r\n\r\ns1,1,"a, ""b""\r\nc",SP\r\n\r\ns1,1,"a, ""b""\r\nc",SP',
        "seller_state,seller_city,seller_id,seller_zip_code_prefix\nSP,x,s2,2\nSP,x,s3\nSP,x,s4,4,5\nSP,x,s5,five\nSP,,s6,6\n",
        f'{HEAD}\ns7,7,x,SP\ns8,8,"open,SP\ns9,9,x,SP\n',
        "seller_id,seller_city,seller_state\ns1,x,SP\n",
        "", HEAD, '"seller_id","seller_zip_code_prefix","seller_city","seller_state"\n"s10","10"," x ","SP"\n')
    assert counts(load_csv_extracts(files)) == [(2, 2, 0), (5, 1, 4), (2, 1, 1), (1, 0, 1), (0, 0, 0), (0, 0, 0), (1, 1, 0)]
    rows = sorted(map(tuple, read_released(spark, "csv_extracts", "sellers").collect()))
    assert rows == [("s1", 1, 'a, "b"\r\nc', "SP"), ("s10", 10, " x ", "SP"), ("s2", 2, "x", "SP"), ("s7", 7, "x", "SP")]
    bad = {(r.file_name, r.record) for r in read_released(spark, "csv_extracts", "quarantine").collect()}
    assert ("1.csv", "SP,x,s5,five") in bad and ("2.csv", 's8,8,"open,SP\ns9,9,x,SP\n') in bad and len(bad) == 6


def test_types_and_unknown_tables(spark):
    head = ",".join(SCHEMAS["payments"].names)
    good, bad = ["o,1,boleto,1,9.90", "o,2,boleto,1,-9"], ["o,1,boleto,1,9,90", "o,1,boleto,1,free", "o,99999,boleto,1,1.00", ",1,boleto,1,1.00"]
    assert counts(load_csv_extracts(landed(spark, "\n".join([head, *good, *bad]), table="payments"))) == [(6, 2, 4)]
    assert counts(load_csv_extracts(landed(spark, "a,b\n1,2\n", table="other"))) == [(1, 0, 1)]
    assert counts(load_csv_extracts(landed(spark).limit(0))) == []


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_every_record_is_found(spark, sf):
    files = Market(spark, os.path.join(os.environ["TEST_DATA_DIR"], sf)).table("landed_files")
    found = {r.file_id: (r.n_records, r.n_loaded + r.n_quarantined) for r in load_csv_extracts(files).collect()}
    for r in files.collect():
        records = [x for x in csv.reader(io.StringIO(r.content.lstrip("\ufeff"), newline="")) if x]
        assert found[r.file_id] == (max(len(records) - 1, 0),) * 2
    orders = read_released(spark, "csv_extracts", "shop_orders")
    assert orders.distinct().count() == orders.count() > 0 and orders.schema.names == SCHEMAS["shop_orders"].names


def test_merging_at_once_or_as_files_land(spark, small, tmp_path):
    m = Market(spark, small)
    merged = merge_landed_extracts_job(spark, small)
    expected = sorted(map(repr, merged.collect()))
    assert merged.select("order_id").distinct().count() == merged.count() > m.shop_orders.distinct().count()
    assert sorted(map(repr, merge_landed_extracts_job(spark, small).collect())) == expected
    stored = str(tmp_path / "orders")
    upsert(m.shop_orders.distinct(), stored, ["order_id"], 0, 4)
    files = m.table("landed_files").where("table_name = 'shop_orders'")
    news = typed_records(read_landed(files), "shop_orders").cache()
    order = [r.file_id for r in files.select("file_id").orderBy("landed_at", "file_id").collect()]
    for version, part in enumerate((order[:1], order[1:3], order[3:]), 1):
        upsert(latest_news(news.where(F.col("file_id").isin(part)), "shop_orders"), stored, ["order_id"], version, 4)
    assert sorted(map(repr, read_buckets(spark, stored).select(*merged.columns).collect())) == expected


def test_the_latest_record_counts_even_where_it_is_null(spark):
    schema = SCHEMAS["products"]
    row = lambda name, weight: ("p", name, None, None, None, weight, None, None, None)
    news = [(*row("x", 1.0), DAY, 2, 1, False), (*row(None, 2.0), DAY, 2, 9, False), (*row("z", 3.0), DAY, 1, 99, False), (*row("bad", 4.0), DAY, 3, 1, True)]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    found = latest_news(spark.createDataFrame(news, kinds + ", landed_at timestamp_ntz, file_id int, number int, bad boolean"), "products")
    assert list(map(tuple, found.collect())) == [row(None, 2.0)]
