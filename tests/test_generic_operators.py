"""General-purpose readers and table operators, checked against hand-computed results.

All rows and files below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.functions.numeric import format_value
from feira.operators.relational import binary_target, first_per_key, map_values, normalize_columns, pivot_table, split_by_type
from feira.plans.profiling import value_counts
from feira.sources.files import geojson_lookup, read_csv_narrowed


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_narrowed_csv_keeps_every_value(spark, tmp_path):
    # "late" starts with empty fields, "exact" needs more digits than a 32-bit float holds.
    path = _write(tmp_path / "t.csv", "id,price,name,empty,late,exact,big,code\n1,2.5,a,,,1234567.89,1,1\n"
                                      "2,3,b,,,1,3000000000,2\n3,,\"c, d\",,7,2,3,x\n")
    df = read_csv_narrowed(spark, path)
    assert [t for _, t in df.dtypes] == ["int", "float", "string", "string", "int", "double", "bigint", "string"]
    assert [tuple(r) for r in df.orderBy("id").collect()] == [
        (1, 2.5, "a", None, None, 1234567.89, 1, "1"), (2, 3.0, "b", None, None, 1.0, 3000000000, "2"),
        (3, None, "c, d", None, 7, 2.0, 3, "x")]


def test_geojson_ids_from_properties_with_the_last_feature_counting(spark, tmp_path):
    features = [{"type": "Feature", "properties": {"sigla": s, "id": i}} for i, s in enumerate(("SP", "RJ", "SP"))]
    path = _write(tmp_path / "map.geojson", json.dumps({"type": "FeatureCollection", "features": features}))
    assert sorted(map(tuple, geojson_lookup(spark, path, "sigla", "id").collect())) == [("RJ", "1"), ("SP", "2")]


def test_geojson_lookup(spark, tmp_path):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": "11", "properties": {"sigla": "SP"}, "geometry": None},
        {"type": "Feature", "id": "12", "properties": {"sigla": "RJ"}, "geometry": None}]}
    path = _write(tmp_path / "states.geojson", json.dumps(doc, indent=1))
    got = sorted(tuple(r) for r in geojson_lookup(spark, path, "sigla").collect())
    assert got == [("RJ", "12"), ("SP", "11")]


def test_normalize_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], [" Order ID", "Price "])
    assert normalize_columns(df).columns == ["order_id", "price"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], ["a b", "A_B"]))


def test_split_by_type(spark):
    df = spark.createDataFrame([("x", 1, 2.0, dt.date(2017, 1, 1))], ["s", "i", "d", "day"])
    text, other = split_by_type(df)
    assert text.columns == ["s"] and other.columns == ["i", "d", "day"]


def test_pivot_table_mean_and_fill(spark):
    rows = [("2017", "card", 10.0), ("2017", "card", 20.0), ("2017", "boleto", 5.0), ("2018", "card", 7.0),
            ("2018", None, 99.0)]
    df = spark.createDataFrame(rows, "year string, kind string, v double")
    got = {r["year"]: (r["boleto"], r["card"]) for r in pivot_table(df, ["year"], "kind", "v", fill=0.0).collect()}
    assert got == {"2017": (5.0, 15.0), "2018": (0.0, 7.0)}
    fixed = pivot_table(df, ["year"], "kind", "v", agg="count", values=["card", "voucher"])
    assert fixed.columns == ["year", "card", "voucher"]
    assert {r["year"]: r["card"] for r in fixed.collect()} == {"2017": 2, "2018": 1}


def test_first_per_key_matches_brute_force(spark):
    rows = [("a", 3, "x"), ("a", 1, "z"), ("a", 1, "y"), ("b", 5, "q"), ("c", 2, None), ("c", 2, "m")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    expected = {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1], "" if r[2] is None else "\x01" + r[2])):
        expected.setdefault(k, (o, v))
    got = {r["k"]: (r["o"], r["v"]) for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert got == expected


def test_format_value(spark):
    df = spark.createDataFrame([(12.345, 1234567.8, dt.date(2017, 11, 24))], "p double, t double, d date")
    r = df.select(format_value("p", "percent").alias("p"), format_value("t", "thousands").alias("t"),
                  format_value("t", "decimal").alias("x"), format_value("d", "date").alias("d")).first()
    assert tuple(r) == ("12.35%", "1,234,568", "1,234,567.80", "2017-11-24")
    with pytest.raises(ValueError):
        format_value(F.col("p"), "roman")


def test_tagged_files_carry_their_file_stem(spark, tmp_path):
    from feira.sources.files import read_tagged_files

    folder = tmp_path / "reviews"
    folder.mkdir()
    _write(folder / "beleza_saude.csv", "product_id,score\np1,5\np2,\n")
    _write(folder / "esporte.csv", "product_id,score\np3,1\n")
    schema = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("score", T.IntegerType())])
    got = sorted(tuple(r) for r in read_tagged_files(spark, str(folder), schema, tag="category").collect())
    assert got == [("p1", 5, "beleza_saude"), ("p2", None, "beleza_saude"), ("p3", 1, "esporte")]


def test_partitioned_json_round_trip(spark, tmp_path):
    from feira.sources.files import read_json, write_json

    schema = T.StructType([T.StructField("category", T.StringType()), T.StructField("product_id", T.StringType()),
                           T.StructField("score", T.IntegerType()), T.StructField("comment", T.StringType())])
    rows = [("esporte", "1", 5, 'diz "ótimo"\nfim'), ("esporte", "2", None, None), ("beleza", "3", 1, "")]
    path = str(tmp_path / "json")
    write_json(spark.createDataFrame(rows, schema), path, partition_by=["category"])
    back = read_json(spark, path, schema, multi_line=False)
    assert sorted(tuple(r) for r in back.select(*[f.name for f in schema.fields]).collect()) == sorted(rows)


def test_value_counts_with_classes_and_without_rare_values(spark):
    rows = spark.createDataFrame([("a", 1)] * 6 + [("a", 0)] * 2 + [("b", 1)] * 2 + [("c", 1), ("d", 0), (None, 1)], "v string, y int")
    counts = lambda **k: {tuple(r)[:-2]: tuple(r)[-2:] for r in value_counts(rows, "v", **k).collect()}
    assert counts() == {("a",): (8, pytest.approx(800 / 12)), ("b",): (2, pytest.approx(200 / 12)), ("c",): (1, pytest.approx(100 / 12)),
                        ("d",): (1, pytest.approx(100 / 12))}
    assert counts(drop_rarest=2) == {("a",): (8, 80.0), ("b",): (2, 20.0)}
    assert counts(top=1) == {("a",): (8, pytest.approx(800 / 12))}
    assert counts(hue="y", top=2) == {("a", 1): (6, 75.0), ("a", 0): (2, 25.0), ("b", 1): (2, 100.0)}


def test_strict_mapping_and_binary_target(spark):
    rows = spark.createDataFrame([("x",), (None,)], "v string")
    assert [r[0] for r in rows.select(map_values("v", {"x": 1}, strict=True)).collect()] == [1, None]
    with pytest.raises(Exception, match="no mapping for x"):
        rows.select(map_values("v", {"y": 1}, strict=True)).collect()
    assert [tuple(r) for r in binary_target(rows, "v", "x").collect()] == [(1,), (0,)]
    assert binary_target(rows, "v", "x", "v").columns == ["v"]
