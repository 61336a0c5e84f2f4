"""Load CSV files as they land, set bad records aside, and bring the stored tables up to date with the rest.

Files arrive as rows that hold a whole CSV text each. Quotes decide where records and fields end: outside them a line break ends a
record and a comma a field. After splitting the text at its quotes, every other part lies outside.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.plans.etl import OPTIONAL
from feira.session import cut_lineage, warehouse_dir
from feira.sources.buckets import read_buckets, upsert
from feira.sources.releases import publish_tables
from feira.sources.tables import SCHEMAS, Market, input_digest

EXTRACTS = ("shop_orders", "order_items", "buyers", "products", "sellers", "payments", "order_reviews", "geolocation")
NULLABLE = {**OPTIONAL, "shop_orders": OPTIONAL["shop_orders"] | {"order_status"}}
# The key of each stored table. A point of the geolocation table has no key: new ones are added.
KEYS = {
    "shop_orders": ["order_id"], "order_items": ["order_id", "order_item_id"], "buyers": ["customer_id"], "products": ["product_id"],
    "sellers": ["seller_id"], "payments": ["order_id", "payment_sequential"], "order_reviews": ["review_id", "order_id"],
    "geolocation": list(SCHEMAS["geolocation"].names),
}
LOADED = "csv_extracts"
# Control characters that mark the ends of records and fields; they are removed from the text first.
RECORD_END, FIELD_END = "\x1e", "\x1f"


def _outside_quotes(text: Column, pattern: str, mark: str) -> Column:
    """Replace the pattern by a mark wherever it stands outside quotes."""
    parts = F.transform(F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, pattern, mark)).otherwise(part))
    return F.array_join(parts, '"')


def split_records(text: Column) -> Column:
    """The records of a CSV text as they are written, without blank lines and a leading byte-order mark."""
    clean = F.translate(F.regexp_replace(text, "^\ufeff", ""), RECORD_END + FIELD_END, "")
    return F.filter(F.split(_outside_quotes(clean, "\r?\n", RECORD_END), RECORD_END, -1), lambda record: F.trim(record) != "")


def split_fields(record: Column) -> Column:
    """The values of a record, unquoted; empty ones are null. Null if the last quote never closes."""
    fields = F.split(_outside_quotes(record, ",", FIELD_END), FIELD_END, -1)
    values = F.transform(fields, lambda f: F.nullif(F.replace(F.regexp_replace(f, r'(?s)^"(.*)"$', "$1"), F.lit('""'), F.lit('"')), F.lit("")))
    return F.when(F.size(F.split(record, '"', -1)) % 2 == 1, values)


def typed(value: Column, kind: T.DataType) -> Column:
    """The text read as a type, or null if it can't be."""
    if isinstance(kind, T.StringType):
        return value
    shapes = {T.TimestampNTZType: r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$", T.IntegerType: r"^[+-]?\d+$", T.ShortType: r"^[+-]?\d+$"}
    shape = shapes.get(type(kind), r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(value.rlike(shape), value.try_cast(kind))


def read_landed(files: DataFrame) -> DataFrame:
    """Every record of every file, with its number in the file, its text, and its fields by column name.

    ``fields`` is null for a record that can't be matched to the columns of its table: an open quote, a wrong number of fields,
    or a header that doesn't name exactly these columns.
    """
    columns = F.create_map(*[part for name in EXTRACTS for part in (F.lit(name), F.array(*map(F.lit, sorted(SCHEMAS[name].names))))])
    split = files.select("file_id", "table_name", "file_name", "landed_at", split_records(F.col("content")).alias("records"))
    headed = split.withColumn("header", split_fields(F.get("records", F.lit(0))))
    known = F.sort_array("header") == F.try_element_at(columns, F.col("table_name"))
    records = headed.select("file_id", "table_name", "file_name", "landed_at", "header", known.alias("known"),
                            F.posexplode(F.slice("records", 2, F.greatest(F.size("records"), F.lit(1)))).alias("number", "record"))
    fields = split_fields(F.col("record"))
    return records.withColumn("values", fields).select(
        "file_id", "table_name", "file_name", "landed_at", "number", "record",
        F.when(F.col("known") & (F.size("values") == F.size("header")), F.map_from_arrays("header", "values")).alias("fields"))


def typed_records(records: DataFrame, table: str) -> DataFrame:
    """One table's records with typed columns, and ``bad`` for those that can't be loaded."""
    values, wrong = [], [F.col("fields").isNull()]
    for field in SCHEMAS[table].fields:
        text = F.try_element_at("fields", F.lit(field.name))
        value = typed(text, field.dataType)
        values.append(value.alias(field.name))
        wrong.append(value.isNull() if field.name not in NULLABLE.get(table, ()) else value.isNull() & text.isNotNull())
    bad = F.coalesce(F.greatest(*wrong), F.lit(True))
    return records.where(F.col("table_name") == table).select("file_id", "file_name", "landed_at", "number", "record", *values, bad.alias("bad"))


def load_csv_extracts(files: DataFrame) -> DataFrame:
    """Store one typed table per kind of extract, repeated records once, and all bad records with their text and file name.

    All tables become current together. Returns the numbers of records per file. A file of an unknown table is all bad.
    """
    records = cut_lineage(read_landed(files))
    checked = {table: typed_records(records, table) for table in EXTRACTS}
    marks = [rows.select("file_id", "number", "bad") for rows in checked.values()]
    bad = marks[0]
    for more in marks[1:]:
        bad = bad.unionByName(more)
    marked = cut_lineage(records.select("file_id", "table_name", "file_name", "number", "record")
                         .join(bad, ["file_id", "number"], "left").withColumn("bad", F.coalesce("bad", F.lit(True))))
    tables = {table: rows.where("not bad").select(*SCHEMAS[table].names).distinct() for table, rows in checked.items()}
    publish_tables(files.sparkSession, LOADED, {**tables, "quarantine": marked.where("bad").drop("bad", "number")})
    counts = marked.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("q"))
    n, q = (F.coalesce(c, F.lit(0)) for c in ("n", "q"))
    return files.select("file_id", "table_name", "file_name").join(counts, "file_id", "left").select(
        "file_id", "table_name", "file_name", n.alias("n_records"), (n - q).alias("n_loaded"), q.alias("n_quarantined"))


def latest_news(news: DataFrame, table: str) -> DataFrame:
    """The latest good record of each key, by landing time, file and place in the file."""
    row = F.struct(*SCHEMAS[table].names)
    return (news.where("not bad").groupBy(*KEYS[table]).agg(F.max_by(row, F.struct("landed_at", "file_id", "number")).alias("row"))
            .select("row.*"))


def merge_landed_extracts(files: DataFrame, stored_dir: str) -> None:
    """Bring the tables stored in buckets below ``stored_dir`` up to date with the good records of the files.

    New records are added, and a record with a stored key takes the place of the stored row, even where a value is null. Only the
    buckets of these keys are read and written. Merging the same files again, or file by file as they land, gives the same tables.
    """
    records = cut_lineage(read_landed(files))
    for table in EXTRACTS:
        upsert(latest_news(typed_records(records, table), table), f"{stored_dir}/{table}", KEYS[table], time.time_ns())


def store_tables(m: Market, stored_dir: str) -> None:
    """Store the distinct rows of all tables in buckets, as the first version."""
    for table in EXTRACTS:
        upsert(m.table(table).select(*SCHEMAS[table].names).distinct(), f"{stored_dir}/{table}", KEYS[table], 0)


def load_csv_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_csv_extracts(Market(spark, data_dir).table("landed_files"))


def merge_landed_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files into the stored tables and return the orders. The first run for this data stores the tables."""
    m = Market(spark, data_dir)
    stored_dir = f"{warehouse_dir(spark).rstrip('/')}/feira_merged/{input_digest(spark, data_dir, EXTRACTS)}"
    store_tables(m, stored_dir)
    merge_landed_extracts(m.table("landed_files"), stored_dir)
    return read_buckets(spark, f"{stored_dir}/shop_orders")
