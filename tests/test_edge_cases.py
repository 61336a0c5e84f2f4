"""Hand-made edge cases: boundaries of the calendar, lateness, de-duplication and payment rules.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from feira.functions.calendar import calendar_columns, day_period, days_between, working_days
from feira.operators.relational import drop_all_duplicates
from feira.plans import commerce, customers, delivery, payments
from feira.sources.tables import SCHEMAS, Market
from table_helpers import make_table

T = dt.datetime
ID = "{:032x}".format


def _market(spark, tmp_path, orders, items, reviews=(), products=None, buyers=None, pays=()):
    folder = str(tmp_path)
    make_table(spark, folder, "shop_orders", orders)
    make_table(spark, folder, "order_items", items)
    make_table(spark, folder, "order_reviews", list(reviews))
    prods = products if products is not None else sorted({(i[2], "cat_a", 1.0, 1.0, 1, 1.0, 1.0, 1.0, 1.0) for i in items})
    make_table(spark, folder, "products", prods)
    custs = buyers if buyers is not None else sorted({(o[1], ID(1000 + k), 1000, "city", "SP") for k, o in enumerate(orders)})
    make_table(spark, folder, "buyers", custs)
    make_table(spark, folder, "category_translation", [("cat_a", "category a")])
    make_table(spark, folder, "payments", list(pays))
    return Market(spark, folder)


def _order(k, purchase, status="delivered", carrier=None, delivered=None, estimate=None):
    return (ID(k), ID(500 + k), status, purchase, purchase, carrier, delivered, estimate or purchase + dt.timedelta(days=20))


def _item(k, n, product=1, seller=1, limit=None, price="10.00", freight="1.00"):
    return (ID(k), n, ID(900 + product), ID(800 + seller), limit or T(2017, 1, 3), Decimal(price), Decimal(freight))


def test_calendar_columns_of_a_friday_morning(spark):
    row = spark.createDataFrame([(T(2017, 11, 24, 10, 0),)], "ts timestamp_ntz").select(*calendar_columns("ts")).first()
    assert tuple(row) == (dt.date(2017, 11, 24), 2017, 11, "Nov-17", "Friday", 10, "Morning")


def test_day_period_boundaries(spark):
    hours = [4, 5, 11, 12, 16, 17, 20, 21, None]
    got = [r[0] for r in spark.createDataFrame([(h,) for h in hours], "h int").select(day_period("h")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"]


def test_day_gaps_truncate_to_dates(spark):
    r = spark.createDataFrame([(T(2017, 1, 1, 23, 59), T(2017, 1, 2, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert r.select(days_between("a", "b")).first()[0] == 1


def test_working_days_examples(spark):
    rows = [(T(2018, 3, 2), T(2018, 3, 5)), (T(2018, 3, 2), T(2018, 3, 2)), (T(2018, 3, 2), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(working_days("a", "b")).collect()] == [1, 0, None]


def test_drop_all_duplicates_removes_every_copy(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v string")
    assert [r.v for r in drop_all_duplicates(df).collect()] == ["b"]


def test_lateness_bands_at_their_edges(spark, tmp_path):
    estimate = T(2017, 2, 1)
    offsets = [-11, -10, -5, -4, -1, 0]
    orders = [_order(k, T(2017, 1, 1), carrier=T(2017, 1, 2), delivered=estimate - dt.timedelta(days=e),
                     estimate=estimate) for k, e in enumerate(offsets)]
    items = [_item(k, 1) for k in range(len(offsets))]
    m = _market(spark, tmp_path, orders, items)
    got = {r.order_id: r.est_to_deliver_detail for r in delivery.delivery_facts(m).collect()}
    assert [got[ID(k)] for k in range(len(offsets))] == [
        "late over 10 days", "late from 5 days to 10 days", "late from 5 days to 10 days",
        "late under 5 days", "late under 5 days", "on time deliver"]


def test_identical_units_count_in_revenue_but_vanish_from_delivery_facts(spark, tmp_path):
    orders = [_order(1, T(2017, 1, 1), carrier=T(2017, 1, 2), delivered=T(2017, 1, 5))]
    items = [_item(1, 1), _item(1, 2)]
    m = _market(spark, tmp_path, orders, items)
    rev = commerce.monthly_revenue(m).first()
    assert rev.revenue == Decimal("20.00") and rev.n_orders == 1
    assert delivery.delivery_facts(m).count() == 0
    assert delivery.delivery_facts(m, duplicates="distinct").count() == 1


def test_undated_delivered_order_is_dropped_unless_asked(spark, tmp_path):
    orders = [_order(1, T(2017, 1, 1), carrier=T(2017, 1, 2), delivered=None)]
    m = _market(spark, tmp_path, orders, [_item(1, 1)])
    assert delivery.delivery_facts(m).count() == 0
    kept = delivery.delivery_facts(m, drop_undated=False).first()
    assert kept.est_to_deliver == "on time deliver"


def test_uncategorised_product_counts_in_revenue_not_in_ranking(spark, tmp_path):
    orders = [_order(1, T(2017, 1, 1))]
    products = [(ID(901), None, None, None, None, 1.0, 1.0, 1.0, 1.0)]
    m = _market(spark, tmp_path, orders, [_item(1, 1)], products=products)
    assert commerce.monthly_revenue(m).first().revenue == Decimal("10.00")
    assert commerce.category_ranking(m).count() == 0


def test_two_reviews_average_without_multiplying_items(spark, tmp_path):
    orders = [_order(1, T(2017, 1, 1), carrier=T(2017, 1, 2), delivered=T(2017, 1, 5))]
    reviews = [(ID(70), ID(1), 2, None, None, T(2017, 1, 6), T(2017, 1, 7)),
               (ID(71), ID(1), 5, None, None, T(2017, 2, 6), T(2017, 2, 7))]
    m = _market(spark, tmp_path, orders, [_item(1, 1)], reviews=reviews)
    rows = delivery.delivery_facts(m).collect()
    assert len(rows) == 1 and rows[0].review_score == 3.5


def test_late_order_with_one_late_hand_over_counts_once_as_late_to_carrier(spark, tmp_path):
    orders = [_order(1, T(2017, 1, 1), carrier=T(2017, 1, 10), delivered=T(2017, 2, 5), estimate=T(2017, 2, 1))]
    items = [_item(1, 1, product=1, limit=T(2017, 1, 5)), _item(1, 2, product=2, limit=T(2017, 1, 20))]
    m = _market(spark, tmp_path, orders, items)
    rows = delivery.late_cause_split(m).collect()
    assert [(r.cause, r.n_orders, r.pct) for r in rows] == [("late deliver to carrier", 1, 100.0)]


def test_purchases_are_numbered_by_time_not_by_label(spark, tmp_path):
    orders = [_order(1, T(2018, 4, 1)), _order(2, T(2017, 1, 1))]
    buyers = [(ID(501), ID(7), 1000, "c", "SP"), (ID(502), ID(7), 1000, "c", "SP")]
    m = _market(spark, tmp_path, orders, [_item(1, 1), _item(2, 1)], buyers=buyers)
    got = {r.order_id: r.seq for r in customers.purchase_sequence(m).collect()}
    assert got == {ID(2): 1, ID(1): 2}



def test_vouchers_then_card(spark, tmp_path):
    pays = [(ID(1), 1, "voucher", 1, Decimal("10.00")), (ID(1), 2, "voucher", 1, Decimal("30.00")),
            (ID(1), 3, "credit_card", 2, Decimal("60.00")), (ID(1), 3, "credit_card", 2, Decimal("60.00"))]
    m = _market(spark, tmp_path, [_order(1, T(2017, 1, 1))], [_item(1, 1)], pays=pays)
    r = payments.order_payments(m.payments).first()
    assert (r.voucher, r.credit_card, r.boleto, r.max_sequential, r.total_value) == (20.0, 60.0, 0.0, 3, Decimal("100.00"))


def test_statuses_that_differ_in_case_or_hold_a_dot(spark):
    import datetime as dt

    from feira.plans.commerce import status_share_by_year

    day = dt.datetime(2017, 5, 1)
    rows = [(str(i), str(i), status, day, None, None, None, day) for i, status in enumerate(("sent", "Sent", "a.b", "sent"))]
    found = status_share_by_year(spark.createDataFrame(rows, SCHEMAS["shop_orders"])).collect()
    assert sorted((r.order_status, r.n_orders) for r in found) == [("Sent", 1), ("a.b", 1), ("sent", 2)]
