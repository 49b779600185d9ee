"""Customer and order documents: nesting, exact totals, summaries, JSON and index lookups."""

from __future__ import annotations

import json
from decimal import Decimal

from conftest import rows
from trivet.operators import documents as dc
from trivet.plans.order_jobs import order_documents

ORDERS = [
    (1, 1, 31, 0.3, "2021-03-04 08:15:00"),  # 0.1 + 0.2 is not 0.3 as doubles
    (2, 1, 32, 12.5, "2021-03-09 09:00:01"),
    (3, 1, 31, 7.25, "2021-04-02 23:59:59"),
    (4, 2, 33, 0.0, "2021-03-31 10:00:00"),
    (5, 2, 33, 10.0, "2021/03/31 10:00"),
    (6, 3, 34, 1.0, None),
]
LINES = [
    (1, 2, "i2", "Lamp", 0.2), (1, 1, "i1", "Rope", 0.1), (1, 1, "i1", "Rope", 0.1),
    (2, 1, "i3", "Tent", 12.5), (3, 1, "i4", "Mug", 4.25), (3, 2, "i5", "Map \"x\"", 3.0),
    (5, 1, "i6", "Odd", None), (99, 1, "i7", "Orphan", 1.0),
]
CUSTOMERS = [(1, "Ana", "1 St", "Town", "ST", "01234", None, "2013-01-01 00:00:00"),
             (7, "Bo", "2 St", "City", "ST", "99999", "555", "2013-01-02 00:00:00")]


def frames(spark):
    orders = spark.createDataFrame(ORDERS, "OrderId bigint, CustomerId bigint, SalespersonId bigint, Total double, OrderDate string")
    lines = spark.createDataFrame(LINES, "OrderId bigint, pos int, ItemId string, Title string, Price double")
    cust = spark.createDataFrame(
        CUSTOMERS, "CustomerId bigint, Name string, Address string, City string, State string, Zip string, Phone string, CreatedDate string"
    )
    return cust, orders, lines


def test_nesting_orders_items(spark):
    _, orders, lines = frames(spark)
    nested = {r.OrderId: r for r in dc.nest_items(orders, lines).collect()}
    assert [i.ItemId for i in nested[1].Items] == ["i1", "i2"]
    assert nested[4].Items == [] and nested[6].Items == []
    assert nested[5].Items[0].Price is None
    assert 99 not in nested


def test_exact_totals(spark):
    _, orders, lines = frames(spark)
    got = {r.OrderId: (r.items_total, r.matches) for r in dc.order_totals(orders, lines).collect()}
    assert got[3] == (Decimal("7.25"), True)
    assert got[1] == (Decimal("0.30"), True)
    assert got[4] == (Decimal("0.00"), True)
    assert got[5] == (None, None)
    assert got[6] == (Decimal("0.00"), False)


def test_summaries_and_customer_join(spark):
    cust, orders, _ = frames(spark)
    summ = {r.CustomerId: [s.OrderId for s in r.Summaries] for r in dc.order_summaries(orders).collect()}
    assert summ == {1: [1, 2, 3], 2: [4, 5], 3: [6]}
    joined = {r.CustomerId: r.Summaries for r in dc.customer_with_summary(cust, dc.order_summaries(orders)).collect()}
    assert [s.OrderId for s in joined[1]] == [1, 2, 3] and joined[7] == []


def test_order_json_shape(spark):
    _, orders, lines = frames(spark)
    docs = {r.OrderId: r.json for r in dc.order_json(dc.nest_items(orders, lines)).collect()}
    assert docs[3] == ('{"OrderId":3,"CustomerId":1,"SalespersonId":31,"Items":[{"ItemId":"i4","Title":"Mug","Price":4.25},'
                       '{"ItemId":"i5","Title":"Map \\"x\\"","Price":3.0}],"Total":7.25,"OrderDate":"2021-04-02 23:59:59"}')
    assert json.loads(docs[4])["Total"] == 0.0 and '"Total":0.0' in docs[4]
    assert '"OrderDate":null' in docs[6]


def test_index_lookups(spark):
    _, orders, _ = frames(spark)
    postings = dc.order_index_terms(orders)
    assert rows(dc.keys_with_int_term(postings, "SalespersonId", 31)) == [("1",), ("3",)]
    assert rows(dc.keys_with_str_range(postings, "OrderDate", "2021-03-01", "2021-03-31")) == [("1",), ("2",), ("4",)]
    assert postings.where("index_name = 'OrderDate'").count() == 4


def test_dates_and_lists(spark):
    _, orders, _ = frames(spark)
    parsed = {r.OrderId: (r.order_day, r.valid) for r in dc.order_dates(orders).collect()}
    assert parsed[4] == ("2021-03-31", True) and parsed[5] == (None, False) and parsed[6] == (None, False)
    lists = dict(rows(dc.salesperson_order_list(orders)))
    assert lists[31] == "1, 3" and lists[34] == "6"
    rev = {r.SalespersonId: (r.orders, r.revenue) for r in dc.salesperson_revenue(orders).collect()}
    assert rev[31] == (2, Decimal("7.55"))


def test_documents_and_cascade(spark):
    cust, orders, lines = frames(spark)
    docs = {(r.bucket, r.key): r for r in order_documents(cust, orders, lines).collect()}
    assert json.loads(docs[("customers", "1")].doc)["Zip"] == "01234"
    assert json.loads(docs[("customers", "1")].doc)["Phone"] is None
    assert [t.name for t in docs[("orders", "1")].index_terms] == ["SalespersonId", "OrderDate"]
    assert [t.name for t in docs[("orders", "5")].index_terms] == ["SalespersonId"]
    assert json.loads(docs[("order_summaries", "2")].doc)["Summaries"][0]["OrderId"] == 4
    removals = spark.createDataFrame([(1,), (1,), (7,), (42,)], "CustomerId bigint")
    gone = rows(dc.removal_targets(removals, cust, orders))
    assert gone == [("customers", "1"), ("customers", "7"), ("order_summaries", "1"), ("orders", "1"), ("orders", "2"), ("orders", "3")]
    kept_c, kept_o, kept_l = dc.without_customers(removals, cust, orders, lines)
    assert kept_c.count() == 0 and rows(kept_o, "OrderId") == [(4,), (5,), (6,)]
    assert rows(kept_l, "OrderId") == [(5,), (99,)]


def test_join_strings_rules(spark):
    from pyspark.sql import functions as F

    from trivet.functions.values import join_strings

    df = spark.createDataFrame([(["3", "1"],), ([],), (["a", None, "b"],), (None,)], "v array<string>")
    got = [r.j for r in df.select(join_strings(", ", F.col("v")).alias("j")).collect()]
    assert got == ["3, 1", "", "a, null, b", None]
