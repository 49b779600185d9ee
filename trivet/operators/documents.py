"""Customer and order documents: nesting, summaries, totals, JSON and index terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivet.functions.json import encode_record
from trivet.functions.values import CENTS, day_of, join_strings, parse_utc_datetime, to_cents
from trivet.operators.feed import clustering_order
from trivet.session import stored

ORDER_COLUMNS = ["OrderId", "CustomerId", "SalespersonId", "Total", "OrderDate"]
CUSTOMER_COLUMNS = ["CustomerId", "Name", "Address", "City", "State", "Zip", "Phone", "CreatedDate"]
ITEM_TYPE = "array<struct<ItemId:string,Title:string,Price:double>>"
SUMMARY_TYPE = "array<struct<OrderId:bigint,Total:double,OrderDate:string>>"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(OrderId, pos)``: repeated deliveries of a line are identical copies."""
    return lines.dropDuplicates(["OrderId", "pos"])


def nest_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with their lines as an ``Items`` list ordered by position; ``[]`` without lines."""
    items = distinct_lines(lines).groupBy("OrderId").agg(
        F.array_sort(F.collect_list(F.struct("pos", "ItemId", "Title", "Price"))).alias("_items")
    )
    nested = orders.select(*ORDER_COLUMNS).join(items, "OrderId", "left")
    as_items = F.transform(
        F.col("_items"), lambda x: F.struct(x["ItemId"].alias("ItemId"), x["Title"].alias("Title"), x["Price"].alias("Price"))
    )
    return nested.select(
        "OrderId",
        "CustomerId",
        "SalespersonId",
        F.coalesce(as_items, F.array().cast(ITEM_TYPE)).alias("Items"),
        "Total",
        "OrderDate",
    )


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored total against the exact cent sum of the item prices.

    Sums come from a grouped aggregate over the lines (partial sums per task),
    not from the nested lists.  ``items_total`` is null when any price is null.
    """
    sums = distinct_lines(lines).groupBy("OrderId").agg(
        F.sum(to_cents(F.col("Price"))).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.count("Price").alias("_priced"),
    )
    joined = orders.select("OrderId", "Total").join(sums, "OrderId", "left")
    items_total = (
        F.when(F.col("_n").isNull(), F.lit(0).cast(CENTS))
        .when(F.col("_priced") == F.col("_n"), F.col("_sum").cast(CENTS))
    )
    return joined.select(
        "OrderId",
        F.col("Total").alias("stored_total"),
        items_total.alias("items_total"),
    ).withColumn("matches", to_cents(F.col("stored_total")) == F.col("items_total"))


def summary_item() -> F.Column:
    """An order narrowed to ``(OrderId, Total, OrderDate)``."""
    return F.struct("OrderId", "Total", "OrderDate")


def order_summaries(orders: DataFrame) -> DataFrame:
    """Per customer, its orders' summary items ordered by ``OrderId``."""
    return orders.groupBy("CustomerId").agg(F.array_sort(F.collect_list(summary_item())).alias("Summaries"))


def customer_with_summary(customers: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each customer with its summary list, ``[]`` when it has no orders."""
    return customers.select(*CUSTOMER_COLUMNS).join(summaries, "CustomerId", "left").select(
        *CUSTOMER_COLUMNS, F.coalesce("Summaries", F.array().cast(SUMMARY_TYPE)).alias("Summaries")
    )


def order_json(nested: DataFrame) -> DataFrame:
    """Each nested order as compact JSON text."""
    return nested.select("OrderId", encode_record(nested).alias("json"))


def order_dates(orders: DataFrame) -> DataFrame:
    """Order date text as a UTC instant and a day, with a validity flag."""
    ts = parse_utc_datetime(F.col("OrderDate"))
    return orders.select(
        "OrderId",
        ts.alias("order_ts"),
        F.when(ts.isNotNull(), F.substring("OrderDate", 1, 10)).alias("order_day"),
        ts.isNotNull().alias("valid"),
    )


def order_index_terms(orders: DataFrame) -> DataFrame:
    """Index postings of orders: ``SalespersonId`` (integer) and the order day (string)."""
    key = F.col("OrderId").cast("string")
    by_salesperson = orders.select(
        key.alias("key"),
        F.lit("SalespersonId").alias("index_name"),
        F.col("SalespersonId").cast("bigint").alias("int_term"),
        F.lit(None).cast("string").alias("str_term"),
    )
    by_day = orders.select(
        key.alias("key"),
        F.lit("OrderDate").alias("index_name"),
        F.lit(None).cast("bigint").alias("int_term"),
        day_of(F.col("OrderDate")).alias("str_term"),
    ).where(F.col("str_term").isNotNull())
    return by_salesperson.unionByName(by_day)


def keys_with_int_term(postings: DataFrame, name: str, value: int) -> DataFrame:
    """Distinct keys with an integer posting equal to ``value``."""
    return postings.where((F.col("index_name") == name) & (F.col("int_term") == F.lit(value))).select("key").distinct()


def keys_with_str_range(postings: DataFrame, name: str, lo: str, hi: str) -> DataFrame:
    """Distinct keys with a string posting in ``[lo, hi]``."""
    return postings.where((F.col("index_name") == name) & F.col("str_term").between(lo, hi)).select("key").distinct()


def salesperson_order_list(orders: DataFrame) -> DataFrame:
    """Per salesperson, its order ids ascending, joined with ``", "``."""
    ids = F.transform(F.array_sort(F.collect_list("OrderId")), lambda x: x.cast("string"))
    return orders.groupBy("SalespersonId").agg(join_strings(", ", ids).alias("order_keys"))


def salesperson_revenue(orders: DataFrame) -> DataFrame:
    """Orders and exact cent revenue per salesperson (partial sums before the shuffle)."""
    return orders.groupBy("SalespersonId").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(to_cents(F.col("Total"))).cast(CENTS).alias("revenue")
    )


def bought_together(lines: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` items most often bought in the same orders as each item.

    Returns ``(item, rank, companion, orders)``; ties go to the companion that sorts first.  An
    item counts once an order.  The pairs of an order are made once, in one direction, and counted
    before they are turned round.  The items of the orders are written first, so that adaptive
    execution can split an order with very many of them.
    """
    items = stored(lines.select("OrderId", "ItemId").distinct(), "order-items")
    a, b = items.select("OrderId", F.col("ItemId").alias("a")), items.select("OrderId", F.col("ItemId").alias("b"))
    pairs = a.join(b, "OrderId").where("a < b").groupBy("a", "b").agg(F.count("*").alias("orders"))
    ways = F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("companion")), F.struct(F.col("b").alias("item"), F.col("a").alias("companion")))
    ranked = clustering_order(pairs.select("orders", F.inline(ways)), ["item"], [F.desc("orders"), "companion"], limit)
    return ranked.select("item", "rank", "companion", "orders")


def removal_targets(removals: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Documents removed with the requested customers: the customer, its orders, its summary.

    Semi joins against the distinct requested ids; Spark broadcasts the id
    list when its measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    ids = removals.select("CustomerId").distinct()
    gone_customers = customers.join(ids, "CustomerId", "left_semi").select(
        F.lit("customers").alias("bucket"), F.col("CustomerId").cast("string").alias("key")
    )
    gone_orders = orders.join(ids, "CustomerId", "left_semi")
    order_rows = gone_orders.select(F.lit("orders").alias("bucket"), F.col("OrderId").cast("string").alias("key"))
    summary_rows = gone_orders.select(
        F.lit("order_summaries").alias("bucket"), F.col("CustomerId").cast("string").alias("key")
    ).distinct()
    return gone_customers.unionByName(order_rows).unionByName(summary_rows)


def without_customers(removals: DataFrame, customers: DataFrame, orders: DataFrame, lines: DataFrame):
    """Customers, orders and lines left after removing the requested customers and everything of theirs."""
    ids = removals.select("CustomerId").distinct()
    kept_orders = orders.join(ids, "CustomerId", "left_anti")
    gone_order_ids = orders.join(ids, "CustomerId", "left_semi").select("OrderId")
    return (
        customers.join(ids, "CustomerId", "left_anti"),
        kept_orders,
        lines.join(gone_order_ids, "OrderId", "left_anti"),
    )
