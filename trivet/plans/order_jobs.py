"""Order-document jobs over ``buyers``, ``purchase_orders``, ``order_lines`` and ``customer_removals``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivet.functions.json import encode_json, encode_record
from trivet.functions.values import day_of
from trivet.operators import documents as dc
from trivet.operators.keyed import write_index
from trivet.operators.objects import TERM_TYPE
from trivet.session import new_output_dir
from trivet.sources.objects import read_objects, write_objects
from trivet.sources.tables import read_table


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_orders").select(*dc.ORDER_COLUMNS)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines").select("OrderId", "pos", "ItemId", "Title", "Price")


def _buyers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "buyers").select(*dc.CUSTOMER_COLUMNS)


def nest_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their ordered item lists."""
    return dc.nest_items(_orders(spark, root), _lines(spark, root))


def order_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored totals against exact item sums."""
    return dc.order_totals(_orders(spark, root), _lines(spark, root))


def order_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer order summaries."""
    return dc.order_summaries(_orders(spark, root))


def customer_with_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers with their summaries."""
    return dc.customer_with_summary(_buyers(spark, root), dc.order_summaries(_orders(spark, root)))


def order_json(spark: SparkSession, root: str) -> DataFrame:
    """Orders as compact JSON."""
    return dc.order_json(nest_order_items(spark, root))


def order_index_postings(spark: SparkSession, root: str) -> DataFrame:
    """Salesperson and day postings of orders."""
    return dc.order_index_terms(_orders(spark, root))


def orders_by_salesperson(spark: SparkSession, root: str, value: int = 9000) -> DataFrame:
    """Order keys of one salesperson, through the index."""
    return dc.keys_with_int_term(dc.order_index_terms(_orders(spark, root)), "SalespersonId", value)


def orders_by_date_range(spark: SparkSession, root: str, lo: str = "2024-10-01", hi: str = "2024-10-31") -> DataFrame:
    """Order keys by day range, through the index."""
    return dc.keys_with_str_range(dc.order_index_terms(_orders(spark, root)), "OrderDate", lo, hi)


def salesperson_order_list(spark: SparkSession, root: str) -> DataFrame:
    """Printable order-key lists per salesperson."""
    return dc.salesperson_order_list(_orders(spark, root))


def order_dates_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Order dates as instants and days."""
    return dc.order_dates(_orders(spark, root))


def salesperson_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per salesperson."""
    return dc.salesperson_revenue(_orders(spark, root))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The ten items most often bought in the same orders as each item."""
    return dc.bought_together(_lines(spark, root), limit=10)


def order_documents(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """All documents to store as ``(bucket, key, doc, index_terms)``.

    Customers, orders (nested items) and per-customer order summaries, each as
    compact JSON; orders carry their ``SalespersonId`` and ``OrderDate`` terms.
    """
    cust = customers.select(
        F.lit("customers").alias("bucket"),
        F.col("CustomerId").cast("string").alias("key"),
        encode_json(F.struct(*dc.CUSTOMER_COLUMNS)).alias("doc"),
        F.array().cast(TERM_TYPE).alias("index_terms"),
    )
    nested = dc.nest_items(orders, lines)
    day = day_of(F.col("OrderDate"))
    terms = F.filter(
        F.array(
            F.struct(F.lit("SalespersonId").alias("name"), F.col("SalespersonId").cast("bigint").alias("int_term"),
                     F.lit(None).cast("string").alias("str_term")),
            F.when(day.isNotNull(), F.struct(F.lit("OrderDate").alias("name"), F.lit(None).cast("bigint").alias("int_term"),
                                             day.alias("str_term"))),
        ),
        lambda t: t.isNotNull(),
    )
    ords = nested.select(
        F.lit("orders").alias("bucket"),
        F.col("OrderId").cast("string").alias("key"),
        encode_record(nested).alias("doc"),
        terms.cast(TERM_TYPE).alias("index_terms"),
    )
    summaries = dc.order_summaries(orders)
    summ = summaries.select(
        F.lit("order_summaries").alias("bucket"),
        F.col("CustomerId").cast("string").alias("key"),
        encode_record(summaries, "CustomerId", "Summaries").alias("doc"),
        F.array().cast(TERM_TYPE).alias("index_terms"),
    )
    return cust.unionByName(ords).unionByName(summ)


def store_order_documents(customers: DataFrame, orders: DataFrame, lines: DataFrame, output_path: str) -> DataFrame:
    """Write the documents as JSON objects and their postings beside them; returns the stored docs."""
    spark = customers.sparkSession
    docs = order_documents(customers, orders, lines)
    objects = docs.select(
        F.lit("default").alias("bucket_type"),
        "bucket",
        "key",
        F.lit("application/json").alias("content_type"),
        F.encode("doc", "UTF-8").alias("value"),
        F.octet_length(F.encode("doc", "UTF-8")).cast("bigint").alias("value_bytes"),
        F.lit(None).cast("bigint").alias("last_seq"),
        "index_terms",
    )
    write_objects(objects, f"{output_path}/objects")
    dc.order_index_terms(orders).select(
        F.lit("default").alias("bucket_type"), F.lit("orders").alias("bucket"), "*"
    ).write.parquet(f"{output_path}/postings")
    stored = read_objects(spark, f"{output_path}/objects")
    return stored.select("bucket", "key", F.col("value").cast("string").alias("doc"))


def order_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders and summaries stored as JSON objects with order postings."""
    out = new_output_dir(spark, "order-documents")
    return store_order_documents(_buyers(spark, root), _orders(spark, root), _lines(spark, root), out)


INDEX_ORDER = ["index_name", "int_term", "str_term", "key"]


def remove_from_index(index: DataFrame, orders: DataFrame, removals: DataFrame) -> DataFrame:
    """The postings left in a stored index when the orders of removed customers are gone."""
    gone = orders.join(removals.select("CustomerId").distinct(), "CustomerId", "left_semi")
    return index.join(gone.select(F.col("OrderId").cast("string").alias("key")), "key", "left_anti").select(*index.columns)


def order_index_job(
    spark: SparkSession, root: str, salesperson: int = 9000, first_day: str = "2024-10-01", last_day: str = "2024-10-31"
) -> DataFrame:
    """Store the order index, remove the removed customers' postings and look orders up in what is stored.

    Returns ``(lookup, key)``: the orders of one ``salesperson`` and those of a range of days (``day``).
    """
    out = new_output_dir(spark, "order-index")
    orders = _orders(spark, root)
    write_index(dc.order_index_terms(orders), f"{out}/all", *INDEX_ORDER)
    kept = remove_from_index(spark.read.parquet(f"{out}/all"), orders, read_table(spark, root, "customer_removals"))
    write_index(kept, f"{out}/current", *INDEX_ORDER)
    index = spark.read.parquet(f"{out}/current")
    by_salesperson = dc.keys_with_int_term(index, "SalespersonId", salesperson)
    by_day = dc.keys_with_str_range(index, "OrderDate", first_day, last_day)
    return by_salesperson.select(F.lit("salesperson").alias("lookup"), "key").unionByName(by_day.select(F.lit("day").alias("lookup"), "key"))


def remove_customers_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Remove requested customers with their orders, lines, summaries and postings.

    Writes the remaining buyers, orders, lines and order postings as new
    tables and returns the removed documents as ``(bucket, key)``.
    """
    out = new_output_dir(spark, "removal")
    removals = read_table(spark, root, "customer_removals").select("CustomerId")
    customers, orders, lines = _buyers(spark, root), _orders(spark, root), _lines(spark, root)
    kept_customers, kept_orders, kept_lines = dc.without_customers(removals, customers, orders, lines)
    kept_customers.write.parquet(f"{out}/buyers")
    kept_orders.write.parquet(f"{out}/purchase_orders")
    kept_lines.write.parquet(f"{out}/order_lines")
    dc.order_index_terms(spark.read.parquet(f"{out}/purchase_orders")).write.parquet(f"{out}/postings")
    return dc.removal_targets(removals, customers, orders)


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

_LINES_SQL = """
WITH dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY OrderId, pos) r FROM order_lines) WHERE r = 1)
"""

NEST_ORDER_ITEMS_SQL = _LINES_SQL + """
, it AS (SELECT OrderId, list({'ItemId': ItemId, 'Title': Title, 'Price': Price} ORDER BY pos) AS Items FROM dl GROUP BY OrderId)
SELECT o.OrderId, o.CustomerId, o.SalespersonId, coalesce(it.Items, []) AS Items, o.Total, o.OrderDate
FROM purchase_orders o LEFT JOIN it ON o.OrderId = it.OrderId
"""

ORDER_TOTALS_CHECK_SQL = _LINES_SQL + """
, s AS (SELECT OrderId, sum(round(CAST(CAST(Price AS VARCHAR) AS DECIMAL(38,10)), 2)) AS sm, count(*) n, count(Price) np
        FROM dl GROUP BY OrderId)
, t AS (SELECT o.OrderId, o.Total AS stored_total,
               CAST(CASE WHEN s.n IS NULL THEN 0 WHEN s.n = s.np THEN s.sm END AS DECIMAL(18,2)) AS items_total
        FROM purchase_orders o LEFT JOIN s ON o.OrderId = s.OrderId)
SELECT OrderId, stored_total, items_total,
       CAST(round(CAST(CAST(stored_total AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) = items_total AS matches FROM t
"""

ORDER_SUMMARIES_SQL = """
SELECT CustomerId, list({'OrderId': OrderId, 'Total': Total, 'OrderDate': OrderDate} ORDER BY OrderId) AS Summaries
FROM purchase_orders GROUP BY CustomerId
"""

CUSTOMER_WITH_SUMMARY_SQL = f"""
WITH s AS ({ORDER_SUMMARIES_SQL})
SELECT b.CustomerId, b.Name, b.Address, b.City, b.State, b.Zip, b.Phone, b.CreatedDate, coalesce(s.Summaries, []) AS Summaries
FROM buyers b LEFT JOIN s ON b.CustomerId = s.CustomerId
"""

_VALID_DATE = r"regexp_full_match(OrderDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(OrderDate, '%Y-%m-%d %H:%M:%S') IS NOT NULL"

ORDER_INDEX_POSTINGS_SQL = f"""
SELECT CAST(OrderId AS VARCHAR) AS key, 'SalespersonId' AS index_name, SalespersonId AS int_term, NULL::VARCHAR AS str_term FROM purchase_orders
UNION ALL
SELECT CAST(OrderId AS VARCHAR), 'OrderDate', NULL::BIGINT, substr(OrderDate, 1, 10) FROM purchase_orders WHERE {_VALID_DATE}
"""

ORDERS_BY_SALESPERSON_SQL = "SELECT DISTINCT CAST(OrderId AS VARCHAR) AS key FROM purchase_orders WHERE SalespersonId = 9000"

ORDERS_BY_DATE_RANGE_SQL = f"""
SELECT DISTINCT CAST(OrderId AS VARCHAR) AS key FROM purchase_orders
WHERE {_VALID_DATE} AND substr(OrderDate, 1, 10) BETWEEN '2024-10-01' AND '2024-10-31'
"""

SALESPERSON_ORDER_LIST_SQL = """
SELECT SalespersonId, string_agg(CAST(OrderId AS VARCHAR), ', ' ORDER BY OrderId) AS order_keys
FROM purchase_orders GROUP BY SalespersonId
"""

ORDER_DATES_PARSED_SQL = f"""
SELECT OrderId,
  CASE WHEN {_VALID_DATE} THEN timezone('UTC', strptime(OrderDate, '%Y-%m-%d %H:%M:%S')) END AS order_ts,
  CASE WHEN {_VALID_DATE} THEN substr(OrderDate, 1, 10) END AS order_day,
  coalesce({_VALID_DATE}, false) AS valid
FROM purchase_orders
"""

SALESPERSON_REVENUE_SQL = """
SELECT SalespersonId, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(round(CAST(CAST(Total AS VARCHAR) AS DECIMAL(38,10)), 2)) AS DECIMAL(18,2)) AS revenue
FROM purchase_orders GROUP BY SalespersonId
"""

REMOVE_CUSTOMERS_CASCADE_SQL = """
WITH ids AS (SELECT DISTINCT CustomerId FROM customer_removals)
SELECT 'customers' AS bucket, CAST(CustomerId AS VARCHAR) AS key FROM buyers WHERE CustomerId IN (SELECT CustomerId FROM ids)
UNION ALL
SELECT 'orders', CAST(OrderId AS VARCHAR) FROM purchase_orders WHERE CustomerId IN (SELECT CustomerId FROM ids)
UNION ALL
SELECT DISTINCT 'order_summaries', CAST(CustomerId AS VARCHAR) FROM purchase_orders WHERE CustomerId IN (SELECT CustomerId FROM ids)
"""

ORDER_JSON_SQL = f"""
WITH n AS ({NEST_ORDER_ITEMS_SQL})
SELECT OrderId, CAST(to_json({{'OrderId': OrderId, 'CustomerId': CustomerId, 'SalespersonId': SalespersonId,
  'Items': Items, 'Total': Total, 'OrderDate': OrderDate}}) AS VARCHAR) AS json FROM n
"""

ORDER_DOCUMENTS_SQL = f"""
WITH j AS ({ORDER_JSON_SQL}), s AS ({ORDER_SUMMARIES_SQL})
SELECT 'customers' AS bucket, CAST(CustomerId AS VARCHAR) AS key,
       CAST(to_json({{'CustomerId': CustomerId, 'Name': Name, 'Address': Address, 'City': City, 'State': State,
                     'Zip': Zip, 'Phone': Phone, 'CreatedDate': CreatedDate}}) AS VARCHAR) AS doc FROM buyers
UNION ALL SELECT 'orders', CAST(OrderId AS VARCHAR), json FROM j
UNION ALL SELECT 'order_summaries', CAST(CustomerId AS VARCHAR),
       CAST(to_json({{'CustomerId': CustomerId, 'Summaries': Summaries}}) AS VARCHAR) FROM s
"""

_KEPT_SQL = "SELECT CAST(OrderId AS VARCHAR) FROM purchase_orders WHERE CustomerId NOT IN (SELECT CustomerId FROM customer_removals)"

ORDER_INDEX_SQL = f"""
SELECT 'salesperson' AS lookup, key FROM ({ORDERS_BY_SALESPERSON_SQL}) WHERE key IN ({_KEPT_SQL})
UNION ALL SELECT 'day', key FROM ({ORDERS_BY_DATE_RANGE_SQL}) WHERE key IN ({_KEPT_SQL})
"""

BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT OrderId, ItemId FROM order_lines)
, pairs AS (
  SELECT a.ItemId AS item, b.ItemId AS companion, count(*) AS orders
  FROM i a JOIN i b ON a.OrderId = b.OrderId AND a.ItemId <> b.ItemId GROUP BY ALL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY orders DESC, companion) AS rank FROM pairs)
SELECT item, rank::INT AS rank, companion, orders FROM ranked WHERE rank <= 10
"""
