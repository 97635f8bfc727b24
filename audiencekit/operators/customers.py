"""Customer directory: search, filters, pages, order history and the 360 view."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.scalars import contains_pattern
from audiencekit.operators import stats
from audiencekit.operators.numbering import number_within
from audiencekit.session import cut_lineage


def search_column(text: str) -> Column:
    """Name or email contains ``text`` ignoring case (Unicode lower-casing); a NULL name or
    email fails only its own half."""
    pattern = contains_pattern(text)
    return F.col("name").ilike(pattern) | F.col("email").ilike(pattern)


def directory_filter(search: str = "", city: str = "", tag: str = "", channel: str = "") -> Column:
    """AND of the non-empty directory filters; empty means no filter.

    A predicate: NULL values yield NULL, which filters and ``count_if`` treat as false.
    """
    parts = []
    if search:
        parts.append(search_column(search))
    if city:
        parts.append(F.col("city") == city)
    if tag:
        parts.append(F.array_position(F.col("tags"), tag) > 0)
    if channel:
        parts.append(F.col("channel_preference") == channel)
    return reduce(lambda a, b: a & b, parts) if parts else F.lit(True)


def customer_search(customers: DataFrame, text: str) -> DataFrame:
    return customers.where(search_column(text))


def customer_filter(customers: DataFrame, search: str = "", city: str = "", tag: str = "", channel: str = "") -> DataFrame:
    return customers.where(directory_filter(search, city, tag, channel))


def customer_count(customers: DataFrame, **filters: str) -> DataFrame:
    """One row: all customers and those passing the directory filters, in one scan."""
    return customers.agg(
        F.count("*").alias("all_customers"), F.count_if(directory_filter(**filters)).alias("matching")
    )


def newest_first() -> list[Column]:
    """Sort order newest first, ties by id descending."""
    return [F.col("created_at").desc(), F.col("id").desc()]


def customer_page(customers: DataFrame, raw_orders: DataFrame, page: int = 1, limit: int = 20, **filters: str) -> DataFrame:
    """One page of the filtered directory, newest first, with order figures and the total.

    Only the first ``page * limit`` matches are ever sorted (a top-k), and order metrics are
    joined to the page rows alone.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    matches = customers.where(directory_filter(**filters))
    total = matches.agg(F.count("*")).scalar()
    top = matches.orderBy(*newest_first()).limit(page * limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("bigint"))
    # The page is at most ``limit`` rows: materialise it once so the top-k runs a single time.
    rows = cut_lineage(numbered.where(F.col("position") > (page - 1) * limit))
    page_orders = raw_orders.join(F.broadcast(rows.select(F.col("id").alias("customer_id"))), "customer_id", "left_semi")
    profiled = stats.customer_profiles(rows, page_orders)
    return profiled.select(
        *customers.columns, "total_orders", "total_spend", "last_order_date", "position", total.alias("total")
    )


def customers_by_name(customers: DataFrame, raw_orders: DataFrame, limit: int = 10, **filters: str) -> DataFrame:
    """The first ``limit`` filtered customers by name (binary order, ties by id) with order
    count, spend and last order date."""
    order = [F.col("name"), F.col("id")]
    top = customers.where(directory_filter(**filters)).orderBy(*order).limit(limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    orders = raw_orders.join(numbered.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    profiled = stats.customer_profiles(numbered, orders)
    return profiled.select("position", "id", "name", "city", "total_orders", "total_spend", "last_order_date")


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer's orders in any status, newest first (then id descending), numbered.

    Numbering is skew-safe: a customer holding a large share of all orders is split over
    many tasks, found by sizes counted before any join (see :func:`audiencekit.operators.numbering.number_within`).
    """
    newest = [F.col("ordered_at").desc(), F.col("id").desc()]
    numbered = number_within(orders.where("customer_id IS NOT NULL"), ["customer_id"], newest, "position")
    return numbered.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").select(
        "customer_id", "position", F.col("id").alias("order_id"), "amount", "status", "ordered_at"
    )


def _newest_messages(messages: DataFrame, campaigns: DataFrame, n: int) -> DataFrame:
    names = campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"))
    known = messages.join(names, "campaign_id", "inner")
    w = Window.partitionBy("customer_id").orderBy(*newest_first())
    return known.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)


def customer_messages(messages: DataFrame, campaigns: DataFrame, n: int = 20) -> DataFrame:
    """Each customer's ``n`` newest messages (created_at, then id, descending) with the
    campaign name; messages of unknown campaigns are left out. The rank filter runs as a
    partial top-k before the shuffle."""
    return _newest_messages(messages, campaigns, n).select(
        "customer_id", "position", F.col("id").alias("communication_id"),
        "campaign_name", "channel", "status", "created_at",
    )


def customer_360(customers: DataFrame, orders: DataFrame, messages: DataFrame, campaigns: DataFrame, n: int = 20) -> DataFrame:
    """Every customer with all orders (newest first) and the ``n`` newest messages.

    Both lists are built by sorting per-customer structs whose first field is the position,
    so the array order is the defined order. One row holds a customer's whole history, about 100 bytes an
    order, so that it suits up to some millions of orders; :func:`customer_orders` has a row for each.
    """
    hist = customer_orders(customers, orders).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("position", F.col("order_id").alias("id"), "amount", "status", "ordered_at"))).alias("o")
    )
    hist = hist.select(
        F.col("customer_id").alias("id"),
        F.transform("o", lambda x: F.struct(x["id"].alias("id"), x["amount"].alias("amount"), x["status"].alias("status"), x["ordered_at"].alias("ordered_at"))).alias("orders"),
    )
    fields = ["id", "campaign_id", "campaign_name", "channel", "status", "created_at"]
    recent = _newest_messages(messages, campaigns, n).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("position", *fields))).alias("m")
    )
    recent = recent.select(
        F.col("customer_id").alias("id"),
        F.transform("m", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("messages"),
    )
    joined = customers.join(hist, "id", "left").join(recent, "id", "left")
    empty_orders = F.array().cast(hist.schema["orders"].dataType)
    empty_msgs = F.array().cast(recent.schema["messages"].dataType)
    return joined.select(
        *customers.columns,
        F.coalesce("orders", empty_orders).alias("orders"),
        F.coalesce("messages", empty_msgs).alias("messages"),
    )
