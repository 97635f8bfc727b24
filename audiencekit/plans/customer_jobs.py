"""Customer directory jobs over a table location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from audiencekit.operators import customers as CU
from audiencekit.operators import segments as seg
from audiencekit.operators import stats
from audiencekit.sources import tables
from audiencekit.sources.tables import Tables, having

AS_OF = "2027-01-01T00:00:00Z"


def orders_scan(spark: SparkSession, location: str) -> DataFrame:
    """Typed orders, one row per order id, values untouched."""
    return Tables(spark, location).orders


def customer_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Every customer with completed-order count, spend and last order date."""
    t = Tables(spark, location)
    return stats.customer_profiles(t.customers, t.shop_orders)


def customer_search(spark: SparkSession, location: str, text: str = "KA") -> DataFrame:
    """Customers whose name or email contains ``text`` ignoring case."""
    return CU.customer_search(Tables(spark, location).customers, text).select("id", "name", "email")


def customer_filter(spark: SparkSession, location: str, search: str = "ri", city: str = "Tarnwick", tag: str = "vip", channel: str = "email") -> DataFrame:
    """Customers passing every non-empty directory filter."""
    return CU.customer_filter(Tables(spark, location).customers, search, city, tag, channel)


def customer_count(spark: SparkSession, location: str, search: str = "", city: str = "", tag: str = "new", channel: str = "email") -> DataFrame:
    """All customers and those passing the directory filters."""
    return CU.customer_count(Tables(spark, location).customers, search=search, city=city, tag=tag, channel=channel)


def customer_page(spark: SparkSession, location: str, search: str = "an", city: str = "Velmora", tag: str = "", channel: str = "", page: int = 2, limit: int = 20) -> DataFrame:
    """One page of the filtered directory with order figures and the match total."""
    t = Tables(spark, location)
    return CU.customer_page(t.customers, t.shop_orders, page, limit, search=search, city=city, tag=tag, channel=channel)


def customers_by_name(spark: SparkSession, location: str, channel: str = "whatsapp", limit: int = 10) -> DataFrame:
    """The first customers by name among those preferring ``channel``."""
    t = Tables(spark, location)
    return CU.customers_by_name(t.customers, t.shop_orders, limit, channel=channel)


def customer_orders(spark: SparkSession, location: str) -> DataFrame:
    """Every customer's full order history, newest first."""
    t = Tables(spark, location)
    return CU.customer_orders(t.customers, t.orders)


def customer_messages(spark: SparkSession, location: str, n: int = 20) -> DataFrame:
    """Each customer's newest messages with campaign names."""
    t = Tables(spark, location)
    return CU.customer_messages(t.communications, t.campaigns, n)


def customer_360(spark: SparkSession, location: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Profile, complete order history and newest messages of every customer, or of those with the given ids."""
    t = Tables(spark, location)
    orders = tables.orders_scan(having(t.shop_orders, "customer_id", ids))
    messages = having(t.communications, "customer_id", ids)
    return CU.customer_360(having(t.customers, "id", ids), orders, messages, t.campaigns)


def audience_contacts(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """Contacts of the lapsed-customers audience (no completed order in 90 days)."""
    t = Tables(spark, location)
    rules = {"operator": "AND", "conditions": [{"field": "last_order_date", "op": "lt", "value": "90_days_ago"}]}
    members = seg.segment_members(t.customers, t.shop_orders, rules, as_of, with_stats=False)
    return members.select("id", "name", "email", "phone")
