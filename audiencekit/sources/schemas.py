"""Declared schemas of the CRM tables.

Every job reads through these, so a column always carries its declared type whatever the
files hold. Timestamps are instants (``timestamp``); run sessions in UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("channel_preference", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("status", T.StringType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SEGMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("rules", T.StringType()),
        T.StructField("customer_count", T.IntegerType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CAMPAIGNS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("segment_id", T.StringType()),
        T.StructField("message_template", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

COMMUNICATIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("clicked_at", T.TimestampType()),
        T.StructField("failed_at", T.TimestampType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

COMMUNICATION_EVENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("communication_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
    ]
)

RECEIPTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("communication_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

IMPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

# Logical table name -> schema. ``orders`` is stored as ``shop_orders``.
TABLES = {
    "customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "segments": SEGMENTS,
    "campaigns": CAMPAIGNS,
    "communications": COMMUNICATIONS,
    "communication_events": COMMUNICATION_EVENTS,
    "receipts": RECEIPTS,
    "import_files": IMPORT_FILES,
}

STEP_COLUMNS = ["sent_at", "delivered_at", "opened_at", "clicked_at", "failed_at"]

# Column length limits of the CRM schema, in characters.
CUSTOMER_LIMITS = [("name", 255), ("email", 255), ("phone", 20), ("channel_preference", 20), ("city", 100)]
