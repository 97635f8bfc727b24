"""The three JSON columns of the CRM tables: segment rules, order items and event metadata.

``rules`` and ``metadata`` are stored as JSON text; ``items`` is a typed array. These
functions convert between the text and typed forms with Spark's JSON expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULES_TYPE = "struct<operator:string,conditions:array<struct<field:string,op:string,value:string>>>"
ITEMS_TYPE = "array<struct<name:string,category:string,price:decimal(10,2)>>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_rules(text: Column | str) -> Column:
    """Rules text as a struct; list and number values stay as their JSON text in ``value``."""
    return F.from_json(_c(text), RULES_TYPE)


def encode_rules(rules: Column | str) -> Column:
    return F.to_json(_c(rules))


def decode_items(text: Column | str) -> Column:
    """Order items from JSON text to the typed array."""
    return F.from_json(_c(text), ITEMS_TYPE)


def encode_items(items: Column | str) -> Column:
    return F.to_json(_c(items))


def metadata_field(metadata: Column | str, field: str) -> Column:
    """One top-level field of event metadata as text; NULL when absent or malformed."""
    return F.get_json_object(_c(metadata), f"$.{field}")


def decode_metadata(metadata: Column | str) -> Column:
    """Event metadata as a string map (nested values as JSON text); NULL when malformed."""
    return F.from_json(_c(metadata), "map<string,string>")


def encode_metadata(metadata: Column | str) -> Column:
    """A metadata map as JSON text, ``{}`` when NULL."""
    return F.coalesce(F.to_json(_c(metadata)), F.lit("{}"))
