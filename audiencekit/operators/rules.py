"""Declarative segment rules: validation and compilation to a Spark ``Column``.

A rule set is JSON of the form ``{"operator": "AND"|"OR", "conditions": [{"field", "op",
"value"}, ...]}``. Rules do not nest. The operator exactly ``OR`` joins the conditions by OR;
any other text joins them by AND; an empty condition list matches every customer.

Two implementations of the validity check exist on purpose:

* :func:`parse_rules` checks one rule set given as a parameter, before any job runs, and
  raises :class:`RuleError`;
* :func:`rule_check` checks every row of a segments table as a Spark job, so the check
  scales with the table and never collects it.

Both return the reason of the first failing condition in list order.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.scalars import RELATIVE_DATE, relative_date

COMPARISONS = ("lt", "gt", "gte", "lte", "eq")
# Allowed operators of each rule field.
FIELD_OPS: dict[str, tuple[str, ...]] = {
    "city": ("eq", "in"),
    "channel_preference": ("eq",),
    "tags": ("contains", "not_contains"),
    "last_order_date": COMPARISONS,
    "first_order_date": COMPARISONS,
    "total_orders": COMPARISONS,
    "total_spend": COMPARISONS,
    "avg_order_value": COMPARISONS,
}
DATE_FIELDS = ("last_order_date", "first_order_date")
NUMBER_FIELDS = ("total_orders", "total_spend", "avg_order_value")
METRIC_FIELDS = DATE_FIELDS + NUMBER_FIELDS
RELATIVE_SUFFIX = "_days_ago"

_COMPARE = {
    "lt": lambda a, b: a < b,
    "gt": lambda a, b: a > b,
    "gte": lambda a, b: a >= b,
    "lte": lambda a, b: a <= b,
    "eq": lambda a, b: a == b,
}


class RuleError(ValueError):
    """A rule set that cannot be evaluated; ``reason`` is its short code."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


@dataclass(frozen=True)
class Condition:
    field: str
    op: str
    value: Any


@dataclass(frozen=True)
class RuleSet:
    operator: str
    conditions: tuple[Condition, ...]

    @property
    def is_or(self) -> bool:
        return self.operator == "OR"

    @property
    def needs_metrics(self) -> bool:
        return any(c.field in METRIC_FIELDS for c in self.conditions)


def _condition_reason(raw: Any) -> str | None:
    if not isinstance(raw, dict):
        return "unknown_field"
    field, op, value = raw.get("field"), raw.get("op"), raw.get("value")
    if not isinstance(field, str) or field not in FIELD_OPS:
        return "unknown_field"
    if op not in FIELD_OPS[field]:
        return "unsupported_op"
    if field == "city" and op == "in" and not (isinstance(value, list) and len(value) > 0):
        return "bad_in_list"
    if field in DATE_FIELDS and isinstance(value, str) and value.endswith(RELATIVE_SUFFIX):
        if not RELATIVE_DATE.match(value):
            return "bad_relative_date"
    return None


def parse_rules(rules: str | dict) -> RuleSet:
    """Parse and validate a rule set; raise :class:`RuleError` with the first failure."""
    if isinstance(rules, str):
        try:
            rules = json.loads(rules)
        except (TypeError, ValueError) as exc:
            raise RuleError("bad_json", str(exc)) from None
    if not isinstance(rules, dict) or not isinstance(rules.get("conditions"), list):
        raise RuleError("bad_json", "expected an object with a conditions list")
    conditions = []
    for raw in rules["conditions"]:
        reason = _condition_reason(raw)
        if reason:
            raise RuleError(reason, json.dumps(raw, ensure_ascii=False))
        conditions.append(Condition(raw["field"], raw["op"], raw.get("value")))
    operator = rules.get("operator")
    return RuleSet(operator if isinstance(operator, str) else "", tuple(conditions))


def rule_reason(rules: str | dict) -> str | None:
    """The reason a rule set is invalid, or None when it is valid."""
    try:
        parse_rules(rules)
    except RuleError as exc:
        return exc.reason
    return None


# ---------------------------------------------------------------------------------------
# Compilation to Column expressions over customers joined with their order metrics.


def _number(value: Any) -> Decimal | None:
    """A rule value read as a number; numeric text counts. None when it is not a number."""
    if isinstance(value, bool):
        return Decimal(int(value))
    if value is None:
        return Decimal(0)
    text = str(value).strip()
    if text == "":
        return Decimal(0)
    try:
        number = Decimal(text)
    except InvalidOperation:
        return None
    return number if number.is_finite() else None


def condition_column(cond: Condition, as_of) -> Column:
    """One condition as a predicate Column.

    A comparison meeting NULL yields NULL, which every use (``where``, ``when``,
    ``count_if``) treats as false, and conditions are never negated, so no NULL guard is
    needed; leaving plain comparisons lets Spark push them into the Parquet scan.
    """
    f, op, v = cond.field, cond.op, cond.value
    if v is None and f in ("city", "channel_preference"):
        return F.lit(False)
    if f == "city":
        expr = F.col("city") == F.lit(str(v)) if op == "eq" else F.col("city").isin([str(x) for x in v])
    elif f == "channel_preference":
        expr = F.col("channel_preference") == F.lit(str(v))
    elif f == "tags":
        position = F.array_position(F.col("tags"), F.lit(str(v)))
        expr = F.col("tags").isNotNull() & ((position > 0) if op == "contains" else (position == 0))
    elif f in DATE_FIELDS:
        expr = _COMPARE[op](F.col(f), relative_date(v, as_of))
    else:
        number = _number(v)
        if number is None:
            return F.lit(False)
        value = F.lit(number)
        if f == "avg_order_value":
            # Exact mean comparison: spend against value x orders; no orders means a mean of 0.
            expr = F.when(
                F.col("total_orders") > 0,
                _COMPARE[op](F.col("total_spend"), value * F.col("total_orders")),
            ).otherwise(_COMPARE[op](F.lit(Decimal(0)), value))
        else:
            expr = _COMPARE[op](F.col(f), value)
    return expr


def rules_column(rules: RuleSet | str | dict, as_of) -> Column:
    """The whole rule set as one boolean Column (to use in ``where``)."""
    ruleset = rules if isinstance(rules, RuleSet) else parse_rules(rules)
    if not ruleset.conditions:
        return F.lit(True)
    parts = [condition_column(c, as_of) for c in ruleset.conditions]
    return reduce((lambda a, b: a | b) if ruleset.is_or else (lambda a, b: a & b), parts)


# ---------------------------------------------------------------------------------------
# Validity of a whole segments table, as a Spark job.

_ALLOWED_SQL = " OR ".join(
    f"(p.f = '{field}' AND p.o IN ({', '.join(repr(op) for op in ops)}))" for field, ops in FIELD_OPS.items()
)
_DATE_SQL = ", ".join(repr(f) for f in DATE_FIELDS)
_FIELDS_SQL = ", ".join(repr(f) for f in FIELD_OPS)

_CONDS_SQL = "try_variant_get(try_parse_json(rules), '$.conditions', 'array<variant>')"

# Each condition's parts: field, op, the value's type name, as text and as a list.
_CONDITION_PARTS_SQL = """
transform(conds, c -> named_struct(
    'f', try_variant_get(c, '$.field', 'string'),
    'o', try_variant_get(c, '$.op', 'string'),
    'vt', schema_of_variant(try_variant_get(c, '$.value', 'variant')),
    'vs', try_variant_get(c, '$.value', 'string'),
    'va', try_variant_get(c, '$.value', 'array<variant>')))
"""

# The reason one condition ``p`` fails, or NULL when it is valid.
_CONDITION_REASON_SQL = f"""
CASE
  WHEN p.f IS NULL OR p.f NOT IN ({_FIELDS_SQL}) THEN 'unknown_field'
  WHEN NOT coalesce({_ALLOWED_SQL}, false) THEN 'unsupported_op'
  WHEN p.f = 'city' AND p.o = 'in' AND coalesce(size(p.va), 0) <= 0 THEN 'bad_in_list'
  WHEN p.f IN ({_DATE_SQL}) AND p.vt = 'STRING' AND endswith(p.vs, '{RELATIVE_SUFFIX}')
       AND NOT p.vs RLIKE '{RELATIVE_DATE.pattern}' THEN 'bad_relative_date'
END
"""


def check_columns() -> tuple[Column, Column]:
    """(valid, reason) Columns over a frame with a ``rules`` text column.

    Rules text that is not a JSON object with a conditions list gives ``bad_json``;
    otherwise the first failing condition gives the reason.
    """
    conds = F.expr("try_variant_get(try_parse_json(rules), '$.conditions', 'array<variant>')")
    reasons = F.expr(
        f"transform({_CONDITION_PARTS_SQL.replace('conds', _CONDS_SQL)}, p -> {_CONDITION_REASON_SQL})"
    )
    first = F.try_element_at(F.filter(reasons, lambda r: r.isNotNull()), F.lit(1))
    reason = F.when(conds.isNull(), F.lit("bad_json")).otherwise(first)
    return reason.isNull(), reason


def rule_check(segments: DataFrame) -> DataFrame:
    """(segment_id, valid, reason) for every segment row, computed as a projection."""
    valid, reason = check_columns()
    return segments.select(F.col("id").alias("segment_id"), valid.alias("valid"), reason.alias("reason"))
