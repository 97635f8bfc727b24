"""The segment rule conditions as Column predicates, one function per rule field.

Each returns the same predicate a rule set compiles to (see
:func:`audiencekit.operators.rules.condition_column`), for use in ordinary ``where``
clauses over customers, or over customers with their order metrics for the metric fields.
Invalid operators or values raise :class:`audiencekit.operators.rules.RuleError`.
"""

from __future__ import annotations

from pyspark.sql import Column

from audiencekit.operators import rules as R


def _condition(field: str, op: str, value, as_of=None) -> Column:
    ruleset = R.parse_rules({"operator": "AND", "conditions": [{"field": field, "op": op, "value": value}]})
    return R.condition_column(ruleset.conditions[0], as_of)


def city_eq(value: str) -> Column:
    """City equals ``value`` exactly (case and spaces count)."""
    return _condition("city", "eq", value)


def city_in(values: list[str]) -> Column:
    """City is one of ``values``; an empty list is an error."""
    return _condition("city", "in", list(values))


def channel_eq(value: str) -> Column:
    """Preferred channel equals ``value`` exactly."""
    return _condition("channel_preference", "eq", value)


def tag_contains(tag: str) -> Column:
    """Tags are not NULL and hold ``tag`` exactly."""
    return _condition("tags", "contains", tag)


def tag_not_contains(tag: str) -> Column:
    """Tags are not NULL and lack ``tag``; NULL tags match neither this nor tag_contains."""
    return _condition("tags", "not_contains", tag)


def last_order_date_cmp(op: str, value: str, as_of) -> Column:
    """Latest completed order compared with ``N_days_ago`` or an ISO date."""
    return _condition("last_order_date", op, value, as_of)


def first_order_date_cmp(op: str, value: str, as_of) -> Column:
    """First completed order compared with ``N_days_ago`` or an ISO date."""
    return _condition("first_order_date", op, value, as_of)


def total_orders_cmp(op: str, value) -> Column:
    """Number of completed orders compared with a number (numeric text counts)."""
    return _condition("total_orders", op, value)


def total_spend_cmp(op: str, value) -> Column:
    """Lifetime completed spend compared with a number."""
    return _condition("total_spend", op, value)


def avg_order_value_cmp(op: str, value) -> Column:
    """Exact mean completed-order value compared with a number (cross-multiplied)."""
    return _condition("avg_order_value", op, value)
