"""Scalar column functions: dates, rates, templates, tags and ids.

All are built from Spark's own expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank of each delivery status: a message may only move to a higher rank, and failed and
# clicked are final.
STATUS_RANK = {"queued": 0, "sent": 1, "delivered": 2, "failed": 2, "opened": 3, "clicked": 4}
FINAL_STATUSES = ("failed", "clicked")
# Statuses counted as reached delivery, and as opened, in funnels.
DELIVERED_OR_LATER = ("delivered", "opened", "clicked")
OPENED_OR_LATER = ("opened", "clicked")
# Statuses after which a message no longer waits for a receipt.
SETTLED_STATUSES = ("delivered", "failed", "opened", "clicked")


def as_of_literal(as_of: str | dt.datetime) -> Column:
    """A timestamp literal for the job's reference instant (ISO text or an aware datetime)."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        as_of = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(as_of).cast("timestamp")


def days_before(as_of: str | dt.datetime, days: int) -> Column:
    """``as_of`` minus ``days`` whole days of 24 hours, keeping the time of day."""
    return as_of_literal(as_of) - F.make_dt_interval(F.lit(int(days)))


RELATIVE_DATE = re.compile(r"^([+-]?[0-9]+)_days_ago$")


def relative_date(value, as_of: str | dt.datetime) -> Column:
    """A rule date as a timestamp: ``N_days_ago`` is ``as_of`` minus N days of 24 hours
    (time of day kept); other text is ISO, a missing zone meaning UTC whatever the session
    zone; unreadable text gives NULL. ``x_days_ago`` without an integer is a ValueError."""
    if isinstance(value, str):
        match = RELATIVE_DATE.match(value)
        if match:
            return days_before(as_of, int(match.group(1)))
        if value.endswith("_days_ago"):
            raise ValueError(f"not a relative date: {value!r}")
        try:
            parsed = dt.datetime.fromisoformat(value.strip())
        except ValueError:
            parsed = None
        if parsed is not None:
            if parsed.tzinfo is None:
                parsed = parsed.replace(tzinfo=dt.timezone.utc)
            return as_of_literal(parsed)
    return F.lit(None if value is None else str(value)).try_cast("timestamp")


def within_last_days(ts: Column | str, as_of: str | dt.datetime, days: int = 7) -> Column:
    """True when ``ts`` is strictly after ``as_of`` minus ``days`` days (no upper bound)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts > days_before(as_of, days)


def status_rank(status: Column | str) -> Column:
    """Rank of a delivery status; NULL for any other text (case and spaces count)."""
    status = F.col(status) if isinstance(status, str) else status
    expr = None
    for name, rank in STATUS_RANK.items():
        expr = (F.when(status == name, F.lit(rank)) if expr is None else expr.when(status == name, F.lit(rank)))
    return expr


def is_pending(status: Column | str) -> Column:
    """Whether a message still waits for a receipt: any status but delivered, failed, opened and clicked.

    NULL for a NULL status, which therefore doesn't count as pending.
    """
    status = F.col(status) if isinstance(status, str) else status
    return ~status.isin(*SETTLED_STATUSES)


def percent(num: Column | str, den: Column | str, decimals: int = 1) -> Column:
    """``num/den`` as a percentage rounded half up in doubles; 0 when ``den`` is 0.

    The order of operations is fixed (divide, times 100, scale, add 0.5, floor), so 23/80
    gives 28.7 exactly as the dashboard shows it.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    scale = 10 ** decimals
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    if decimals == 0:
        value = F.floor(ratio * 100 + 0.5).cast("double")
    else:
        value = F.floor(ratio * 100 * scale + 0.5) / scale
    return F.when(den > 0, value).otherwise(F.lit(0.0))


def percent_label(num: Column | str, den: Column | str) -> Column:
    """Whole-percent label such as ``67%``; ``0%`` when the denominator is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    whole = F.floor(F.try_divide(num.cast("double"), den.cast("double")) * 100 + 0.5).cast("bigint")
    return F.concat(F.when(den > 0, whole).otherwise(F.lit(0)).cast("string"), F.lit("%"))


def personalise(template: Column | str, name: Column | str, email: Column | str, phone: Column | str) -> Column:
    """Fill the three customer tokens of a message template, literally and in order.

    ``{{customer.name}}`` becomes the name (``there`` when NULL or empty), then
    ``{{customer.email}}`` and ``{{customer.phone}}`` become the value ('' when NULL).
    Other tokens, spaced variants included, stay as written.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (template, name, email, phone)]
    template, name, email, phone = cols
    text = F.replace(template, F.lit("{{customer.name}}"), F.coalesce(F.nullif(name, F.lit("")), F.lit("there")))
    text = F.replace(text, F.lit("{{customer.email}}"), F.coalesce(email, F.lit("")))
    return F.replace(text, F.lit("{{customer.phone}}"), F.coalesce(phone, F.lit("")))


def message_preview(text: Column | str, length: int = 200) -> Column:
    """The first ``length`` characters (code points, so an emoji counts once)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.substring(text, 1, length)


def trim_whitespace(text: Column) -> Column:
    """Strip spaces, tabs and line breaks at both ends (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def split_tags(text: Column | str) -> Column:
    """Split a comma list into trimmed tags, keeping empty and repeated pieces; '' gives []."""
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.transform(F.split(text, ",", -1), lambda p: trim_whitespace(p))
    return F.when(text.isNull(), F.lit(None)).when(text == "", F.array().cast("array<string>")).otherwise(pieces)


def row_id(*keys: Column | str) -> Column:
    """A UUID-shaped id that is a function of the key values alone.

    Each key is length-prefixed before hashing, so different key tuples give different
    input text; retries and reruns produce the same id for the same keys.
    """
    parts = []
    for key in keys:
        key = F.col(key) if isinstance(key, str) else key
        key = key.cast("string")
        parts.append(F.coalesce(F.concat(F.length(key).cast("string"), F.lit(":"), key), F.lit("-")))
    digest = F.md5(F.concat_ws("|", *parts))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def contains_pattern(text: str) -> str:
    """A LIKE pattern for values that contain ``text``, in which '%' and '_' stay wildcards.

    A backslash escapes a wildcard or another backslash; before any other character, or at the
    end of the text, it is dropped.
    """
    return "%" + re.sub(r"\\(.?)", lambda m: m[0] if m[1] in ("%", "_", "\\") else m[1], text, flags=re.DOTALL) + "%"
