"""Customer import: validation, merge on email and per-file reports.

Import rows apply in file ``uploaded_at`` order (ties by ``file_id``), then ``row_no``. A
row whose email exactly equals an existing customer's updates that customer; otherwise the
first row with an email inserts a customer that later rows update; rows without email
always insert. An update overwrites name, phone, channel_preference, city and tags, NULLs
included, and keeps id and created_at: the last row wins.

The merge is one aggregate per email (``max_by`` over the apply order, combined map-side
so an email repeated across many files is not a hot spot) and one join with customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.scalars import as_of_literal, row_id, split_tags
from audiencekit.sources.schemas import CUSTOMER_LIMITS

VALUE_COLUMNS = ["name", "email", "phone", "channel_preference", "city", "tags"]
OVERWRITTEN = ["name", "phone", "channel_preference", "city", "tags"]


def import_validate(records: DataFrame) -> DataFrame:
    """Split parsed records into accepted rows with normalised values and rejects with a
    reason (malformed, missing_name, too_long:<column>)."""
    reason: Column = F.when(F.col("malformed"), F.lit("malformed")).when(F.col("name") == "", F.lit("missing_name"))
    for column, limit in CUSTOMER_LIMITS:
        reason = reason.when(F.length(column) > limit, F.lit(f"too_long:{column}"))
    ok = reason.isNull()

    def keep(value: Column, name: str) -> Column:
        return F.when(ok, value).alias(name)

    return records.select(
        "file_id",
        "row_no",
        ok.alias("accepted"),
        reason.alias("reason"),
        keep(F.col("name"), "name"),
        keep(F.nullif("email", F.lit("")), "email"),
        keep(F.nullif("phone", F.lit("")), "phone"),
        keep(F.coalesce(F.nullif("channel_preference", F.lit("")), F.lit("email")), "channel_preference"),
        keep(F.nullif("city", F.lit("")), "city"),
        keep(split_tags("tags"), "tags"),
    )


def _apply_order(validated: DataFrame, files: DataFrame) -> DataFrame:
    meta = files.select("file_id", "uploaded_at")
    return validated.where("accepted").join(meta, "file_id").withColumn(
        "_order", F.struct("uploaded_at", "file_id", "row_no")
    )


def written(imported: Column, at: str, key: str, row: Column | str) -> Column:
    """``written``, which sorts profiles by when they were last written: untouched ones first, then by import row."""
    fields = {"imported": imported, "at": F.col(at), "key": F.col(key), "row": F.col(row) if isinstance(row, str) else row}
    fields["row"] = fields["row"].cast("long")
    return F.struct(*[value.alias(name) for name, value in fields.items()]).alias("written")


def merge_rows(customers: DataFrame, validated: DataFrame, files: DataFrame, as_of) -> DataFrame:
    """Each touched customer with action 'update' or 'insert' and its final values, plus
    created_at (kept for updates, ``as_of`` for inserts) and ``written``, its last row's place.

    A row without email is a new customer, unless an earlier run has imported that row."""
    rows = _apply_order(validated, files)
    values = F.struct(*[F.col(c) for c in OVERWRITTEN])
    by_email = rows.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.max_by(values, "_order").alias("v"), F.max("_order").alias("_order")
    )
    existing = customers.where(F.col("email").isNotNull()).select("email", "id", "created_at")
    emailed = by_email.join(existing, "email", "left").select(
        F.coalesce("id", row_id(F.lit("email"), "email")).alias("id"),
        F.when(F.col("id").isNotNull(), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.col("v.name").alias("name"),
        "email",
        *[F.col(f"v.{c}").alias(c) for c in OVERWRITTEN[1:]],
        F.coalesce("created_at", as_of_literal(as_of)).alias("created_at"),
        written(F.lit(True), "_order.uploaded_at", "_order.file_id", "_order.row_no"),
    )
    anonymous = rows.where(F.col("email").isNull()).select(
        row_id(F.lit("row"), "file_id", "row_no").alias("id"),
        F.lit("insert").alias("action"),
        "name",
        "email",
        *OVERWRITTEN[1:],
        as_of_literal(as_of).alias("created_at"),
        written(F.lit(True), "_order.uploaded_at", "_order.file_id", "_order.row_no"),
    )
    return emailed.unionByName(anonymous.join(customers.select("id"), "id", "left_anti"))


def customer_upsert(customers: DataFrame, validated: DataFrame, files: DataFrame, as_of) -> DataFrame:
    return merge_rows(customers, validated, files, as_of).select("id", "action", *VALUE_COLUMNS)


def written_customers(customers: DataFrame, validated: DataFrame, files: DataFrame, as_of) -> DataFrame:
    """The customers table after the import, with ``written``: untouched rows as they were, updated rows
    with their new values, and inserted rows."""
    touched = merge_rows(customers, validated, files, as_of)
    columns = ["id", *VALUE_COLUMNS, "created_at"]
    untouched = customers.join(touched.where(F.col("action") == "update").select("id"), "id", "left_anti")
    untouched = untouched.select(*columns, written(F.lit(False), "created_at", "id", F.lit(0)))
    return untouched.unionByName(touched.select(*columns, "written"))


def merged_customers(customers: DataFrame, validated: DataFrame, files: DataFrame, as_of) -> DataFrame:
    """The customers table after the import."""
    return written_customers(customers, validated, files, as_of).drop("written")


def profile_history(customers: DataFrame, validated: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each profile with an email: the stored one, and one for each file that changed it.

    A file counts as its last row for an email leaves the profile, so an email has at most one state for each
    file. ``changed`` names the columns that differ from the version before, NULL and an empty list being
    different. The stored version has no ``file_id`` and no ``valid_from``; the newest has no ``valid_to``.
    """
    rows = _apply_order(validated, files).where(F.col("email").isNotNull())
    values = F.struct(*[F.col(c) for c in OVERWRITTEN]).alias("v")
    by_file = rows.groupBy("email", "file_id", "uploaded_at").agg(F.max_by(values, "row_no").alias("v"))
    states = customers.where(F.col("email").isNotNull()).select("email", values).unionByName(by_file, allowMissingColumns=True)
    in_order = Window.partitionBy("email").orderBy(F.col("file_id").isNotNull(), "uploaded_at", "file_id")
    before = F.lag("v").over(in_order)
    differs = [F.when(~F.col(f"v.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(OVERWRITTEN)]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    versions = states.withColumn("before", before).withColumn("changed", changed).where("before IS NULL OR size(changed) > 0")
    return versions.select(
        "email",
        F.row_number().over(in_order).alias("version"),
        *[F.col(f"v.{c}").alias(c) for c in OVERWRITTEN],
        "file_id",
        F.col("uploaded_at").alias("valid_from"),
        F.lead("uploaded_at").over(in_order).alias("valid_to"),
        "changed",
    )


def import_report(validated: DataFrame, files: DataFrame, first: int = 10) -> DataFrame:
    """Per uploaded file: imported (accepted) rows, rejected rows and the row numbers of the
    first ``first`` rejects. The reject list is a per-file top-k."""
    counts = validated.groupBy("file_id").agg(
        F.count_if("accepted").alias("imported"), F.count_if(~F.col("accepted")).alias("errors")
    )
    w = Window.partitionBy("file_id").orderBy("row_no")
    rejects = validated.where(~F.col("accepted")).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= first)
    lists = rejects.groupBy("file_id").agg(F.sort_array(F.collect_list("row_no")).alias("first_errors"))
    empty = F.array().cast("array<bigint>")
    return (
        files.select("file_id")
        .join(counts, "file_id", "left")
        .join(lists, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("imported", F.lit(0).cast("bigint")).alias("imported"),
            F.coalesce("errors", F.lit(0).cast("bigint")).alias("errors"),
            F.coalesce("first_errors", empty).alias("first_errors"),
        )
    )


def quarantine(validated: DataFrame, records: DataFrame) -> DataFrame:
    """Rejected rows with file, row, reason, the first line and raw text of the record, and its cells.

    ``records`` are those of :func:`audiencekit.sources.csv_files.csv_records`."""
    rejected = validated.where(~F.col("accepted")).select("file_id", "row_no", "reason")
    return rejected.join(records.drop("malformed"), ["file_id", "row_no"], "left")
