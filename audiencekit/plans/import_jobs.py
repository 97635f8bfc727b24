"""Customer CSV import jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.operators import duplicates as D
from audiencekit.operators import imports as I
from audiencekit.sources import csv_files
from audiencekit.session import cut_lineage, stored
from audiencekit.sources.tables import Tables

AS_OF = "2027-01-01T00:00:00Z"


def csv_customer_scan(spark: SparkSession, location: str) -> DataFrame:
    """One row per data record of every uploaded customer CSV file."""
    return csv_files.csv_customer_scan(Tables(spark, location).import_files)


def parsed_records(spark: SparkSession, location: str) -> DataFrame:
    """The parsed records, materialised once in the shared checkpoint folder so the Python
    parser runs a single time however often later steps read them."""
    return cut_lineage(csv_files.csv_records(Tables(spark, location).import_files))


def import_validate(spark: SparkSession, location: str) -> DataFrame:
    """Parsed records split into accepted (normalised) and rejected (with reason) rows."""
    return I.import_validate(csv_customer_scan(spark, location))


def customer_upsert(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """Every customer the import inserts or updates, with its final values."""
    t = Tables(spark, location)
    return I.customer_upsert(t.customers, I.import_validate(parsed_records(spark, location)), t.import_files, as_of)


def import_report(spark: SparkSession, location: str) -> DataFrame:
    """Per uploaded file: imported rows, rejected rows and the first ten rejects."""
    t = Tables(spark, location)
    return I.import_report(I.import_validate(parsed_records(spark, location)), t.import_files)


def import_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Rejected import rows with file, line, reason, raw text and cells, for review."""
    records = parsed_records(spark, location)
    return I.quarantine(I.import_validate(records), records)


def customer_import(spark: SparkSession, location: str, as_of: str = AS_OF, output: str | None = None) -> DataFrame:
    """Import every uploaded file into customers and return the merged customers table.

    With ``output`` it writes ``import_records`` (parsed rows, so later steps never parse
    again), ``import_rejects`` (quarantined rows with file, line and reason),
    ``customers`` (the merged snapshot) and ``import_report``.
    """
    t = Tables(spark, location)
    if output:
        csv_files.csv_records(t.import_files).write.mode("errorifexists").parquet(f"{output}/import_records.parquet")
        records = spark.read.parquet(f"{output}/import_records.parquet")
    else:
        records = parsed_records(spark, location)
    validated = I.import_validate(records)
    merged = I.merged_customers(t.customers, validated, t.import_files, as_of)
    if not output:
        return merged
    I.quarantine(validated, records).write.mode("errorifexists").parquet(f"{output}/import_rejects.parquet")
    merged.write.mode("errorifexists").parquet(f"{output}/customers.parquet")
    I.import_report(validated, t.import_files).write.mode("errorifexists").parquet(f"{output}/import_report.parquet")
    return spark.read.parquet(f"{output}/customers.parquet")


def duplicate_profiles(spark: SparkSession, location: str, as_of: str = AS_OF, output: str | None = None) -> DataFrame:
    """Groups of profiles that belong to one person, after the import of every uploaded file.

    Profiles are linked by equal emails in any case or by phones with equal digits, and links chain. Returns
    a row for each group of two or more: its contacts, size, and the ids known before the import. With
    ``output`` it also writes ``profile_groups``, the ``contact`` of its group for each grouped profile.
    """
    known = Tables(spark, location).customers.select("id", F.lit(True).alias("known"))
    profiles = customer_import(spark, location, as_of).select("id", "email", "phone")
    grouped = stored(D.grouped_profiles(profiles.join(known, "id", "left").fillna(False, "known")), "grouped-profiles")
    groups = stored(D.duplicate_groups(grouped), "duplicate-groups")
    if output:
        members = grouped.join(groups.select("group", "contact"), "group").select("id", "contact")
        members.write.mode("errorifexists").parquet(f"{output}/profile_groups.parquet")
    return groups.drop("group")


def profile_merge(spark: SparkSession, location: str, as_of: str = AS_OF, output: str | None = None) -> DataFrame:
    """Each group of duplicate profiles as one customer, with how many orders and messages it brings along.

    Runs after the import of every uploaded file. ``kept_id`` is NULL where no member was known before. With
    ``output`` it writes ``customers`` with one row for each group, ``shop_orders`` and ``communications`` with
    those of dropped profiles moved to the kept one, and ``merged_ids``, the kept id for each dropped one.
    """
    t = Tables(spark, location)
    validated = I.import_validate(parsed_records(spark, location))
    known = t.customers.select("id", F.lit(True).alias("known"))
    profiles = I.written_customers(t.customers, validated, t.import_files, as_of).join(known, "id", "left").fillna(False, "known")
    profiles = stored(profiles, "written-profiles")
    grouped = stored(D.grouped_profiles(profiles.select("id", "email", "phone", "known")), "grouped-profiles")
    contacts = grouped.join(D.duplicate_groups(grouped).select("group", "contact"), "group").select("id", "contact")
    members = stored(profiles.join(contacts, "id"), "grouped-members")
    merged = stored(D.merged_profiles(members), "merged-profiles")
    owned = t.orders.groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("orders"), F.lit(0).cast("long").alias("messages"))
    sent = t.communications.groupBy(F.col("customer_id").alias("id")).agg(F.lit(0).cast("long").alias("orders"), F.count("*").alias("messages"))
    totals = owned.unionByName(sent).join(members.select("id", "contact"), "id")
    totals = totals.groupBy("contact").agg(F.sum("orders").alias("orders"), F.sum("messages").alias("messages"))
    if output:
        kept = members.select("id", "contact").join(merged.select("contact", "kept_id"), "contact").where("id <> kept_id")
        kept = stored(kept.select(F.col("id").alias("dropped_id"), "kept_id"), "merged-ids")
        customers = profiles.join(members.select("id"), "id", "left_anti").select(*t.customers.columns)
        customers = customers.unionByName(merged.withColumnRenamed("kept_id", "id").select(*t.customers.columns))
        customers.write.mode("errorifexists").parquet(f"{output}/customers.parquet")
        for name in ("shop_orders", "communications"):
            D.moved_to_kept(getattr(t, name), kept).write.mode("errorifexists").parquet(f"{output}/{name}.parquet")
        kept.write.mode("errorifexists").parquet(f"{output}/merged_ids.parquet")
    return merged.join(totals, "contact", "left").fillna(0, ["orders", "messages"]).select(
        "contact", F.when(F.col("known"), F.col("kept_id")).alias("kept_id"), *I.VALUE_COLUMNS, "orders", "messages"
    )


def profile_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each customer profile, and which uploaded file changed what."""
    t = Tables(spark, location)
    return I.profile_history(t.customers, I.import_validate(parsed_records(spark, location)), t.import_files)
