"""Merged profiles and their versions, against the import replayed row by row."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from audiencekit.operators import imports as I
from audiencekit.plans import import_jobs

VALUES = ["name", "phone", "channel_preference", "city", "tags"]


@pytest.fixture(params=["sf0.01", "odd"])
def location(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def accepted_rows(spark, location):
    """Accepted import rows with an email, in the order in which they apply."""
    files = spark.read.parquet(f"{location}/import_files.parquet").select("file_id", "uploaded_at")
    rows = import_jobs.import_validate(spark, location).where("accepted AND email IS NOT NULL").join(files, "file_id").collect()
    return sorted(rows, key=lambda r: (r.uploaded_at, r.file_id, r.row_no))


def test_versions_follow_the_uploads(spark, location):
    versions = defaultdict(list)
    for row in spark.read.parquet(f"{location}/customers.parquet").where("email IS NOT NULL").collect():
        versions[row.email].append([None, None, *[row[c] for c in VALUES]])
    by_file = {(row.email, row.file_id): row for row in accepted_rows(spark, location)}  # the last row of each file
    for row in sorted(by_file.values(), key=lambda r: (r.uploaded_at, r.file_id)):
        state = [row[c] for c in VALUES]
        if not versions[row.email] or versions[row.email][-1][2:] != state:
            versions[row.email].append([row.file_id, row.uploaded_at, *state])
    found = import_jobs.profile_history(spark, location).orderBy("email", "version").collect()
    assert len(found) == sum(map(len, versions.values())) and any(row.version > 1 for row in found)
    for row in found:
        own = versions[row.email]
        assert [row.file_id, row.valid_from, *[row[c] for c in VALUES]] == own[row.version - 1]
        assert row.valid_to == (own[row.version][1] if row.version < len(own) else None)
        before = own[row.version - 2] if row.version > 1 else own[0]
        assert row.changed == sorted(c for c, a, b in zip(VALUES, before[2:], own[row.version - 1][2:]) if a != b)


def test_merged_profiles_keep_all_orders_and_messages(spark, location, tmp_path):
    groups = {row.contact: row for row in import_jobs.duplicate_profiles(spark, location, output=str(tmp_path / "groups")).collect()}
    contact = {row.id: row.contact for row in spark.read.parquet(f"{tmp_path}/groups/profile_groups.parquet").collect()}
    found = {row.contact: row for row in import_jobs.profile_merge(spark, location, output=str(tmp_path / "merged")).collect()}
    assert found.keys() == groups.keys() and found
    before = {row.id: row for row in spark.read.parquet(f"{location}/customers.parquet").collect()}
    after = import_jobs.customer_import(spark, location).collect()
    last = {row.email: i for i, row in enumerate(accepted_rows(spark, location))}
    members = defaultdict(list)
    for row in after:
        if row.id in contact:
            members[contact[row.id]].append(row)
    for key, row in found.items():
        known = [before[i] for i in groups[key].known_ids]
        assert row.kept_id == (min(known, key=lambda r: (r.created_at, r.id)).id if known else None)
        assert row.tags == sorted({tag for member in members[key] for tag in member.tags or []}, key=str.encode)
        if all(member.email is not None for member in members[key]):  # rows without email are new customers each
            order = sorted(members[key], key=lambda r: (last.get(r.email, -1), r.created_at, r.id))
            for name in ["email", *VALUES[:-1]]:
                assert row[name] == next((r[name] for r in reversed(order) if r[name] is not None), None)

    dropped = {row.dropped_id: row.kept_id for row in spark.read.parquet(f"{tmp_path}/merged/merged_ids.parquet").collect()}
    customers = spark.read.parquet(f"{tmp_path}/merged/customers.parquet")
    ids = {row.id for row in customers.select("id").collect()}
    assert customers.count() == len(ids) == len(after) - len(contact) + len(groups)
    assert ids.isdisjoint(dropped) and ids.issuperset(dropped.values()) and len(dropped) == len(contact) - len(groups)
    for table, column in (("shop_orders", "orders"), ("communications", "messages")):
        old = spark.read.parquet(f"{location}/{table}.parquet").select("id", "customer_id")
        new = spark.read.parquet(f"{tmp_path}/merged/{table}.parquet").select("id", "customer_id")
        owner = lambda row: (row.id, dropped.get(row.customer_id, row.customer_id))
        assert sorted(map(owner, old.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)
        counts = defaultdict(set)
        for row in old.collect():
            counts[contact.get(row.customer_id)].add(row.id)
        assert all(row[column] == len(counts[key]) for key, row in found.items())


def test_a_value_is_kept_until_another_is_written(spark):
    # Made-up profiles of one person: c was written last, but names no city and no phone.
    rows = [("a", "1", "Rome", ["x", "b"], 3), ("b", "2", None, None, 5), ("c", None, None, ["B", "x"], 9)]
    people = spark.createDataFrame(rows, "id string, phone string, city string, tags array<string>, day int").select(
        "*", F.lit("k").alias("contact"), (F.col("id") == "c").alias("known"), F.lit("Al").alias("name"), F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("channel_preference"), F.timestamp_seconds("day").alias("created_at"),
    ).withColumn("written", I.written(F.lit(False), "created_at", "id", F.lit(0)))
    (row,) = import_jobs.D.merged_profiles(people).collect()
    assert (row.kept_id, row.phone, row.city, row.tags, row.email) == ("c", "2", "Rome", ["B", "b", "x"], None)
