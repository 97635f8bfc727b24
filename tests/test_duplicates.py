"""Groups of profiles that share emails or phones."""

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from audiencekit.operators.duplicates import duplicate_groups, grouped_profiles
from audiencekit.plans import import_jobs

SCHEMA = "id string, email string, phone string, known boolean"


def groups(spark, rows):
    found = duplicate_groups(grouped_profiles(spark.createDataFrame(rows, SCHEMA))).drop("group")
    return sorted(tuple(row) for row in found.collect())


def expected(rows):
    """The same groups by union-find over the contacts."""
    parent = {}

    def root(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            node = parent[node]
        return node

    keyed = []
    for id_, email, phone, known in rows:
        contacts = [("e", (email or "").lower()), ("p", re.sub("[^0-9]", "", phone or ""))]
        contacts = [contact for contact in contacts if contact[1]]
        if contacts:
            keyed.append((id_, contacts, known))
            parent[root(contacts[0])] = root(contacts[-1])
    members = defaultdict(list)
    for row in keyed:
        members[root(row[1][0])].append(row)
    out = []
    for rows in members.values():
        if len(rows) > 1:
            phones, emails = (sorted({v for _, cs, _ in rows for k, v in cs if k == kind}) for kind in "pe")
            out.append(((phones or emails)[0], phones, emails, len(rows), sorted(i for i, _, known in rows if known)))
    return sorted(out)


def test_a_chain_of_profiles_is_one_group(spark):
    # Profile i shares its phone with the one before and its email with the one after.
    rows = [(f"c{i:02}", f"M{(i + 1) // 2}@x.org", f"+{i // 2:03} 7", i != 5) for i in range(40)]
    found = groups(spark, rows)
    assert [row[3] for row in found] == [40]
    assert found == expected(rows)


def test_missing_and_blank_contacts_link_nothing(spark):
    rows = [
        ("a", None, "n/a", True), ("b", None, "n/a", True), ("c", "", None, True), ("d", "", "", True),
        ("e", "X@x.org", "(1) 2-3", True), ("f", None, "12 3", False), ("g", "x@X.org", None, True), ("h", "123", None, True),
    ]
    assert groups(spark, rows) == [("123", ["123"], ["x@x.org"], 3, ["e", "g"])]
    assert groups(spark, []) == []


def test_one_phone_of_very_many_profiles(spark):
    rows = spark.range(60_000).select(
        F.col("id").cast("string"),
        F.when(F.col("id") % 10 != 0, F.concat("id", F.lit("@x.org"))).alias("email"),
        F.lit("555").alias("phone"),
        F.lit(False).alias("known"),
    )
    found = duplicate_groups(grouped_profiles(rows)).select("profiles", F.size("emails"), "contact").collect()
    assert [tuple(row) for row in found] == [(60_000, 54_000, "555")]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_groups_after_the_import(spark, tables, tmp_path):
    location = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    found = sorted(tuple(row) for row in import_jobs.duplicate_profiles(spark, location, output=str(tmp_path)).collect())
    known = {row.id for row in spark.read.parquet(f"{location}/customers.parquet").select("id").collect()}
    profiles = import_jobs.customer_import(spark, location).select("id", "email", "phone").collect()
    assert found == expected([(*row, row.id in known) for row in profiles])
    members = spark.read.parquet(f"{tmp_path}/profile_groups.parquet").groupBy("contact").count().collect()
    assert sorted((row[0], row[1]) for row in members) == [(row[0], row[3]) for row in found]
