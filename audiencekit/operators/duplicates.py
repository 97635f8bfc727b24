"""Profiles that belong to one person, linked directly or through others by email or phone.

Contacts are the nodes of a graph, and a profile with both an email and a phone is an edge between the
two. All profiles whose contacts hang together are one group, however long the chain. A contact that very
many profiles share is one node, whose edges are combined before they are shuffled.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.operators.components import connected_components
from audiencekit.operators.imports import VALUE_COLUMNS
from audiencekit.session import stored


def email_key(email: Column | str) -> Column:
    """The email in lower case; NULL for an empty one."""
    return F.nullif(F.lower(email), F.lit(""))


def phone_key(phone: Column | str) -> Column:
    """The digits 0-9 of a phone, in order; NULL for a phone without digits."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def with_contact_ids(profiles: DataFrame) -> DataFrame:
    """Profiles with 64-bit ids of their ``email_key`` and ``phone_key``, different for different contacts.

    The ids are hashes. Should two contacts ever share one, all are hashed again with another seed.
    """
    for seed in count():
        hashed = profiles.withColumns(
            {f"{kind}_id": F.when(F.col(f"{kind}_key").isNotNull(), F.xxhash64(F.lit(seed), F.lit(kind), f"{kind}_key"))
             for kind in ("email", "phone")}
        )
        both = [hashed.select(F.col(f"{kind}_id").alias("id"), F.concat(F.lit(kind), f"{kind}_key").alias("key")) for kind in ("email", "phone")]
        keys = both[0].unionByName(both[1]).where("id IS NOT NULL").groupBy("id").agg(F.min("key").alias("a"), F.max("key").alias("b"))
        if keys.where("a <> b").isEmpty():
            return hashed


def grouped_profiles(profiles: DataFrame) -> DataFrame:
    """Every profile that has an email or a phone, with ``email_key``, ``phone_key`` and its ``group``.

    Profiles in one group have equal numbers there; a profile that is linked with no other has its own.
    """
    keyed = profiles.withColumns({"email_key": email_key("email"), "phone_key": phone_key("phone")})
    keyed = with_contact_ids(stored(keyed, "profiles"))
    links = keyed.where("email_id IS NOT NULL AND phone_id IS NOT NULL")
    roots = connected_components(links.select(F.col("email_id").alias("a"), F.col("phone_id").alias("b")))
    node = F.coalesce("email_id", "phone_id")
    placed = keyed.withColumn("node", node).where("node IS NOT NULL").join(roots, "node", "left")
    return placed.withColumn("group", F.coalesce("root", "node")).drop("node", "root", "email_id", "phone_id")


def duplicate_groups(grouped: DataFrame) -> DataFrame:
    """Groups of two profiles or more: ``group``, ``contact``, ``phones``, ``emails``, ``profiles`` and ``known_ids``.

    ``grouped`` is a result of :func:`grouped_profiles` with a column ``known``, true for profiles whose ids
    go into ``known_ids``. ``contact`` is the first phone in binary order, or the first email without any.
    """
    groups = grouped.groupBy("group").agg(
        F.sort_array(F.collect_set("phone_key")).alias("phones"),
        F.sort_array(F.collect_set("email_key")).alias("emails"),
        F.count("*").alias("profiles"),
        F.sort_array(F.collect_list(F.when(F.col("known"), F.col("id")))).alias("known_ids"),
    )
    contact = F.coalesce(F.get("phones", F.lit(0)), F.get("emails", F.lit(0)))
    return groups.where("profiles >= 2").select("group", contact.alias("contact"), "phones", "emails", "profiles", "known_ids")


def merged_profiles(members: DataFrame) -> DataFrame:
    """One customer for each ``contact``: ``kept_id``, whether it ``known``, profile columns and ``created_at``.

    ``members`` are profiles with the ``contact`` of their group, ``known`` and ``written``. Each value is the one
    written last that is not NULL, and the tags are those of all members. The oldest known member is kept, or
    the oldest of all where none was known.
    """
    last = lambda name: F.max_by(name, F.when(F.col(name).isNotNull(), F.col("written"))).alias(name)
    oldest = F.struct(~F.col("known"), "created_at", "id")
    merged = members.groupBy("contact").agg(
        F.min_by("id", oldest).alias("kept_id"),
        F.bool_or("known").alias("known"),
        *[last(name) for name in VALUE_COLUMNS if name != "tags"],
        F.min("created_at").alias("created_at"),
    )
    tags = members.select("contact", F.explode("tags").alias("tag")).groupBy("contact").agg(F.sort_array(F.collect_set("tag")).alias("tags"))
    return merged.join(tags, "contact", "left").withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))


def moved_to_kept(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows`` of customers, such as orders, with those of each ``dropped_id`` given to its ``kept_id``."""
    moved = rows.join(kept, rows["customer_id"] == kept["dropped_id"], "left")
    return moved.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*rows.columns)
