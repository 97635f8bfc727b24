"""The latest state before each row, in one sorted pass over rows and states together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``state``: the last of ``states`` of the same ``key`` that is not later than the row's ``at``.

    ``states`` has ``key`` and a struct ``state`` whose first field is its time, ``at``; of states with equal
    times the largest is the last. Rows without key or time, or without an earlier state, get NULL.

    Rows and states are sorted by key and hour, so that a key with very many of either is spread over its
    hours. The last state of every hour is carried on to later ones in a table of hours, which is small.
    """
    hour = lambda at: F.date_trunc("hour", at)
    states = states.where(F.col(key).isNotNull() & F.col("state.at").isNotNull())
    states = states.select(key, hour(F.col("state.at")).alias("_hour"), "state")
    asked = rows.select(key, hour(F.col("at")).alias("_hour")).where(F.col(key).isNotNull() & F.col("_hour").isNotNull())
    hours = (
        states.withColumn("_asked", F.lit(False))
        .unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
        .groupBy(key, "_hour")
        .agg(F.max("state").alias("state"), F.bool_or("_asked").alias("_asked"))
    )
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("state", F.last("state", ignorenulls=True).over(earlier)).where("_asked AND state IS NOT NULL")
    known = states.unionByName(carried.drop("_asked")).withColumns({"at": F.col("state.at"), "_is_row": F.lit(False)})
    both = rows.withColumns({"_hour": hour(F.col("at")), "_is_row": F.lit(True)}).unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_hour").orderBy("at", "_is_row", "state").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.when(F.col(key).isNotNull() & F.col("at").isNotNull(), F.last("state", ignorenulls=True).over(so_far))
    return both.withColumn("state", latest).where("_is_row").select(*rows.columns, "state")
