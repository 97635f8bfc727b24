"""Changes to several tables that appear together, and once.

The files of a change lie in a folder of their own. They count only when a small file in ``commits`` names
that folder, and that file is written aside and then renamed into place. An attempt that dies leaves
nothing that counts, and a repeated one finds the change there and adds nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.sources.tables import read_table

def _files(spark: SparkSession, path: str):
    """A path and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The committed changes by id, oldest first, each with the folder that holds its tables."""
    folder, files = _files(spark, f"{store}/commits")
    if not files.exists(folder):
        return {}
    rows = spark.read.schema("number long, id string, folder string").json(f"{store}/commits").collect()
    return {row.id: f"{store}/{row.folder}" for row in sorted(rows)}


def commit_once(spark: SparkSession, store: str, change_id: str, write: Callable[[str], None]) -> str:
    """The folder of a change under ``store``. Unless it is committed, ``write`` fills a new folder first."""
    earlier = committed(spark, store)
    if change_id in earlier:
        return earlier[change_id]
    name = quote(change_id, safe="")
    attempt = f"{name}-{uuid.uuid4().hex}"
    write(f"{store}/changes/{attempt}")
    aside, files = _files(spark, f"{store}/commits/_{attempt}")
    out = files.create(aside, False)
    out.write(bytearray(json.dumps({"number": len(earlier), "id": change_id, "folder": f"changes/{attempt}"}).encode()))
    out.close()
    if not files.rename(aside, _files(spark, f"{store}/commits/{name}.json")[0]):
        files.delete(aside, False)  # another attempt was faster
    return committed(spark, store)[change_id]


def current_table(spark: SparkSession, location: str, store: str | None, table: str) -> DataFrame:
    """A CRM table with the changes committed to ``store``: new rows are added, later rows of an ``id`` replace it."""
    rows = read_table(spark, location, table)
    if not store or not committed(spark, store):
        return rows
    changes = committed_rows(spark, store, table, rows.schema)
    newest = changes.groupBy("id").agg(F.max_by(F.struct(*rows.columns), "change").alias("row")).select("row.*")
    return rows.join(newest.select("id"), "id", "left_anti").select(rows.columns).unionByName(newest)


def committed_rows(spark: SparkSession, store: str, table: str, schema) -> DataFrame:
    """The rows that all committed changes have for a table, with the number of their ``change``."""
    rows = spark.createDataFrame([], schema).withColumn("change", F.lit(0))
    for number, folder in enumerate(committed(spark, store).values()):
        path, files = _files(spark, f"{folder}/{table}.parquet")
        if files.exists(path):
            rows = rows.unionByName(spark.read.schema(schema).parquet(f"{folder}/{table}.parquet").withColumn("change", F.lit(number)))
    return rows
