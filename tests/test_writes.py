"""Jobs that change tables write new snapshots; reruns on their own output add nothing."""

from pyspark.sql import functions as F

from audiencekit.plans import delivery_jobs, quality_jobs, segment_jobs
from audiencekit.sources.commits import committed


def test_event_log_gets_only_new_rows_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "changes")
    whole = sorted(tuple(r) for r in delivery_jobs.event_log_append(spark, sf0001).collect())
    for run_id in ("receipts", "receipts", "again"):
        assert sorted(tuple(r) for r in delivery_jobs.event_log_append(spark, sf0001, output=out, run_id=run_id).collect()) == whole
    new = len(whole) - spark.read.parquet(f"{sf0001}/communication_events.parquet").count()
    written = [spark.read.parquet(f"{folder}/communication_events.parquet").count() for folder in committed(spark, out).values()]
    assert written == [new, 0] and new > 0


def test_batch_apply_writes_log_snapshot_and_completion(spark, sf0001, tmp_path):
    out = str(tmp_path / "apply")
    snapshot = delivery_jobs.receipt_batch_apply(spark, sf0001, output=out)
    labels = spark.read.parquet(f"{out}/receipt_outcomes.parquet")
    applied = labels.where("outcome = 'applied'").count()
    log_before = spark.read.parquet(f"{sf0001}/communication_events.parquet").count()
    assert spark.read.parquet(f"{out}/communication_events.parquet").count() == log_before + applied
    assert spark.read.parquet(f"{out}/delivery_updates.parquet").count() == applied
    assert snapshot.count() == spark.read.parquet(f"{sf0001}/communications.parquet").count()
    camps = spark.read.parquet(f"{out}/campaigns.parquet")
    done = camps.where("status = 'completed'").select("id")
    still_open = snapshot.join(done.withColumnRenamed("id", "campaign_id"), "campaign_id", "left_semi").where(
        F.col("status").isin("queued", "sent")
    )
    before_done = spark.read.parquet(f"{sf0001}/campaigns.parquet").where("status = 'completed'").select("id")
    newly = done.join(before_done, "id", "left_anti").withColumnRenamed("id", "campaign_id")
    assert still_open.join(newly, "campaign_id", "left_semi").count() == 0


def test_membership_job_writes_sizes_and_errors(spark, sf0001, tmp_path):
    out = str(tmp_path / "members")
    members = segment_jobs.segment_membership(spark, sf0001, output=out)
    sizes = {r["segment_id"]: r["count"] for r in members.groupBy("segment_id").count().collect()}
    segs = {r["id"]: r["customer_count"] for r in spark.read.parquet(f"{out}/segments.parquet").collect()}
    errors = {r["segment_id"] for r in spark.read.parquet(f"{out}/segment_rule_errors.parquet").collect()}
    assert errors and not (errors & set(sizes))
    for seg_id, size in sizes.items():
        assert segs[seg_id] == size


def test_cascade_writes_tables_without_removed_rows(spark, sf0001, tmp_path):
    out = str(tmp_path / "cascade")
    report = {r["table_name"]: r for r in quality_jobs.cascade_delete(spark, sf0001, output=out).collect()}
    for name, row in report.items():
        total = spark.read.parquet(f"{sf0001}/{name}.parquet").count()
        assert row["removed"] + row["remaining"] == total
        assert spark.read.parquet(f"{out}/{name}.parquet").count() == row["remaining"]
