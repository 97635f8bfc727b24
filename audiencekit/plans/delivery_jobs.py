"""Delivery jobs: receipts checked, labelled and applied to the message snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.operators import campaigns as C
from audiencekit.operators import delivery as D
from audiencekit.session import stored
from audiencekit.sources.commits import commit_once, current_table
from audiencekit.sources.schemas import STEP_COLUMNS
from audiencekit.sources.tables import Tables


def _applied(t: Tables) -> DataFrame:
    return D.applied_receipts(D.label_receipts(t.receipts, t.communications, t.communication_events))


def receipt_validate(spark: SparkSession, location: str) -> DataFrame:
    """Per receipt: id, event and message present, defaults for time and metadata."""
    t = Tables(spark, location)
    return D.receipt_validate(t.receipts, t.communications)


def receipt_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """(seq, outcome) for every receipt under the forward-only status machine."""
    t = Tables(spark, location)
    return D.label_receipts(t.receipts, t.communications, t.communication_events).select("seq", "outcome")


def message_state(spark: SparkSession, location: str) -> DataFrame:
    """New status and step times of messages changed by applied receipts."""
    t = Tables(spark, location)
    return D.message_state(t.communications, _applied(t))


def failure_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Failure reason of every message a receipt moved to failed."""
    return D.failure_reasons(_applied(Tables(spark, location)))


def delivery_update_feed(spark: SparkSession, location: str) -> DataFrame:
    """One change record per applied receipt (the batch form of the live feed)."""
    return D.update_feed(_applied(Tables(spark, location)))


def event_log_append(spark: SparkSession, location: str, output: str | None = None, run_id: str = "receipts") -> DataFrame:
    """The event log extended by the applied receipts, once per (message, event type).

    With ``output`` only the new rows are written, committed there as ``run_id``, and a repeated run adds
    nothing; :func:`audiencekit.sources.commits.current_table` reads the log with them.
    """
    t = Tables(spark, location)
    rows = D.new_log_rows(_applied(t)).select(t.communication_events.columns)
    if not output:
        return D.extend_log(t.communication_events, rows, known_new=True)
    log = current_table(spark, location, output, "communication_events")
    rows = rows.join(log.select("id"), "id", "left_anti")  # the id follows from message and event type
    commit_once(spark, output, run_id, lambda folder: rows.write.parquet(f"{folder}/communication_events.parquet"))
    return current_table(spark, location, output, "communication_events")


def state_log_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Messages whose stored status disagrees with their event log."""
    t = Tables(spark, location)
    return D.state_log_mismatches(t.communications, t.communication_events)


def lookup_by_id(spark: SparkSession, location: str) -> DataFrame:
    """Every message id the receipts refer to, found or not."""
    t = Tables(spark, location)
    keys = t.receipts.where(F.col("communication_id").isNotNull() & (F.col("communication_id") != ""))
    return D.lookup_by_id(keys.select("communication_id").distinct(), t.communications)


def receipt_outcome_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per campaign: how many receipts applied, were refused as invalid transitions, were
    duplicates of logged events, or were invalid; a health report on provider callbacks."""
    t = Tables(spark, location)
    return D.outcome_summary(D.label_receipts(t.receipts, t.communications, t.communication_events))


def receipt_batch_apply(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Apply all receipts in arrival order and return the new communications snapshot.

    With ``output`` it writes, in this order: ``receipt_outcomes`` (every receipt labelled),
    ``communication_events`` (log extended by applied receipts), ``communications`` (new
    snapshot), ``delivery_updates`` (one record per applied receipt) and ``campaigns``
    (campaigns completed by this batch marked). Labels are written first and every later
    table is derived from the written labels, so a retry of a later step reads the same
    input.
    """
    t = Tables(spark, location)
    labelled = D.label_receipts(t.receipts, t.communications, t.communication_events)
    if output:
        labelled.write.mode("errorifexists").parquet(f"{output}/receipt_outcomes.parquet")
        labelled = spark.read.parquet(f"{output}/receipt_outcomes.parquet")
    applied = D.applied_receipts(labelled)
    snapshot = D.apply_changes(t.communications, D.state_changes(applied))
    if not output:
        return snapshot
    D.extend_log(t.communication_events, D.new_log_rows(applied), known_new=True).write.mode("errorifexists").parquet(
        f"{output}/communication_events.parquet"
    )
    snapshot.write.mode("errorifexists").parquet(f"{output}/communications.parquet")
    written = spark.read.parquet(f"{output}/communications.parquet")
    D.update_feed(applied).write.mode("errorifexists").parquet(f"{output}/delivery_updates.parquet")
    done = D.touched_completion(written, applied, t.campaigns).withColumn("completed", F.lit(True))
    C.mark_completed(t.campaigns, done).write.mode("errorifexists").parquet(f"{output}/campaigns.parquet")
    return written


def message_repair(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Bring messages up to their event log, where a crash left status or step times behind it.

    Returns the changed messages with their final status and times; a second run over the repaired tables
    returns none. With ``output`` it writes the repaired ``communications`` and ``campaigns``, where a
    campaign is completed if a repaired status leaves none of its messages pending.
    """
    t = Tables(spark, location)
    repaired = D.repaired_messages(t.communications, t.communication_events)
    if output:
        repaired = stored(repaired, "repaired-messages")
        messages = repaired.select(t.communications.columns)
        messages.write.mode("errorifexists").parquet(f"{output}/communications.parquet")
        done = D.touched_completion(messages, repaired.where("moved"), t.campaigns).withColumn("completed", F.lit(True))
        C.mark_completed(t.campaigns, done).write.mode("errorifexists").parquet(f"{output}/campaigns.parquet")
    return repaired.where("changed").select("id", "status", *STEP_COLUMNS)
