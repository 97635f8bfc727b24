"""CSV import: parsing, validation, merge on email and reports on small made-up files."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from audiencekit.operators import imports as I
from audiencekit.sources import csv_files, schemas

UTC = dt.timezone.utc
AS_OF = "2027-01-01T00:00:00Z"


def files(spark, *contents):
    rows = [(f"f{i}", f"file{i}.csv", dt.datetime(2026, 1, 1 + i, tzinfo=UTC), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, schemas.IMPORT_FILES)


def scan(spark, *contents):
    return sorted(
        (r["file_id"], r["row_no"], r["malformed"], r["name"], r["email"], r["phone"], r["channel_preference"], r["city"], r["tags"])
        for r in csv_files.csv_customer_scan(files(spark, *contents)).collect()
    )


def test_reader_handles_quotes_padding_and_blank_lines():
    text = 'name,email,tags\r\n  Ana  ,  "a@x.io" ,"vip, new,"\n\n"Bo ""B"" Smith",b@x.io,"line1\nline2"\n   \n,,\n'
    assert list(csv_files.read_records(text)) == [
        ["name", "email", "tags"],
        ["Ana", "a@x.io", "vip, new,"],
        ['Bo "B" Smith', "b@x.io", "line1\nline2"],
        ["", "", ""],
    ]


def test_reader_agrees_with_csv_module_on_plain_files():
    rows = [["name", "email", "city"], ["A, b", "x@y", "C\nD"], ['say "hi"', "", "E"]]
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(rows)
    assert list(csv_files.read_records(buf.getvalue())) == rows


def test_scan_picks_cells_by_header_and_flags_malformed(spark):
    text = "city,name,notes\nPune,Ana,hello\nDelhi,Bo\n\nGoa,Cy,x,extra\n"
    assert scan(spark, text) == [
        ("f0", 1, False, "Ana", "", "", "", "Pune", ""),
        ("f0", 2, True, None, None, None, None, None, None),
        ("f0", 3, True, None, None, None, None, None, None),
    ]


def validated(spark, *contents):
    return I.import_validate(csv_files.csv_customer_scan(files(spark, *contents)))


def test_validation_reasons_and_normalising(spark):
    text = "name,email,phone,channel_preference,city,tags\n" + "\n".join([
        "Ana,,,,,",
        ",a@x,,,,",
        "Bo,b@x," + "1" * 21 + ",,,",
        "N" * 256 + ",c@x,,,,",
        'Cy,c@y,+91,SMS,Pune,"vip, new,"',
    ]) + "\n"
    rows = {r["row_no"]: r for r in validated(spark, text).collect()}
    assert rows[1]["accepted"] and rows[1]["email"] is None and rows[1]["channel_preference"] == "email" and rows[1]["tags"] == []
    assert rows[2]["reason"] == "missing_name" and rows[2]["name"] is None
    assert rows[3]["reason"] == "too_long:phone"
    assert rows[4]["reason"] == "too_long:name"
    assert rows[5]["channel_preference"] == "SMS" and rows[5]["tags"] == ["vip", "new", ""]


def existing(spark):
    rows = [("old", "Old Name", "same@x", "1", "sms", "Pune", ["a"], dt.datetime(2025, 1, 1, tzinfo=UTC))]
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def test_merge_last_row_wins_and_nulls_overwrite(spark):
    first = "name,email,city\nNew A,same@x,Delhi\nFresh,new@x,Goa\n"
    second = "name,email\nNew B,same@x\nFresher,new@x\nNo Mail,\nAlso No Mail,\n"
    f = files(spark, first, second)
    v = I.import_validate(csv_files.csv_customer_scan(f))
    up = {(r["email"], r["name"]): r for r in I.customer_upsert(existing(spark), v, f, AS_OF).collect()}
    assert up[("same@x", "New B")]["action"] == "update" and up[("same@x", "New B")]["id"] == "old"
    assert up[("same@x", "New B")]["city"] is None
    assert up[("new@x", "Fresher")]["action"] == "insert"
    assert sum(1 for (email, _), r in up.items() if email is None and r["action"] == "insert") == 2
    merged = I.merged_customers(existing(spark), v, f, AS_OF)
    assert merged.count() == 4
    assert merged.where(F.col("id") == "old").first()["created_at"] == dt.datetime(2025, 1, 1)


def test_email_match_is_case_sensitive(spark):
    f = files(spark, "name,email\nUpper,SAME@X\n")
    v = I.import_validate(csv_files.csv_customer_scan(f))
    assert [r["action"] for r in I.customer_upsert(existing(spark), v, f, AS_OF).collect()] == ["insert"]


def test_report_counts_and_first_errors(spark):
    bad = "name,email\n" + "\n".join(",x" for _ in range(12)) + "\nOk,y\n"
    f = files(spark, bad, "name\n")
    v = I.import_validate(csv_files.csv_customer_scan(f))
    report = {r["file_id"]: r for r in I.import_report(v, f).collect()}
    assert report["f0"]["imported"] == 1 and report["f0"]["errors"] == 12
    assert report["f0"]["first_errors"] == list(range(1, 11))
    assert (report["f1"]["imported"], report["f1"]["errors"], report["f1"]["first_errors"]) == (0, 0, [])


def test_import_of_given_files_keeps_the_laws(spark, sf001):
    from audiencekit.plans import import_jobs

    recs = import_jobs.csv_customer_scan(spark, sf001)
    report = import_jobs.import_report(spark, sf001)
    per_file = {r["file_id"]: r["n"] for r in recs.groupBy("file_id").agg(F.count("*").alias("n")).collect()}
    for r in report.collect():
        assert r["imported"] + r["errors"] == per_file.get(r["file_id"], 0)
    merged = import_jobs.customer_import(spark, sf001)
    emails = merged.where(F.col("email").isNotNull()).groupBy("email").count().where("count > 1")
    assert emails.count() == 0


def test_importing_the_same_files_again_repeats_no_id(spark):
    rows = validated(spark, "name,email\nAna,\nBo,bo@example.org\n")
    files_table = rows.select("file_id").distinct().withColumn("uploaded_at", F.to_timestamp(F.lit("2026-12-01")))
    once = I.merged_customers(existing(spark), rows, files_table, "2027-01-01T00:00:00Z")
    twice = I.merged_customers(once, rows, files_table, "2027-01-02T00:00:00Z")
    assert twice.count() == twice.select("id").distinct().count() == once.count()


def test_stray_quotes_and_carriage_returns_spoil_no_other_row(spark):
    # Made-up damaged cells: an inch mark, a quote that nothing closes, a lone carriage return.
    text = 'name,city\n5" pipe,x\n"open,y\nAna\rBo,"z\nw"\nlast,\n'
    assert [(r[3], r[7]) for r in scan(spark, text)] == [('5" pipe', "x"), ('"open', "y"), ("Ana\rBo", "z\nw"), ("last", "")]


def test_quarantine_has_first_line_and_raw_text(spark):
    text = 'name,city\r\n"Ana\nB",x\r\n\r\nBo,"y",too many\r\n,z\r\n'
    records = csv_files.csv_records(files(spark, text))
    found = I.quarantine(I.import_validate(records), records).orderBy("row_no").collect()
    assert [(r.row_no, r.line, r.reason, r.raw) for r in found] == [
        (2, 5, "malformed", 'Bo,"y",too many'),
        (3, 6, "missing_name", ",z"),
    ]
