"""Column functions: rates, labels, templates, tags, ids and numbering."""
from pyspark.sql import functions as F

from audiencekit.functions import scalars as X


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_rates_round_in_doubles(spark):
    df = spark.createDataFrame([(23, 80), (0, 0), (2, 3), (1, 8), (80, 80)], "n long, d long")
    got = [(r["p"], r["l"]) for r in df.select(X.percent("n", "d").alias("p"), X.percent_label("n", "d").alias("l")).collect()]
    assert got == [(28.7, "29%"), (0.0, "0%"), (66.7, "67%"), (12.5, "13%"), (100.0, "100%")]


def test_personalise_is_literal_and_ordered(spark):
    df = spark.createDataFrame(
        [("Hi {{customer.name}} {{name}} {{ customer.name }}", "", None, None), ("{{customer.name}}<{{customer.email}}>", "$&", "e", None)],
        "t string, n string, e string, p string",
    )
    got = [r["m"] for r in df.select(X.personalise("t", "n", "e", "p").alias("m")).collect()]
    assert got == ["Hi there {{name}} {{ customer.name }}", "$&<e>"]


def test_split_tags(spark):
    df = spark.createDataFrame([("vip, new,",), ("",), (None,), (" a ,\tb\t",)], "t string")
    assert [r["s"] for r in df.select(X.split_tags("t").alias("s")).collect()] == [["vip", "new", ""], [], None, ["a", "b"]]


def test_row_id_is_stable_and_injective(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("a|b", "c")], "x string, y string")
    ids = [r["i"] for r in df.select(X.row_id("x", "y").alias("i")).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1] and len(ids[0]) == 36


def test_message_preview_counts_characters(spark):
    text = "🙏" * 250
    assert one(spark, X.message_preview(F.lit(text))) == "🙏" * 200


def test_within_last_days_is_strict(spark):
    df = spark.createDataFrame([("2026-12-25 00:00:00",), ("2026-12-25 00:00:01",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert [r["w"] for r in df.select(X.within_last_days("t", "2027-01-01T00:00:00Z").alias("w")).collect()] == [False, True]


def test_predicates_match_rule_compilation(spark):
    import datetime as dt

    from audiencekit.functions import predicates as P
    from audiencekit.sources import schemas

    utc = dt.timezone.utc
    rows = [
        ("a", "A", None, None, "sms", "Velmora", ["vip"], dt.datetime(2026, 1, 1, tzinfo=utc)),
        ("b", "B", None, None, "email", "velmora", [], dt.datetime(2026, 1, 1, tzinfo=utc)),
        ("c", "C", None, None, None, None, None, dt.datetime(2026, 1, 1, tzinfo=utc)),
    ]
    c = spark.createDataFrame(rows, schemas.CUSTOMERS)

    def ids(pred):
        return sorted(r["id"] for r in c.where(pred).collect())

    assert ids(P.city_eq("Velmora")) == ["a"]
    assert ids(P.city_in(["Velmora", "velmora"])) == ["a", "b"]
    assert ids(P.channel_eq("sms")) == ["a"]
    assert ids(P.tag_contains("vip")) == ["a"]
    assert ids(P.tag_not_contains("vip")) == ["b"]


def test_relative_dates(spark):
    import datetime as dt

    import pytest

    got = one(spark, X.relative_date("90_days_ago", "2027-01-01T00:00:00Z"))
    assert got == dt.datetime(2026, 10, 3)
    assert one(spark, X.relative_date("2026-03-15", "2027-01-01T00:00:00Z")) == dt.datetime(2026, 3, 15)
    assert one(spark, X.relative_date("soon", "2027-01-01T00:00:00Z")) is None
    with pytest.raises(ValueError):
        X.relative_date("x_days_ago", "2027-01-01T00:00:00Z")


def test_json_columns(spark):
    from audiencekit.functions import json_columns as J

    df = spark.createDataFrame([('{"operator": "OR", "conditions": [{"field": "city", "op": "in", "value": ["A", "B"]}]}', '{"reason": "timeout", "attempt": 2}')], "r string, m string")
    row = df.select(J.decode_rules("r").alias("r"), J.metadata_field("m", "reason").alias("why"), J.decode_metadata("m").alias("m")).first()
    assert row["r"]["operator"] == "OR" and row["r"]["conditions"][0]["value"] == '["A","B"]'
    assert row["why"] == "timeout" and row["m"]["attempt"] == "2"
