"""Reports, 360 views and rows for given ids equal those rows of the whole result."""

from audiencekit.plans.campaign_jobs import campaign_report
from audiencekit.plans.customer_jobs import customer_360
from audiencekit.sources.tables import rows_by_id


def chosen(spark, location, table):
    """Two known ids and one that no row has."""
    return [r.id for r in spark.read.parquet(f"{location}/{table}.parquet").orderBy("id").limit(2).collect()] + ["nobody"]


def test_reports_and_views_of_chosen_ids(spark, sf0001):
    for job, key, table in ((campaign_report, "campaign_id", "campaigns"), (customer_360, "id", "customers")):
        ids = chosen(spark, sf0001, table)
        whole = {r[key]: r for r in job(spark, sf0001).collect()}
        assert {r[key]: r for r in job(spark, sf0001, ids=ids).collect()} == {i: whole[i] for i in ids[:2]}


def test_rows_by_id(spark, sf0001):
    for table in ("customers", "segments", "campaigns"):
        ids = chosen(spark, sf0001, table)
        assert sorted(r.id for r in rows_by_id(spark, sf0001, table, ids).collect()) == ids[:2]
        assert rows_by_id(spark, sf0001, table, []).count() == 0
