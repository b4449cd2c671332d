"""Plan shape: no Python in the hot path, day filters reach the scan, needed columns only."""

from storefront.plans import activity, search
from tests.compare import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark):
    p = plan(activity.dau_total(spark, data_dir("sf0.001")))
    assert "PushedFilters" in p and "received_at" in p.split("PushedFilters")[1][:400]


def test_scan_reads_only_needed_columns(spark):
    p = plan(search.max_metric(spark, data_dir("sf0.001")))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "name" not in schema and "class_id" not in schema
