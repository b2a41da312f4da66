"""The physical plans have the shape the jobs rely on at scale."""

import datetime as dt
import re

import pytest

from tests.plans import plan_text
from visitledger.plans import catalog
from visitledger.operators import reports

LAZY_QUERIES = [
    "clean_report_profile", "coerce_numeric", "normalize_for_load", "project_for_storage", "dedup_keep_last",
    "enrich_dimension", "quality_counters", "file_quality_summary", "late_arrival_report", "top_insurers",
    "kpi_summary", "kpi_top_insurers", "monthly_revenue", "map_values_lookup", "constraint_violations",
    "merge_change_summary", "scan_multi_source", "conform_schema",
]


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_udf(spark, sf0001, name):
    plan = plan_text(getattr(catalog, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_quality_counters_read_only_the_parsed_columns(spark, sf0001):
    schemas = read_schemas(plan_text(catalog.quality_counters(spark, sf0001)))
    assert schemas == ["struct<Data:string,Qtde:string,PrecoUnitario:string>"]


def test_aggregate_reports_leave_the_notes_at_the_scan(spark, sf0001):
    plan = plan_text(catalog.top_insurers(spark, sf0001))
    feed_schema = next(s for s in read_schemas(plan) if "file_name" in s)
    assert "Obs" not in feed_schema and "received_at" not in feed_schema
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan


def test_kpi_range_is_pushed_to_the_scan(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/stored_visits.parquet")
    plan = plan_text(reports.kpi_summary(stored, dt.date(2024, 1, 1), dt.date(2024, 12, 31)))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(Data,2024-01-01)" in pushed and "LessThanOrEqual(Data,2024-12-31)" in pushed
    assert read_schemas(plan) == ["struct<Data:date,Receita:decimal(18,2)>"]
