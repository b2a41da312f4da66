"""Every query with reference SQL returns exactly what the SQL returns."""

import pytest

from tests.oracle import compare
from visitledger.plans import catalog
from visitledger.plans.reference_sql import reference_sql

SQL = reference_sql()
ODD_SUBSET = [
    "clean_report_profile", "normalize_for_load", "dedup_keep_last", "flag_high_value", "map_values_lookup", "run_audit",
    "monthly_revenue_by_segment_and_state", "customer_revenue_history",
    "revenue_subtotals", "care_episodes", "project_final_revenue", "reconcile_sources",
    "withdraw_files", "database_change_set",
]


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    problems = compare(getattr(catalog, name)(spark, sf001), sf001, SQL[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_odd_rows_match_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    problems = compare(getattr(catalog, name)(spark, folder), folder, SQL[name])
    assert not problems, "\n".join(problems)
