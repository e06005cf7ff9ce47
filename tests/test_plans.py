"""Physical plans stay in the JVM and never pair rows blindly.

Checked on the sample tables: no Python evaluation nodes, no Cartesian products or
nested-loop joins, and no window without a partition key except over the small
calendar and top-k tables that the reports build on purpose.
"""

from __future__ import annotations

import pytest

import studyloom.jobs as jobs

# Jobs that return a lazy plan (no tables written), checked on their physical plan.
LAZY_JOBS = [
    "trials_by_type_phase",
    "top_conditions",
    "intervention_completion",
    "organization_distribution",
    "timeline_by_year",
    "completion_by_org_class",
    "top_interventions_per_condition",
    "condition_cooccurrence",
    "sponsor_leaderboard",
    "activity_cube",
    "studies_by_single_phase",
    "age_group_distribution",
    "condition_trends",
    "organization_yearly_activity",
    "start_precision_profile",
    "condition_name_variants",
    "organization_name_variants",
    "squish_columns",
    "scrub_placeholders",
    "standardize_categories",
    "parse_partial_dates",
    "split_term_lists",
    "normalized_key",
    "rule_set_differences",
    "column_quality_profile",
    "date_consistency_check",
    "study_delivery_history",
    "latest_status_per_study",
    "status_transition_matrix",
    "late_change_report",
    "time_to_completion",
    "approx_start_date_quantiles",
    "condition_to_mesh_mapping",
    "explode_terms",
    "dedup_first",
    "sponsor_canonical_names",
]

# Windows without a partition key are allowed only over these bounded tables.
BOUNDED_GLOBAL_WINDOWS = {"rolling_starts_by_month", "rolling_change_volume", "top_outcome_measures", "run_reports"}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes whose specification starts with an ordering or a frame, i.e. has no
    partition key (partition expressions never carry ASC/DESC)."""
    found = []
    for line in plan.splitlines():
        if "Window [" not in line or "windowspecdefinition(" not in line:
            continue
        first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
        if "ASC NULLS" in first or "DESC NULLS" in first or first.startswith(("specifiedwindowframe", "unspecifiedframe")):
            found.append(line.strip())
    return found


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_cartesian_work(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    assert not unpartitioned_windows(plan), f"{name} has an unpartitioned window"


def test_bounded_global_windows_are_over_small_tables(spark, data_dir):
    # These reports order a small derived table (a calendar, a top-k) on purpose; the
    # check above would flag them, which also shows that it detects such windows.
    for name in BOUNDED_GLOBAL_WINDOWS:
        plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        for node in FORBIDDEN:
            assert node not in plan
    assert unpartitioned_windows(_plan(jobs.rolling_starts_by_month(spark, f"{data_dir}/sf0.001")))


def test_parquet_scans_read_only_needed_columns(spark, data_dir):
    plan = jobs.timeline_by_year(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().collectLeaves()
    columns = {plan.apply(i).output().apply(j).name() for i in range(plan.size()) for j in range(plan.apply(i).output().size())}
    key = {"brief_title", "organization_full_name", "start_date_raw"}
    assert columns == key | {"source_file_name", "row_num"}
