"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from meterflow import catalog

JOBS = catalog.discover_jobs()


@pytest.fixture
def plan(spark, fleet, capsys):
    def explain(job):
        JOBS[job](spark, fleet).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize("job", ["flag_rates", "zscore_flags", "forecast_metrics"])
def test_unskewed_series_use_one_scan_one_shuffle_and_one_sort(plan, job):
    operators = parse_plan_operators(plan(job))
    assert [operators.count(name) for name in ("Scan", "Exchange", "Sort")] == [1, 1, 1]


def test_row_wise_jobs_avoid_shuffle_and_prune_columns(plan):
    plan_text = plan("fixed_threshold_flags")
    assert "Exchange" not in parse_plan_operators(plan_text)
    assert "consumption_d3" not in plan_text and "received_at" not in plan_text


def test_year_filter_is_pushed_down_to_scan(plan):
    plan_text = plan("split_by_position")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,2025-01-01", plan_text)


@pytest.mark.parametrize("job", ["top_errors", "peak_error"])
def test_top_n_jobs_apply_partial_limit_before_ranking(plan, block_rows, job):
    block_rows(150)
    assert re.search(r"row_number\(\), \d+, Partial", plan(job))


@pytest.mark.parametrize(
    "job", ["detector_comparison", "case_context", "missing_rates", "iqr_flags"]
)
def test_split_groups_avoid_python_udfs_and_cross_joins(plan, block_rows, job):
    block_rows(150)
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow",
        " ".join(parse_plan_operators(plan(job))),
    )
