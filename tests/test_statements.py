"""Tests that every job expressible in SQL matches its reference query.

Jobs run on the unmodified supplied tables and on the synthetic edge-case fleet. The fleet uses a
block size small enough to split its long series and areas. Streaming jobs are tested against that
fleet separately.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterflow import catalog
from meterflow.operators.groups import BLOCK_ROWS_OPTION
from tests.support.compare import assert_same_rows, run_sql, expected_result, statements

JOBS = catalog.discover_jobs()
CASES = [
    *((job, "odd") for job in statements() if not job.startswith("stream_")),
    *((job, "supplied") for job in statements()),
]


@pytest.fixture(scope="module")
def folders(fleet, supplied_tables):
    return {"odd": fleet, "supplied": supplied_tables("sf0.001")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    sessions = {"odd": spark.newSession(), "supplied": spark}
    sessions["odd"].conf.set(BLOCK_ROWS_OPTION, "150")

    def run_job(job, tables):
        return JOBS[job](sessions[tables], folders[tables]).toArrow()

    selected = [
        t.callspec.params for t in request.session.items if "results" in t.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_reference_sql(results, folders, job, tables):
    expected = expected_result(folders[tables], job)
    assert len(expected) > 0
    assert_same_rows(results[job, tables].result(), expected)


@pytest.mark.parametrize(
    "job",
    [
        "confusion_matrix",
        "classification_report",
        "detector_set_quality",
        "detector_comparison",
    ],
)
def test_alerts_can_be_evaluated_against_d3_labels(spark, fleet, job):
    expected = run_sql(fleet, statements()[job].replace("plaus_d2_15m", "plaus_d3_15m"))
    assert_same_rows(JOBS[job](spark, fleet, label="plaus_d3_15m"), expected)


def test_synthetic_fleet_exercises_consensus_rule(fleet):
    flagged_pdf = expected_result(fleet, "consensus_anomalies").to_pandas()
    assert flagged_pdf["anomaly_both"].any() and flagged_pdf["only_iqr"].any()
    assert flagged_pdf["anomaly_z"].sum() > flagged_pdf["anomaly_z_clean"].sum()
