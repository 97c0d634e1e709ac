"""The CLI discovers, configures and runs jobs."""

import pytest

from meterflow import catalog, cli
from meterflow.sources.outputs import Output


def test_lists_and_describes_jobs(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in listing] == list(catalog.discover_jobs())
    cli.main(["describe", "histogram"])
    assert "n_bins = 50" in capsys.readouterr().out


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(["run", *args, "--output", str(tmp_path)])


def test_job_with_output_tables_saves_result_only_with_save_flag(
    spark, fleet, tmp_path, run
):
    output = Output(spark, tmp_path)
    run("iqr_fence", "--data", fleet)
    assert not output.table("iqr_fence_result").exists()
    run("iqr_fence", "--data", fleet, "--save", "--set", "multiplier=0")
    for table in ("iqr_fence_result", "thresholds"):
        fences = output.read(table).collect()
        assert fences and all(row.threshold == row.q3 for row in fences)


def test_job_without_output_tables_always_saves_result(spark, fleet, tmp_path, run):
    run("source_coverage", "--data", fleet)
    assert Output(spark, tmp_path).read("source_coverage_result").count() == 5


def test_missing_input_exits_with_one_line_error(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("zero_rates", "--data", "/nowhere")
    assert capsys.readouterr().err.startswith(
        "meterflow: There is no consumption table"
    )
