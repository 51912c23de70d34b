import pytest

from linepulse import cli
from tests.building import records, report


def test_every_job_is_a_documented_command():
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        required_args = (
            ["--model", "some:client"] if name == "generate_diagnoses" else []
        )
        assert (
            parser.parse_args(
                [name, "--input", "in", "--output", "out", *required_args]
            ).job
            == name
        )
        assert name in parser.format_help()


def test_job_writes_its_own_outputs(spark, tiny_fleet, output):
    assert cli.main(["copper_snapshot", "--input", tiny_fleet, "--output", output]) == 0
    assert report(output, "copper_snapshot")["devices"] > 0


def test_report_is_written_in_requested_format(spark, tiny_fleet, output):
    assert (
        cli.main(
            [
                "trend_summary",
                "--input",
                tiny_fleet,
                "--output",
                output,
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert sorted(record["family"] for record in records(output, "trend_summary")) == [
        "copper",
        "fibre",
    ]


@pytest.mark.parametrize(
    "job",
    ["trend_summary", "monitoring_refresh", "dashboard_refresh", "workflow_monitoring"],
)
def test_missing_input_returns_nonzero_exit_code(spark, data, output, job):
    assert cli.main([job, "--input", data, "--output", output]) == 1
