from collections import Counter
from pathlib import Path

import pytest

from linepulse.families import FAMILIES, FIBRE
from linepulse.plans import snapshots_sql, trends_sql, workflow
from linepulse.plans.workflow_results import MODEL_GAUGES, workflow_monitoring
from linepulse.toolkit import files
from tests import awkward
from tests.building import at, records, report, make_long_named_causes, write_table
from tests.comparing import connect


def _get_statuses(result_df, family) -> list[str]:
    return [row.status for row in result_df.collect() if row.family == family]


def test_failed_quality_gate_stops_only_affected_family(spark, fleet, data, output):
    conn = connect(fleet)
    for table_name in ("fibre_readings", "cause_catalog"):
        write_table(
            data, table_name, conn.table(table_name).to_arrow_table().to_pylist()
        )
    write_table(data, "copper_readings", awkward.generate_tables()["copper_readings"])

    result_df = workflow.diagnostic_workflow(spark, data, output)
    assert _get_statuses(result_df, "copper") == [
        "done",
        "failed",
        "skipped",
        "skipped",
    ]
    decisions = records(output, "fibre", "decisions")
    rankings = records(output, "fibre", "cause_rankings")
    assert {
        row.stage: row.output_rows
        for row in result_df.collect()
        if row.family == "fibre"
    } == {
        "snapshot": len(conn.sql(snapshots_sql.FIBRE_SNAPSHOT)),
        "health": len(decisions),
        "root_cause": sum(
            record["prediction"]["predicted_class"] != "optimal" for record in decisions
        ),
        "trend": len(conn.sql(trends_sql.FIBRE_TREND_FEATURES)),
    }
    assert rankings and all(len(record["ranking"]) == 3 for record in rankings)


def test_retries_stage_errors_and_skips_completed_stages_on_resume(
    spark, output, monkeypatch
):
    failure_counts = Counter(
        {
            ("fibre", "snapshot"): 2,
            ("fibre", "health"): 1,
            ("copper", "health"): 2,
            ("copper", "trend"): 1,
        }
    )
    attempts = Counter()

    def make_flaky_stage(stage):
        def run(workspace, data_dir, family):
            attempts[family.name, stage.name] += 1
            if (
                attempts[family.name, stage.name]
                <= failure_counts[family.name, stage.name]
            ):
                raise OSError("storage is away")
            return 0

        return stage._replace(run=run)

    monkeypatch.setattr(
        workflow, "STAGES", [make_flaky_stage(stage) for stage in workflow.STAGES]
    )
    first_run_df = workflow.diagnostic_workflow(spark, "not read", output)
    assert (
        _get_statuses(first_run_df, "fibre"),
        _get_statuses(first_run_df, "copper"),
    ) == (
        ["done"] * 4,
        ["done", "failed", "skipped", "skipped"],
    )
    with pytest.raises(RuntimeError, match="copper trend"):
        workflow.diagnostic_workflow(spark, "not read", output, strict=True)
    assert (
        _get_statuses(workflow.diagnostic_workflow(spark, "not read", output), "copper")
        == ["done"] * 4
    )
    assert all(count == failure_counts[stage] + 1 for stage, count in attempts.items())
    workflow.diagnostic_workflow(spark, "not read", output, resume=False)
    assert all(count == failure_counts[stage] + 2 for stage, count in attempts.items())


def _get_gauges(rows, family) -> dict:
    return {row.gauge: row.gauge_value for row in rows if row.family == family}


def test_failed_quality_gate_populates_only_model_gauges(spark, awkward_fleet):
    gauges = _get_gauges(workflow_monitoring(spark, awkward_fleet).collect(), "copper")
    assert {name for name, value in gauges.items() if value is not None} == set(
        MODEL_GAUGES
    )
    assert (len(gauges), gauges["gatekeeping"], gauges["retraining_due"]) == (24, 0, 1)


def _write_separable_fleet(data_dir):
    """Write synthetic readings whose classes are separable on every feature, and a cause catalog with long names."""
    for family in FAMILIES:
        rows = [
            {
                "reading_id": id_,
                "device_id": f"box {id_}",
                "measured_at": at(),
                "health_score": id_ % 3,
            }
            | dict.fromkeys(family.features, 30 - 10 * (id_ % 3))
            for id_ in range(90)
        ]
        write_table(data_dir, family.table, rows)
    write_table(
        data_dir,
        "cause_catalog",
        make_long_named_causes(FIBRE.name, FIBRE.signal, 25.0),
    )


def test_workflow_ranks_causes_with_long_names(spark, data, output, checked_fetches):
    _write_separable_fleet(data)
    assert (
        _get_statuses(workflow.diagnostic_workflow(spark, data, output), "fibre")
        == ["done"] * 4
    )
    assert {
        record["ranking"][0]["cause_id"]
        for record in records(output, "fibre", "cause_rankings")
    } == {3}


def test_workflow_monitoring_handles_causes_with_long_names(
    spark, data, output, checked_fetches
):
    _write_separable_fleet(data)
    gauges = _get_gauges(
        workflow_monitoring(spark, data, output, strict=True).collect(), "fibre"
    )
    unhealthy_count = gauges["boxes_degraded"] + gauges["boxes_critical"]
    assert (
        0
        < unhealthy_count
        == gauges["diagnosed_total"]
        == len(records(output, "fibre", "prompts"))
    )
