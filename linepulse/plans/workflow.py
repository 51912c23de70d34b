"""End-to-end workflow for both families: snapshot, quality-gated health model, root causes and trends."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linepulse.families import FAMILIES, Family
from linepulse.operators.causes import with_ranked_causes
from linepulse.operators.cleaning import DEVICE_KEY
from linepulse.operators.scoring import is_unhealthy
from linepulse.operators.trend import diagnose_trends
from linepulse.plans import snapshots, training, trends
from linepulse.session import log, map_concurrently
from linepulse.sources.formats import observe_metrics, write_records
from linepulse.sources.tables import read_table
from linepulse.sources.workspace import Workspace
from linepulse.toolkit import files
from linepulse.toolkit.small_tables import create_local_dataframe


class Stage(NamedTuple):
    """A workflow stage that writes its output and returns the number of records written."""

    name: str
    run: Callable[[Workspace, str, Family], int]
    retries: int = 0


def _run_health_stage(workspace: Workspace, _: str, family: Family) -> int:
    training.train_and_save(
        workspace, snapshots.read_snapshot(workspace, family), family
    )
    result = training.evaluate_and_publish(workspace, family)
    result.enforce()
    return result.metrics["test"]["n"]


def _root_cause(workspace: Workspace, data_dir: str, family: Family) -> int:
    decisions_df = training.read_decisions(workspace, family).select(
        *DEVICE_KEY,
        "prediction.predicted_class",
        "prediction.confidence",
        "health_metrics.risk_level",
        "decision_support.recommended_action",
    )
    unhealthy_df = decisions_df.filter(is_unhealthy()).join(
        snapshots.read_snapshot(workspace, family), "device_id"
    )
    catalog_df = read_table(workspace.spark, data_dir, "cause_catalog")
    ranked_df = with_ranked_causes(unhealthy_df, catalog_df)
    records_df, observation = observe_metrics(
        ranked_df.select(*decisions_df.columns, "ranking"), records=count("*")
    )
    write_records(records_df, workspace.path(family.name, "cause_rankings"))
    return observation.get["records"]


def _run_trend_stage(workspace: Workspace, data_dir: str, family: Family) -> int:
    trends.write_trend_features(workspace, data_dir, family)
    return trends.write_trend_records(
        workspace,
        diagnose_trends(trends.read_trend_features(workspace, family), family),
        family,
    )


STAGES = (
    Stage("snapshot", snapshots.write_snapshot, retries=2),
    Stage("health", _run_health_stage, retries=1),
    Stage("root_cause", _root_cause),
    Stage("trend", _run_trend_stage),
)


def diagnostic_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Run all stages for both families and return each stage's status and output row count.

    A family stops at its first failure, such as a failed quality gate, without affecting the other. Rerunning with the
    same ``output_dir`` resumes from the first incomplete stage; if ``resume`` is false, a new run starts instead.
    If ``strict`` is true, any failure raises an error after both families have finished.
    """
    workspace = Workspace.at(spark, output_dir)
    run = len(files.list_committed_folders(spark, workspace.path("runs")))
    if not resume:
        run += 1
        files.commit(spark, workspace.path("runs", str(run)))
    stage_results = [
        row
        for rows in map_concurrently(
            spark,
            lambda family: _run_family(workspace, data_dir, family, run),
            FAMILIES,
        )
        for row in rows
    ]
    workspace.report("diagnostic_workflow", stages=stage_results)
    if strict:
        require_success(stage_results)
    return create_local_dataframe(
        spark,
        "family STRING, stage STRING, status STRING, output_rows BIGINT",
        stage_results,
    )


def require_success(stage_results: list[tuple]) -> None:
    """Raise :class:`RuntimeError` if any workflow stage failed."""
    if failed_stages := [
        f"{family} {stage}"
        for family, stage, status, _ in stage_results
        if status == "failed"
    ]:
        raise RuntimeError(f"failed stages: {', '.join(failed_stages)}")


def _run_family(
    workspace: Workspace, data_dir: str, family: Family, run: int
) -> list[tuple]:
    stage_results, upstream_failed = [], False
    for stage in STAGES:
        row_count = (
            None
            if upstream_failed
            else _run_stage_if_incomplete(stage, workspace, data_dir, family, run)
        )
        status = (
            "skipped" if upstream_failed else "failed" if row_count is None else "done"
        )
        stage_results.append((family.name, stage.name, status, row_count))
        upstream_failed = row_count is None
    return stage_results


def _run_stage_if_incomplete(
    stage: Stage, workspace: Workspace, data_dir: str, family: Family, run: int
) -> int | None:
    """Run a stage unless it has a committed checkpoint, and return its row count or None on failure.

    The checkpoint is committed last, so downstream stages never read partial output.
    """
    spark = workspace.spark
    checkpoint_dir = workspace.path("runs", str(run), family.name, stage.name)
    if files.is_committed(spark, checkpoint_dir):
        return files.read_json(spark, f"{checkpoint_dir}/records.json")
    for attempt in range(1 + stage.retries):
        try:
            row_count = stage.run(workspace, data_dir, family)
        except training.GateFailedError as error:
            log.error("the %s model did not pass the gate: %s", family.name, error)
            return None
        except Exception:
            log.exception(
                "%s %s crashed on attempt %d", family.name, stage.name, attempt + 1
            )
        else:
            files.write_json(spark, f"{checkpoint_dir}/records.json", row_count)
            files.commit(spark, checkpoint_dir)
            return row_count
    return None
