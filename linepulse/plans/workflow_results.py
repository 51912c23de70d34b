"""Build dashboard gauges, diagnosis prompts and the retraining check from the workflow's saved outputs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    get,
    ifnull,
    lit,
    when,
)

from linepulse.families import FAMILIES, HEALTH_CLASSES, Family
from linepulse.functions.numbers import map_lookup
from linepulse.functions.trend import RISK_LEVELS, URGENT_LEVELS
from linepulse.operators import gauges
from linepulse.operators.causes import with_prompts
from linepulse.operators.cleaning import DEVICE_KEY
from linepulse.operators.promotion import degradation_flags
from linepulse.operators.scoring import (
    DECISION_SECTIONS_SCHEMA,
    flatten_scores,
    is_unhealthy,
)
from linepulse.plans import monitoring, snapshots, training, workflow
from linepulse.plans.monitoring import (
    GaugeSource,
    to_gauge_snapshot,
    counts_to_gauge_snapshot,
)
from linepulse.sources.formats import read_records, write_records
from linepulse.sources.tables import read_table
from linepulse.sources.workspace import Workspace
from linepulse.toolkit import files
from linepulse.toolkit.frames import evaluate_once
from linepulse.toolkit.small_tables import create_local_dataframe

MODEL_GAUGES = (
    "accuracy",
    "f1_macro",
    "train_test_gap",
    "degraded_recall",
    "gatekeeping",
    "retraining_trigger",
    "retraining_due",
)
TREND_GAUGES = ("total_devices", "urgent_devices", "avg_slope")
# Name prefixes for the totals of gauges that count devices by state.
STATE_PREFIXES = {
    "devices_by_class": "boxes_",
    "devices_by_cause": "cause_",
    "devices_by_risk": "risk_",
}


def workflow_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retrain: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Publish ``workflow_gauges`` from the workflow's metrics, decisions, cause rankings and trend records.

    Reruns the workflow first; if ``retrain`` is false, uses the existing outputs in ``output_dir``. The snapshot
    includes all vendor and city breakdowns. Returns each family's totals, with nulls where the source has never been
    written. A missing or invalid output is reported and its gauges keep their previous values. If ``strict`` is true,
    such an output or a failed stage raises an error after the snapshot is published.

    Also writes ``<family>/prompts`` for the degraded and critical records. ``retraining_watcher`` uses the same
    metrics when this directory is passed as its ``model_dir``.
    """
    workspace = Workspace.at(spark, output_dir)
    stages = (
        workflow.diagnostic_workflow(
            spark, data_dir, workspace.root, resume=False
        ).collect()
        if retrain
        else []
    )

    def make_source(
        family: Family,
        dataset: str,
        build_panel: Callable[[Workspace, Family], DataFrame],
    ) -> GaugeSource:
        path = workspace.path(family.name, dataset)
        return GaugeSource(
            path,
            lambda _: monitoring.filter_by_family(
                build_panel(workspace, family), family
            ),
        )

    panels = {
        "metrics": ("metrics.json", _model_panel),
        "decisions": ("decisions", _class_panel),
        "prompts": ("decisions", partial(_write_prompts, data_dir)),
        "cause_rankings": ("cause_rankings", _cause_panel),
        "trend_records": ("trend_records", _trend_panel),
    }
    sources = {
        f"{family.name}_{name}": make_source(family, *panel)
        for family in FAMILIES
        for name, panel in panels.items()
    }
    snapshot = monitoring.refresh_gauges(workspace, "workflow_gauges", sources, strict)
    if strict:
        workflow.require_success(stages)
    return _select_total_gauges(snapshot)


def _read_validated_records(
    workspace: Workspace,
    family: Family,
    dataset: str,
    fields_ddl: str,
    is_valid: Column,
) -> DataFrame:
    """Read saved records with their family and labels, failing on an incomplete dataset or an invalid record."""
    path = workspace.path(family.name, dataset)
    if not files.exists(workspace.spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"{path} has not been completely written")
    df = read_records(
        workspace.spark,
        path,
        f"device_id STRING, vendor STRING, city STRING, {fields_ddl}",
    )
    validated_df = df.filter(
        assert_true(
            col("device_id").isNotNull() & is_valid, f"bad record in {path}"
        ).isNull()
    )
    # A plain literal would cause joins on ``family`` to be planned as nested loop joins.
    return evaluate_once(validated_df, "family", lit(family.name))


def _read_decisions(workspace: Workspace, family: Family) -> DataFrame:
    is_valid = col("prediction.predicted_class").isin(*HEALTH_CLASSES)
    return _read_validated_records(
        workspace, family, "decisions", DECISION_SECTIONS_SCHEMA, is_valid
    ).select("*", "prediction.*")


def _model_panel(workspace: Workspace, family: Family) -> DataFrame:
    run_df = training.read_metrics(workspace, family)
    retraining_due = gauges.explode_gauges(
        retraining_due=col("low_accuracy") | col("low_recall")
    )
    flags_df = run_df.select("family", *degradation_flags()).select(
        "family", lit(gauges.ALL).alias("vendor"), retraining_due
    )
    return to_gauge_snapshot(
        gauges.compute_model_gauges(run_df, ["family"]).unionByName(flags_df)
    )


def _class_panel(workspace: Workspace, family: Family) -> DataFrame:
    counts_df = gauges.count_devices(
        _read_decisions(workspace, family), "predicted_class", HEALTH_CLASSES
    )
    return counts_to_gauge_snapshot(counts_df, "devices_by_class", "predicted_class")


def _write_prompts(data_dir: str, workspace: Workspace, family: Family) -> DataFrame:
    """Overwrite the family's prompts and return their count as a gauge."""
    features_df = snapshots.read_snapshot(workspace, family).select(
        "device_id", *family.features
    )
    devices_df = flatten_scores(
        _read_decisions(workspace, family).filter(is_unhealthy())
    ).join(features_df, "device_id", "left")
    enriched_df = with_prompts(
        devices_df, read_table(workspace.spark, data_dir, "cause_catalog"), [family]
    )
    prompts_df = enriched_df.select(*DEVICE_KEY, "health_label", "sentence", "prompt")
    count_df = write_records(prompts_df, workspace.path(family.name, "prompts")).agg(
        count("*").alias("prompts")
    )
    return to_gauge_snapshot(
        count_df.select(
            lit(family.name).alias("family"),
            gauges.explode_gauges(prompts=col("prompts")),
        )
    )


def _cause_panel(workspace: Workspace, family: Family) -> DataFrame:
    top_cause = get("ranking", 0)["cause"]
    rankings_df = _read_validated_records(
        workspace,
        family,
        "cause_rankings",
        "ranking ARRAY<STRUCT<cause: STRING>>",
        lit(True),
    )
    counts_df = gauges.count_cause_buckets(
        rankings_df.withColumn("principal_cause", ifnull(top_cause, lit("")))
    )
    return counts_to_gauge_snapshot(counts_df, "devices_by_cause", "bucket")


def _trend_panel(workspace: Workspace, family: Family) -> DataFrame:
    risk_level = col("prediction.risk_level")
    fields_ddl = (
        "health_score INT, prediction STRUCT<slope: DOUBLE, risk_level: STRING>"
    )
    records_df = _read_validated_records(
        workspace, family, "trend_records", fields_ddl, risk_level.isin(*RISK_LEVELS)
    )
    # Derive urgency from the risk level, which is exact; the stored time to threshold is rounded.
    remaining = when(risk_level.isin(*URGENT_LEVELS), 0.0).alias("remaining")
    return monitoring.trend_panel(
        records_df.select("*", "prediction.*", remaining), family
    )


def _select_total_gauges(snapshot: DataFrame) -> DataFrame:
    """Return the total gauges with flattened names, excluding breakdowns."""
    labels = col("labels")
    state = col("labels.state")
    is_total = coalesce(labels["breakdown"] == gauges.TOTAL, lit(True))
    flat_name = when(state == gauges.DIAGNOSED_TOTAL, state).otherwise(
        concat(map_lookup("gauge", STATE_PREFIXES), state)
    )
    totals_df = snapshot.filter(is_total).select(
        labels["family"].alias("family"),
        coalesce(flat_name, "gauge").alias("gauge"),
        col("value").alias("gauge_value"),
    )
    expected_gauges = [
        (family.name, gauge)
        for family in FAMILIES
        for gauge in (
            *MODEL_GAUGES,
            *(f"boxes_{name}" for name in HEALTH_CLASSES),
            gauges.DIAGNOSED_TOTAL,
            *(
                f"cause_{bucket}"
                for bucket in (*gauges.CAUSE_BUCKETS[family.name], gauges.OTHER_BUCKET)
            ),
            *TREND_GAUGES,
            *(f"risk_{level}" for level in RISK_LEVELS),
        )
    ]
    expected_df = create_local_dataframe(
        snapshot.sparkSession, "family STRING, gauge STRING", expected_gauges
    )
    return expected_df.join(totals_df, expected_df.columns, "left")
