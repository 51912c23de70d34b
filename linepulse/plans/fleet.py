"""Jobs that diagnose the whole fleet directly from readings, without logged scores or a language model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, inline, lit, struct, when

from linepulse.families import COPPER, FAMILIES, FIBRE, Family
from linepulse.functions.health import PROBABILITY_COLUMNS
from linepulse.models.health import predict
from linepulse.operators import indicators
from linepulse.operators.causes import with_ranked_causes
from linepulse.operators.cleaning import DEVICE_KEY
from linepulse.operators.scoring import decision_sections, is_unhealthy, with_decisions
from linepulse.operators.trend import build_snapshot_with_trend
from linepulse.plans import training
from linepulse.session import map_concurrently
from linepulse.sources.formats import observe_metrics, write_records
from linepulse.sources.tables import read_table
from linepulse.sources.workspace import Workspace
from linepulse.toolkit import files
from linepulse.toolkit.frames import union_all
from linepulse.toolkit.scratch import materialize


def fleet_diagnosis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each device's health class, likely causes and trend risk to ``<family>/device_records`` for support.

    Every device, labelled or not, is scored by the champion model in ``model_dir`` or ``output_dir``, falling back to
    the latest model trained there. If ``model_dir`` is unset and no model exists, one is trained first; the champion
    is never changed. Causes are set only for degraded and critical devices, and the trend only for devices with
    exactly ten readings.
    """
    workspace = Workspace.at(spark, output_dir)
    model_workspace = Workspace.at(spark, model_dir) if model_dir else workspace

    def diagnose_family(family: Family) -> DataFrame:
        snapshot = materialize(
            build_snapshot_with_trend(read_table(spark, data_dir, family.table), family)
        )
        saved_model = training.load_saved_model(model_workspace, family)
        if saved_model is None and model_dir:
            raise FileNotFoundError(f"{model_dir} holds no {family.name} model")
        if saved_model is None:
            training.train_and_save(workspace, snapshot.drop("trend"), family)
        model, version = saved_model or training.load_saved_model(workspace, family)
        scored = with_decisions(
            predict(
                model,
                snapshot.withColumn("measurements", struct(*family.features)),
                family,
            )
        )
        # Prediction imputes features that no device reported. Restore the originals so no check matches those values.
        restored = scored.withColumns(
            {name: col("measurements")[name] for name in family.features}
        )
        records = with_ranked_causes(
            restored, read_table(spark, data_dir, "cause_catalog")
        ).select(
            *DEVICE_KEY,
            *family.metadata,
            "health_score",
            lit(version).alias("model_version"),
            "measurements",
            *decision_sections(),
            "trend",
            when(is_unhealthy(), col("ranking")).alias("causes"),
            *PROBABILITY_COLUMNS,
        )
        records = materialize(records)
        write_records(
            records.drop(*PROBABILITY_COLUMNS),
            workspace.path(family.name, "device_records"),
        )
        return records.select(
            *DEVICE_KEY,
            "city",
            "health_score",
            "prediction.predicted_class",
            *PROBABILITY_COLUMNS,
            get("causes", 0)["cause"].alias("principal_cause"),
            col("trend.risk_level").alias("trend_risk"),
        )

    return union_all(map_concurrently(spark, diagnose_family, FAMILIES))


def fibre_history_causes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules_file: str | None = None,
) -> DataFrame:
    """Rank each unhealthy fibre device's causes by ranges, drift, fluctuation, peak hours and affected neighbours.

    Returns the top three causes per device, each scored by the fraction of its indicators that match, and writes them
    with their percentages to ``fibre/history_causes``. ``rules_file`` replaces the built-in rules with a JSON object
    of indicator lists keyed by family and cause. Indicators that cannot be evaluated are reported and treated as false.
    """
    return _history_causes(Workspace.at(spark, output_dir), data_dir, FIBRE, rules_file)


def copper_history_causes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules_file: str | None = None,
) -> DataFrame:
    """Rank each unhealthy copper line's causes by rate ratios, drift, fluctuation, peak hours and affected neighbours.

    Returns the top three causes per line, each scored by the fraction of its indicators that match, and writes them
    with their percentages to ``copper/history_causes``. ``rules_file`` replaces the built-in rules with a JSON object
    of indicator lists keyed by family and cause. Indicators that cannot be evaluated are reported and treated as false.
    """
    return _history_causes(
        Workspace.at(spark, output_dir), data_dir, COPPER, rules_file
    )


def _history_causes(
    workspace: Workspace, data_dir: str, family: Family, rules_file: str | None
) -> DataFrame:
    spark = workspace.spark
    rules = (
        files.read_json(spark, rules_file) if rules_file else indicators.DEFAULT_RULES
    ).get(family.name)
    if not rules:
        raise ValueError(f"{rules_file} lists no {family.name} causes")
    profiles = indicators.build_history_profiles(
        read_table(spark, data_dir, family.table), family
    )
    unusable = indicators.unusable_indicators(profiles, rules)
    ranked = indicators.with_indicated_causes(profiles, rules, unusable)
    records, observation = observe_metrics(
        ranked.select("device_id", "ranking"), devices=count("*")
    )
    written_records = write_records(
        records, workspace.path(family.name, "history_causes")
    )
    workspace.report(
        f"{family.name}_history_causes", **observation.get, unusable_indicators=unusable
    )
    return written_records.select("device_id", inline("ranking")).select(
        "device_id", "cause_rank", "cause", "score"
    )
