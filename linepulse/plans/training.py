"""Jobs for the health model's train/test split, training, quality gate evaluation and promotion."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linepulse.families import COPPER, FAMILIES, FIBRE, MAIN_VENDORS, Family
from linepulse.functions.health import PROBABILITY_COLUMNS, is_health_class
from linepulse.models import health
from linepulse.models.champions import Champions, beats
from linepulse.models.fitting import (
    get_test_split,
    load_model,
    save_model,
    get_train_split,
)
from linepulse.operators import evaluation
from linepulse.operators.cleaning import (
    DEVICE_KEY,
    build_device_snapshot,
    get_latest_readings,
)
from linepulse.operators.scoring import (
    DECISION_COLUMNS,
    DECISION_SECTIONS_SCHEMA,
    decision_sections,
    with_decisions,
)
from linepulse.operators.splitting import compute_class_split_sizes, stratify
from linepulse.session import map_concurrently, run_concurrently
from linepulse.sources.formats import read_records, write_parquet, write_records
from linepulse.sources.schemas import TABLES
from linepulse.sources.tables import read_fleet, read_table
from linepulse.sources.workspace import Workspace, collect_summary
from linepulse.toolkit import files
from linepulse.toolkit.scratch import materialize
from linepulse.toolkit.small_tables import create_local_dataframe


class GateFailedError(RuntimeError):
    """Raised when a model fails the quality gate, so its decisions cannot be published."""


class EvaluationResult(NamedTuple):
    """An evaluated model, its metrics, and its decision for every device in the split."""

    model: PipelineModel
    metrics: dict
    decisions: DataFrame

    @property
    def passed(self) -> bool:
        """Whether the model passed the quality gate."""
        return self.metrics["gate_passed"]

    def enforce(self) -> None:
        """Raise :class:`GateFailedError` if the model failed the quality gate."""
        if not self.passed:
            test = self.metrics["test"]
            gap = self.metrics["overfitting"]["train_test_gap"]
            raise GateFailedError(
                f"accuracy {test['accuracy']}, macro F1 {test['f1_macro']}, train-test gap {gap}"
            )


def fibre_health_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the fibre health random forest on a stratified split and save the model, split and training metadata.

    Returns every labelled device with its split assignment, predicted class and three class probabilities. Classes
    are weighted because critical devices are rare and the most important to detect.
    """
    return _training(Workspace.at(spark, output_dir), data_dir, FIBRE)


def copper_health_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the copper health random forest on a stratified split and save the model, split and training metadata.

    Returns every labelled device with its split assignment, predicted class and three class probabilities. Classes
    are weighted because critical devices are rare and the most important to detect.
    """
    return _training(Workspace.at(spark, output_dir), data_dir, COPPER)


def fibre_gated_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retrain: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Evaluate the fibre model and publish the test set's decision records only if it passes the quality gate.

    If ``retrain`` is false, uses the model saved in ``output_dir``. If ``strict`` is true, raises on a gate failure.
    """
    return _run_gated_scoring(
        Workspace.at(spark, output_dir), data_dir, FIBRE, retrain, strict
    )


def copper_gated_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retrain: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Evaluate the copper model and publish the test set's decision records only if it passes the quality gate.

    If ``retrain`` is false, uses the model saved in ``output_dir``. If ``strict`` is true, raises on a gate failure.
    """
    return _run_gated_scoring(
        Workspace.at(spark, output_dir), data_dir, COPPER, retrain, strict
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a stratified train/test split of each family's labelled devices to ``<family>/split``.

    Exactly 20% of the devices, rounded up, are held out. Assignment uses a hash of the device ID, so the split is
    deterministic across runs.
    """
    workspace = Workspace.at(spark, output_dir)

    def split_family(family: Family) -> DataFrame:
        split_df = write_split(
            workspace, compute_snapshot(spark, data_dir, family), family
        )
        return split_df.select(
            "family", "device_id", "health_score", "class_test_size", "data_split"
        )

    fibre_df, copper_df = map_concurrently(spark, split_family, FAMILIES)
    return fibre_df.unionByName(copper_df)


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device count, train/test sizes and balanced class weight per family and health class.

    Use this before training to check whether a class has too few samples to train or test on.
    """
    devices_df = read_fleet(
        spark, data_dir, lambda df, _: get_latest_readings(df, ["health_score"])
    )
    return compute_class_split_sizes(devices_df.filter(is_health_class()))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each family's health random forest by importance.

    Returns one row per family and feature, with its share of the total impurity decrease.
    """
    workspace = Workspace.at(spark, None)

    def rank_features(family: Family) -> list[tuple]:
        split_df = write_split(
            workspace, compute_snapshot(spark, data_dir, family), family
        )
        ranked = enumerate(
            health.importances(
                health.fit_forest(get_train_split(split_df), family), family
            ),
            start=1,
        )
        return [
            (family.name, feature, importance, rank)
            for rank, (feature, importance) in ranked
        ]

    rows = [
        row
        for ranking in map_concurrently(spark, rank_features, FAMILIES)
        for row in ranking
    ]
    return create_local_dataframe(
        spark,
        "family STRING, feature STRING, importance DOUBLE, importance_rank INT",
        rows,
    )


def compute_snapshot(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    """Build the family's device snapshot directly from its readings."""
    return build_device_snapshot(read_table(spark, data_dir, family.table), family)


def write_split(workspace: Workspace, snapshot: DataFrame, family: Family) -> DataFrame:
    """Overwrite the family's split: its labelled devices with IDs, features, labels, metadata and ``data_split``."""
    labelled_df = materialize(
        snapshot.filter(is_health_class()).withColumn("family", lit(family.name))
    )
    return write_parquet(stratify(labelled_df), workspace.path(family.name, "split"))


def read_split(workspace: Workspace, family: Family) -> DataFrame:
    """Read the family's saved train/test split."""
    columns = [
        *(f"{name} STRING" for name in family.metadata),
        *(f"{name} DOUBLE" for name in family.features),
    ]
    schema = ", ".join(
        [
            "family STRING, device_id STRING, health_score INT, data_split STRING",
            *columns,
        ]
    )
    return workspace.spark.read.schema(schema).parquet(
        workspace.path(family.name, "split")
    )


def train_and_save(
    workspace: Workspace, snapshot: DataFrame, family: Family
) -> DataFrame:
    """Fit the forest on a split of a snapshot, store split, model and ``training.json``, and return its predictions."""
    spark = workspace.spark
    split_df = write_split(workspace, snapshot, family)
    model = health.fit_forest(get_train_split(split_df), family)
    output_columns = [
        "device_id",
        "health_score",
        "data_split",
        "predicted",
        *PROBABILITY_COLUMNS,
    ]
    predictions_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            health.predict(model, split_df, family).select(*output_columns)
        ),
        lambda: save_model(spark, model, workspace.path(family.name, "model")),
    )
    stats = predictions_df.selectExpr(
        "count_if(data_split = 'train') AS n_train",
        "count_if(data_split = 'test') AS n_test",
        "sort_array(collect_set(health_score) FILTER (WHERE data_split = 'train')) AS classes",
        "avg(double(predicted = health_score)) FILTER (WHERE data_split = 'train') AS train_accuracy",
    ).first()
    training_metadata = health.describe_forest(model, family) | stats.asDict()
    files.write_json(
        spark, workspace.path(family.name, "training.json"), training_metadata
    )
    workspace.report(f"{family.name}_training", **stats.asDict())
    return predictions_df


def evaluate_and_publish(workspace: Workspace, family: Family) -> EvaluationResult:
    """Evaluate the saved model on the saved split.

    ``metrics.json`` and ``report.txt`` are always written. ``decisions`` is overwritten only if the model passes the
    quality gate.
    """
    spark = workspace.spark
    model = load_model(spark, workspace.path(family.name, "model"))
    predictions_df = materialize(
        health.predict(model, read_split(workspace, family), family).drop(
            *family.features
        )
    )
    sections = [
        *evaluation.metrics_sections(),
        evaluation.format_classification_report(col("test")).alias("report"),
    ]
    metrics = (
        evaluation.evaluate(predictions_df, [])
        .select(*sections)
        .first()
        .asDict(recursive=True)
    )
    if family.has_vendors:
        metrics["per_vendor"] = collect_summary(
            evaluation.compute_vendor_metrics(
                get_test_split(predictions_df), [], MAIN_VENDORS
            )
        )
    files.write_text(
        spark, workspace.path(family.name, "report.txt"), metrics.pop("report") + "\n"
    )
    files.write_json(spark, workspace.path(family.name, "metrics.json"), metrics)

    test = metrics["test"]
    workspace.report(
        f"{family.name}_gate",
        accuracy=test["accuracy"],
        f1_macro=test["f1_macro"],
        passed=metrics["gate_passed"],
    )
    decisions_df = with_decisions(predictions_df)
    if metrics["gate_passed"]:
        records_df = get_test_split(decisions_df).select(
            *DEVICE_KEY, *family.metadata, *decision_sections()
        )
        write_records(records_df, workspace.path(family.name, "decisions"))
    return EvaluationResult(model, metrics, decisions_df)


def read_decisions(workspace: Workspace, family: Family) -> DataFrame:
    """Read the family's published decision records."""
    schema = ", ".join(
        [
            *(f"{name} STRING" for name in (*DEVICE_KEY, *family.metadata)),
            DECISION_SECTIONS_SCHEMA,
        ]
    )
    return read_records(
        workspace.spark, workspace.path(family.name, "decisions"), schema
    )


def read_metrics(workspace: Workspace, family: Family) -> DataFrame:
    """Read the family's saved metrics as a single ``model_runs`` row with a null site.

    The run ID and finish time are derived from the file's modification time.
    """
    spark = workspace.spark
    path = workspace.path(family.name, "metrics.json")
    saved_metrics = files.read_json(spark, path)
    mtime_ms = files.modified_millis(spark, path)
    metrics = {
        **{name: saved_metrics["test"][name] for name in ("accuracy", "f1_macro")},
        **{
            name: saved_metrics["monitoring_kpi"][name]
            for name in ("degraded_recall", "trigger_retraining")
        },
        "train_test_gap": saved_metrics["overfitting"]["train_test_gap"],
        "per_vendor": saved_metrics.get("per_vendor"),
    }
    finished_at = datetime.fromtimestamp(mtime_ms / 1000, UTC).replace(tzinfo=None)
    return create_local_dataframe(
        spark,
        TABLES["model_runs"],
        [(mtime_ms, None, family.name, finished_at, metrics)],
    )


def boosted_health_challenger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest and boosted trees on one fibre split and save the best to ``fibre/boosted_champions``.

    Returns both models' predicted class for every labelled device. Models are compared by test accuracy, then macro
    F1, with ties going to the random forest. The best model is promoted to serving only if it passes the quality gate
    and outperforms the serving champion.
    """
    workspace = Workspace.at(spark, output_dir)
    # Use a separate workspace to avoid overwriting the split that belongs to the saved model.
    split_df = write_split(
        Workspace.at(spark, None), compute_snapshot(spark, data_dir, FIBRE), FIBRE
    )
    trainers = {"forest": health.fit_forest, "boosted": health.fit_boosted}

    def train_and_evaluate(model_type: str) -> tuple[PipelineModel, dict]:
        model = trainers[model_type](get_train_split(split_df), FIBRE)
        return model, {
            "kind": model_type,
            **compute_model_metrics(model, get_test_split(split_df), FIBRE),
        }

    (forest, forest_metrics), (boosted, boosted_metrics) = map_concurrently(
        spark, train_and_evaluate, trainers
    )
    best = (
        (boosted, boosted_metrics)
        if beats(spark, boosted_metrics, forest_metrics)
        else (forest, forest_metrics)
    )
    workspace.report(
        "boosted_challenger",
        forest=forest_metrics,
        boosted=boosted_metrics,
        winner=best[1]["kind"],
        version=Champions(workspace, FIBRE, "boosted_champions").promote(*best),
        serving=challenge_champion(workspace, FIBRE, *best, get_train_split(split_df)),
    )

    predictions_df = split_df
    for model_type, model in (("forest", forest), ("boosted", boosted)):
        predictions_df = (
            health.predict(model, predictions_df, FIBRE)
            .withColumnRenamed("predicted", f"{model_type}_class")
            .drop(*PROBABILITY_COLUMNS)
        )
    return predictions_df.select(
        "device_id", "health_score", "data_split", "forest_class", "boosted_class"
    )


def compute_model_metrics(
    model: PipelineModel, labelled_df: DataFrame, family: Family
) -> dict:
    """Compute a model's ``accuracy`` and ``f1_macro`` on labelled data."""
    metrics_df = evaluation.compute_group_metrics(
        health.predict(model, labelled_df, family), []
    )
    return metrics_df.select("scores.accuracy", "scores.f1_macro").first().asDict()


def challenge_champion(
    workspace: Workspace,
    family: Family,
    model: PipelineModel,
    test_metrics: dict,
    train: DataFrame,
) -> str:
    """Submit a model and its ``test_metrics`` as a challenger to the serving champion and return the outcome."""
    train_test_gap = (
        compute_model_metrics(model, train, family)["accuracy"]
        - test_metrics["accuracy"]
    )
    return Champions(workspace, family).challenge(
        model, test_metrics | {"train_test_gap": train_test_gap}
    )


def load_saved_model(
    workspace: Workspace, family: Family
) -> tuple[PipelineModel, str] | None:
    """Load the family's champion model and its version.

    Falls back to the most recently trained model, with version ``saved``. Returns None if neither exists.
    """
    registry = Champions(workspace, family)
    path = workspace.path(family.name, "model")
    if version := registry.reigning():
        return registry.model(version), version
    return (
        (load_model(workspace.spark, path), "saved")
        if files.exists(workspace.spark, path)
        else None
    )


def get_or_train_serving_model(
    workspace: Workspace, data_dir: str, family: Family, model_dir: str | None
) -> tuple[PipelineModel, str]:
    """Load the family's champion model and its version from ``model_dir`` if given, otherwise from the workspace.

    Raises if ``model_dir`` has no champion. If the workspace is used and has none, an initial champion is trained on
    all labelled devices.
    """
    registry = Champions(
        Workspace.at(workspace.spark, model_dir) if model_dir else workspace, family
    )
    version = registry.reigning()
    if version is None and model_dir:
        raise FileNotFoundError(f"{model_dir} holds no {family.name} champion")
    if version is None:
        labelled_df = materialize(
            compute_snapshot(workspace.spark, data_dir, family).filter(
                is_health_class()
            )
        )
        version = registry.promote(
            health.fit_forest(labelled_df, family), {"kind": "forest"}
        )
    return registry.model(version), version


def _training(workspace: Workspace, data_dir: str, family: Family) -> DataFrame:
    return train_and_save(
        workspace, compute_snapshot(workspace.spark, data_dir, family), family
    )


def _run_gated_scoring(
    workspace: Workspace, data_dir: str, family: Family, retrain: bool, strict: bool
) -> DataFrame:
    if retrain:
        train_and_save(
            workspace, compute_snapshot(workspace.spark, data_dir, family), family
        )
    result = evaluate_and_publish(workspace, family)
    if strict:
        result.enforce()
    output_df = result.decisions.select(
        "device_id", *family.metadata, "health_score", "data_split", *DECISION_COLUMNS
    )
    return output_df.withColumn("gate_passed", lit(result.passed))
