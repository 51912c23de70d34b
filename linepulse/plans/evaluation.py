"""Evaluation reports for model versions, computed from their logged scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, zeroifnull

from linepulse.families import FIBRE, MAIN_VENDORS
from linepulse.operators import evaluation
from linepulse.operators.scoring import compare_versions
from linepulse.sources.formats import observe_metrics, write_records
from linepulse.sources.tables import read_table
from linepulse.sources.workspace import Workspace
from linepulse.toolkit.scratch import materialize

VERSION = ("family", "model_version")


def model_evaluation_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each logged model version against the deployment gate.

    Passing requires test accuracy of at least 0.80, macro F1 of at least 0.75 and a train-test accuracy gap below
    0.15. Recall below 0.55 on the degraded class flags the version for retraining.

    Writes ``version_metrics``: one nested JSON document per version that has test rows, whether it passes or not.
    """
    workspace = Workspace.at(spark, output_dir)
    predictions = evaluation.logged_predictions(
        read_table(spark, data_dir, "model_scores"), VERSION
    )
    evaluated, gate_metrics = observe_metrics(
        evaluation.evaluate(predictions, VERSION),
        versions_passed=count_if("gate_passed"),
        unusable_rows=zeroifnull(F.sum("unusable_rows")),
    )
    documents = evaluated.filter("test.n > 0").select(
        *VERSION, *evaluation.metrics_sections()
    )
    stored = write_records(documents, workspace.path("version_metrics"))
    workspace.report("model_evaluation_gate", **gate_metrics.get)
    test_metrics = (
        "accuracy",
        "precision_macro",
        "recall_macro",
        "f1_macro",
        "f1_weighted",
        "degraded_recall",
    )
    return stored.selectExpr(
        *VERSION,
        "train.n AS n_train",
        "test.n AS n_test",
        "train.accuracy AS train_accuracy",
        *(f"test.{name}" for name in test_metrics),
        "overfitting.train_test_gap AS gap",
        "overfitting.status AS overfit_status",
        "monitoring_kpi.trigger_retraining",
        "gate_passed",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's confusion matrix on the test set, with row percentages.

    Returns all nine cells per version, so harmless misclassifications can be told apart from missed critical devices.
    """
    return evaluation.confusion_matrix_cells(
        _read_test_predictions(spark, data_dir, VERSION), VERSION
    )


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute precision, recall, F1 and support per class and version, and write text reports to ``version_reports``.

    Each model version has one row per class present, plus three summary rows: accuracy, macro average and weighted
    average.
    """
    metrics = materialize(
        evaluation.compute_group_metrics(
            _read_test_predictions(spark, data_dir, VERSION), VERSION
        )
    )
    reports = metrics.select(
        *VERSION, evaluation.format_classification_report(col("scores")).alias("report")
    )
    reports.write.mode("overwrite").partitionBy(*VERSION).text(
        Workspace.at(spark, output_dir).path("version_reports")
    )
    return metrics.select(*VERSION, inline(evaluation.report_entries(col("scores"))))


def per_vendor_evaluation(
    spark: SparkSession, data_dir: str, *, vendors: Sequence[str] = MAIN_VENDORS
) -> DataFrame:
    """Evaluate each fibre model version separately for each vendor in ``vendors``.

    Good overall metrics can hide poor performance on one vendor's optics. Returns one row per version and vendor;
    vendor names are matched exactly.
    """
    predictions = _read_test_predictions(spark, data_dir, [*VERSION, "vendor"]).filter(
        col("family") == FIBRE.name
    )
    return evaluation.compute_vendor_metrics(predictions, ["model_version"], vendors)


def version_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices whose predicted class differs between model versions, as a pre-rollout check.

    Returns one row per family and version pair. Only devices scored by both versions are compared, using their
    latest score from each.
    """
    return compare_versions(read_table(spark, data_dir, "model_scores"))


def _read_test_predictions(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    scores = read_table(spark, data_dir, "model_scores").filter(
        col("data_split") == "test"
    )
    return evaluation.logged_predictions(scores, keys).filter(
        col("predicted").isNotNull()
    )
