"""Classification metrics, all derived from one 3 x 3 confusion matrix per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    format_string,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from linepulse.families import HEALTH_CLASSES
from linepulse.functions.health import class_name, is_health_class, most_probable_class
from linepulse.functions.numbers import first_match, safe_ratio
from linepulse.operators.scoring import flatten_scores, has_valid_probabilities
from linepulse.toolkit.frames import evaluate_once

LABELS = range(len(HEALTH_CLASSES))

# Quality thresholds for deployment, and the degraded-class recall below which retraining is triggered.
LEAST_ACCURACY, LEAST_F1 = 0.80, 0.75
GOOD_GAP_BELOW, MODERATE_GAP_BELOW = 0.10, 0.15
MIN_DEGRADED_RECALL = 0.55


def logged_predictions(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate logged scores and add the ``predicted`` class, null if the label or probabilities are invalid."""
    predicted = when(
        has_valid_probabilities() & is_health_class(), most_probable_class()
    ).alias("predicted")
    return (
        flatten_scores(scores)
        .select("score_id", *keys, "data_split", "health_score", predicted)
        .distinct()
    )


def confusion_matrix_agg(condition: str = "true") -> Column:
    """Aggregate rows matching a SQL condition into a confusion matrix indexed as ``[health_score][predicted]``."""
    cell_sql = "count_if(({}) AND health_score = {} AND predicted = {})".format
    rows = (
        f"array({', '.join(cell_sql(condition, actual, predicted) for predicted in LABELS)})"
        for actual in LABELS
    )
    return expr(f"array({', '.join(rows)})")


def _sum(values: Column, zero: float = 0.0) -> Column:
    return aggregate(
        values,
        lit(zero).cast("double" if isinstance(zero, float) else "long"),
        lambda a, b: a + b,
    )


def _per_class_metrics(matrix: Column) -> Column:
    """Compute precision, recall and F1 for each class present in the true or predicted labels."""

    def compute_class_metrics(row: Column, label: Column) -> Column:
        true_positives = row[label]
        support = sum(row[predicted] for predicted in LABELS)
        predicted_count = sum(matrix[actual][label] for actual in LABELS)
        metrics = struct(
            label.alias("label"),
            safe_ratio(true_positives, predicted_count).alias("precision"),
            safe_ratio(true_positives, support).alias("recall"),
            safe_ratio(2 * true_positives, support + predicted_count).alias("f1"),
            support.alias("support"),
        )
        return when(support + predicted_count > 0, metrics)

    return array_compact(transform(matrix, compute_class_metrics))


def with_metrics(df: DataFrame, matrix_col: str) -> DataFrame:
    """Replace the confusion matrix in ``matrix_col`` with a metrics struct. An empty matrix gives null metrics."""
    matrix = col(matrix_col)
    per_class = col("_classes")
    total = col("_total")
    df = evaluate_once(df, "_classes", _per_class_metrics(matrix)).withColumn(
        "_total", _sum(per_class["support"], 0)
    )

    def compute_averages(metric: str) -> list[Column]:
        weighted = zip_with(
            per_class[metric],
            per_class["support"],
            lambda value, support: value * support,
        )
        return [
            try_divide(_sum(per_class[metric]), size(per_class)).alias(
                f"{metric}_macro"
            ),
            try_divide(_sum(weighted), total).alias(f"{metric}_weighted"),
        ]

    metrics = struct(
        total.alias("n"),
        try_divide(sum(matrix[label][label] for label in LABELS), total).alias(
            "accuracy"
        ),
        *(
            average
            for metric in ("precision", "recall", "f1")
            for average in compute_averages(metric)
        ),
        safe_ratio(matrix[1][1], _sum(matrix[1], 0)).alias("degraded_recall"),
        per_class.alias("per_class"),
        matrix.alias("confusion_matrix"),
    )
    return evaluate_once(df, matrix_col, metrics).drop("_classes", "_total")


def compute_group_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a metrics struct, ``scores``, over all predictions in each group."""
    return with_metrics(
        predictions.groupBy(*keys).agg(confusion_matrix_agg().alias("scores")), "scores"
    )


def meets_quality_thresholds(accuracy: Column, f1_macro: Column) -> Column:
    """Check whether accuracy and macro F1 meet the deployment thresholds, ignoring overfitting. Never null."""
    return coalesce((accuracy >= LEAST_ACCURACY) & (f1_macro >= LEAST_F1), lit(False))


def passes_deployment_gate(accuracy: Column, f1_macro: Column, gap: Column) -> Column:
    """Check whether a model meets the quality thresholds and its train-test accuracy gap is below the limit."""
    return meets_quality_thresholds(accuracy, f1_macro) & coalesce(
        gap < MODERATE_GAP_BELOW, lit(False)
    )


def evaluate(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``train`` and ``test`` metrics, overfitting status, and retraining and deployment flags per group."""
    matrices = predictions.groupBy(*keys).agg(
        confusion_matrix_agg("data_split = 'train'").alias("train"),
        confusion_matrix_agg("data_split = 'test'").alias("test"),
        count_if(col("predicted").isNull()).alias("unusable_rows"),
    )
    gap = col("train.accuracy") - col("test.accuracy")
    status_cases = [
        (gap < GOOD_GAP_BELOW, "good"),
        (gap < MODERATE_GAP_BELOW, "moderate"),
        (gap.isNotNull(), "high"),
    ]
    return with_metrics(with_metrics(matrices, "train"), "test").withColumns(
        {
            "gap": gap,
            "overfit_status": first_match(status_cases),
            "trigger_retraining": col("test.degraded_recall") < MIN_DEGRADED_RECALL,
            "gate_passed": passes_deployment_gate(
                col("test.accuracy"), col("test.f1_macro"), gap
            ),
        }
    )


def metrics_sections() -> list[Column]:
    """Return the sections of the published metrics document for an output row of :func:`evaluate`."""
    threshold = lit(MIN_DEGRADED_RECALL).alias("retraining_threshold")
    return [
        col("train"),
        col("test"),
        struct(
            col("gap").alias("train_test_gap"), col("overfit_status").alias("status")
        ).alias("overfitting"),
        struct("test.degraded_recall", threshold, "trigger_retraining").alias(
            "monitoring_kpi"
        ),
        col("gate_passed"),
    ]


def confusion_matrix_cells(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each group's confusion matrix into nine rows, each with its count and percentage of the true class."""
    matrices = predictions.groupBy(*keys).agg(confusion_matrix_agg().alias("matrix"))
    rows = matrices.select(*keys, posexplode("matrix").alias("true_class", "row"))
    cells = rows.select(
        *keys, "true_class", "row", posexplode("row").alias("predicted", "n")
    )
    return cells.withColumn(
        "row_percent", safe_ratio(100 * col("n"), _sum(col("row"), 0))
    ).drop("row")


def report_entries(metrics: Column) -> Column:
    """Build classification report entries as structs: one per class, then accuracy, macro and weighted averages."""

    def build_entry(
        name: Column | str,
        precision: Column,
        recall: Column,
        f1: Column,
        support: Column,
    ) -> Column:
        values = {
            "entry": lit(name),
            "precision": precision,
            "recall": recall,
            "f1": f1,
            "support": support,
        }
        return struct(*(value.alias(key) for key, value in values.items()))

    def build_class_entry(row: Column) -> Column:
        return build_entry(
            class_name(row["label"]),
            row["precision"],
            row["recall"],
            row["f1"],
            row["support"],
        )

    def build_avg_entry(kind: str) -> Column:
        return build_entry(
            f"{kind}_avg",
            *(metrics[f"{name}_{kind}"] for name in ("precision", "recall", "f1")),
            metrics["n"],
        )

    null = lit(None).cast("double")
    summary_entries = array(
        build_entry("accuracy", null, null, metrics["accuracy"], metrics["n"]),
        build_avg_entry("macro"),
        build_avg_entry("weighted"),
    )
    return concat(transform(metrics["per_class"], build_class_entry), summary_entries)


def format_classification_report(metrics: Column) -> Column:
    """Format the classification report as a plain-text table with metrics to two decimal places."""
    row_format = "%-14s%10s%10s%10s%10s"

    def format_entry(entry: Column) -> Column:
        values = (entry[name] for name in ("precision", "recall", "f1"))
        cells = (
            when(value.isNull(), "").otherwise(format_string("%.2f", value))
            for value in values
        )
        return format_string(row_format, entry["entry"], *cells, entry["support"])

    header = lit(row_format % ("", "precision", "recall", "f1", "support"))
    return concat_ws("\n", header, transform(report_entries(metrics), format_entry))


def compute_vendor_metrics(
    predictions: DataFrame, keys: Sequence[str], vendors: Sequence[str]
) -> DataFrame:
    """Compute the row count, accuracy and macro F1 per group for each of the given vendors present in it."""
    metrics = compute_group_metrics(
        predictions.filter(col("vendor").isin(*vendors)), [*keys, "vendor"]
    )
    return metrics.select(
        *keys,
        "vendor",
        col("scores.n").alias("n_test"),
        "scores.accuracy",
        "scores.f1_macro",
    )
