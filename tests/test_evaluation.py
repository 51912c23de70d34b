from pathlib import Path

import pytest

from linepulse.operators.evaluation import evaluate
from linepulse.plans import evaluation
from linepulse.toolkit.small_tables import create_local_dataframe
from tests.building import at, records, report, write_table

PERFECT = [[5, 0, 0], [0, 5, 0], [0, 0, 5]]


def _evaluate(spark, **confusion_matrices):
    rows = [
        (split, label, prediction)
        for split, matrix in confusion_matrices.items()
        for label, counts in enumerate(matrix)
        for prediction, count in enumerate(counts)
        for _ in range(count)
    ]
    return evaluate(
        create_local_dataframe(
            spark, "data_split STRING, health_score INT, predicted INT", rows
        ),
        [],
    ).first()


@pytest.mark.parametrize(
    ("matrix", "expected"),
    [
        (
            [[60, 1, 0], [2, 47, 0], [0, 0, 10]],
            (0.9750, 0.9816, 0.9750, 0.9823, 0.9809, 0.9592),
        ),
        (
            [[29, 4, 0], [3, 8, 3], [0, 0, 13]],
            (0.8333, 0.8014, 0.8286, 0.7951, 0.8167, 0.5714),
        ),
    ],
)
def test_metrics_for_known_confusion_matrices(spark, matrix, expected):
    metrics = _evaluate(spark, test=matrix).test
    scores = (
        metrics.accuracy,
        metrics.f1_macro,
        metrics.f1_weighted,
        metrics.precision_macro,
        metrics.recall_macro,
        metrics.degraded_recall,
    )
    assert scores == pytest.approx(expected, abs=5e-5)
    assert metrics.confusion_matrix == matrix


@pytest.mark.parametrize(
    ("train", "test", "status", "passed"),
    [
        (PERFECT, PERFECT, "good", True),
        (PERFECT, [[7, 1, 0], [0, 7, 1], [1, 0, 7]], "moderate", True),
        (PERFECT, [[4, 1, 0], [0, 4, 1], [1, 0, 4]], "high", False),
        ([[4, 1, 0]], [[4, 1, 0], [0, 4, 1], [1, 0, 4]], "good", True),
        ([[3, 1, 0]], [[3, 1, 0], [0, 3, 1], [1, 0, 3]], "good", False),
        (PERFECT, [[50, 0, 0], [1, 0, 0], [0, 0, 5]], "good", False),
        ([], PERFECT, None, False),
    ],
)
def test_overfit_status_and_quality_gate(spark, train, test, status, passed):
    result = _evaluate(spark, train=train, test=test)
    assert (result.overfit_status, result.gate_passed) == (status, passed)


def test_missing_class_is_excluded_from_macro_average_but_triggers_retraining(spark):
    result = _evaluate(spark, test=[[3, 0, 0], [0, 0, 0], [0, 0, 2]])
    assert (
        result.test.f1_macro,
        result.test.degraded_recall,
        result.trigger_retraining,
    ) == (1, 0, True)


def test_metrics_and_reports_are_written_for_failing_model_version(spark, data, output):
    probabilities = {"optimal": 1.0, "degraded": 0.0, "critical": 0.0}
    score = {
        "family": "fibre",
        "model_version": "v1",
        "device_id": "a",
        "scored_at": at(),
        "data_split": "test",
        "class_probabilities": probabilities,
    }
    write_table(
        data,
        "model_scores",
        [
            score | {"score_id": id_, "health_score": label}
            for id_, label in enumerate([0, 1, 1, 9])
        ],
    )

    evaluation.model_evaluation_gate(spark, data, output)
    (metrics,) = records(output, "version_metrics")
    assert not metrics["gate_passed"]
    assert metrics["test"]["confusion_matrix"] == [[1, 0, 0], [2, 0, 0], [0, 0, 0]]
    assert [
        class_metrics["recall"] for class_metrics in metrics["test"]["per_class"]
    ] == [1, 0]
    assert report(output, "model_evaluation_gate")["unusable_rows"] == 1

    evaluation.classification_report(spark, data, output)
    text = next(
        Path(output, "version_reports", "family=fibre", "model_version=v1").glob(
            "*.txt"
        )
    ).read_text()
    assert text.splitlines()[1].split() == ["optimal", "0.33", "1.00", "0.50", "1"]
    assert text.splitlines()[3].split() == ["accuracy", "0.33", "3"]
