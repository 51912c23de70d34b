"""Plain Python assertions for invariants shared by the results of several jobs."""

import math
from collections import Counter
from fractions import Fraction

import pytest

CLASSES = ["optimal", "degraded", "critical"]


def assert_decisions(rows) -> None:
    """Assert that each row's decision columns are consistent with its class probabilities."""
    assert rows
    for row in rows:
        probs = [row.p_optimal, row.p_degraded, row.p_critical]
        assert min(probs) >= 0 and sum(probs) == pytest.approx(1)
        assert row.predicted_class == CLASSES[probs.index(max(probs))]
        assert row.confidence == round(max(probs), 3)
        assert row.health == round(probs[0] + probs[1] / 2, 3)
        assert row.risk_score == round(1 - row.health, 3)
        assert (
            row.risk_level
            == ["low", "medium", "high"][
                (row.risk_score >= 0.3) + (row.risk_score >= 0.6)
            ]
        )
        assert row.priority_level == 3 - (row.risk_score > 0.5) - (row.risk_score > 0.8)
        assert (row.recommended_action == "dispatch_technician") == (
            row.p_critical > 0.7
        )
        assert (row.recommended_action == "monitor") == (row.p_degraded > 0.7)
        assert row.auto_ticket == (min(row.p_critical, row.confidence) > 0.8)


def assert_stratified(rows) -> None:
    """Assert that the test split has 20% of the rows, rounded up, allocated to classes by largest remainder."""
    test_size = math.ceil(len(rows) / 5)
    quotas = {
        label: Fraction(n * test_size, len(rows))
        for label, n in Counter(row.health_score for row in rows).items()
    }
    expected = Counter({label: int(quota) for label, quota in quotas.items()})
    expected.update(
        sorted(quotas, key=lambda label: (-(quotas[label] % 1), label))[
            : test_size - expected.total()
        ]
    )
    assert Counter(row.health_score for row in held_out(rows)) == expected


def assert_device_holdout(rows) -> None:
    """Assert that the test split has 20% of the devices, rounded up, and that no device is in both splits."""
    devices_per_split = Counter(
        split for _, split in {(row.device_id, row.data_split) for row in rows}
    )
    assert devices_per_split.total() == len({row.device_id for row in rows})
    assert devices_per_split["test"] == math.ceil(devices_per_split.total() / 5)


def held_out(rows) -> list:
    return [row for row in rows if row.data_split == "test"]


def accuracy_and_f1(pairs) -> tuple[float, float]:
    """Compute accuracy and macro F1 from (label, prediction) pairs."""
    counts = Counter(label for pair in pairs for label in pair)
    correct = Counter(label for label, prediction in pairs if label == prediction)
    return correct.total() / len(pairs), sum(
        2 * correct[label] / n for label, n in counts.items()
    ) / len(counts)
