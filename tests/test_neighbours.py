from collections import defaultdict

import numpy as np
import pytest

from linepulse.operators import neighbours
from linepulse.plans.diagnosis import approx_similar_cases
from tests import awkward
from tests.building import write_table


def _recall(neighbour_rows, vectors) -> float:
    """Validate ranks and distances against a brute-force search and return recall@5."""
    points = {
        row["vector_id"]: np.array(row["embedding"] or [], np.float32).astype(float)
        for row in vectors
    }
    family_by_id = {
        row["vector_id"]: row["family"]
        for row in vectors
        if np.isfinite(points[row["vector_id"]]).sum() == 32
    }
    neighbours_by_id, hits = defaultdict(list), []
    for row in sorted(neighbour_rows):
        neighbours_by_id[row.vector_id].append(row)
    assert neighbours_by_id.keys() <= family_by_id.keys()
    for family in set(family_by_id.values()):
        vector_ids = [id_ for id_ in family_by_id if family_by_id[id_] == family]
        matrix = np.array([points[id_] for id_ in vector_ids])
        for id_ in vector_ids:
            distances = dict(
                zip(vector_ids, ((matrix - points[id_]) ** 2).sum(axis=1), strict=True)
            )
            del distances[id_]
            nearest_distances, pairs = sorted(distances.values())[:5], [
                (row.squared_distance, row.neighbour_id)
                for row in neighbours_by_id[id_]
            ]
            assert [row.neighbour_rank for row in neighbours_by_id[id_]] == list(
                range(1, len(nearest_distances) + 1)
            )
            assert pairs == sorted(set(pairs))
            assert all(
                distance == pytest.approx(distances[neighbour_id])
                for distance, neighbour_id in pairs
            )
            hits += [distance <= nearest_distances[-1] + 1e-9 for distance, _ in pairs]
    return np.mean(hits) if hits else 1.0


def _make_vectors(points, family="fibre", first_id=0):
    return [
        {"vector_id": id_, "family": family, "device_id": "a", "embedding": list(point)}
        for id_, point in enumerate(points, first_id)
    ]


def test_handles_malformed_and_duplicate_vectors(spark, awkward_fleet):
    assert (
        _recall(
            approx_similar_cases(spark, awkward_fleet).collect(),
            awkward.generate_tables()["symptom_vectors"],
        )
        == 1
    )


@pytest.mark.parametrize("sizes", [(0, 0), (1, 3)])
def test_handles_families_with_fewer_than_five_candidate_neighbours(spark, data, sizes):
    vectors = _make_vectors(np.eye(32)[: sizes[0]]) + _make_vectors(
        np.eye(32)[: sizes[1]], "copper", 100
    )
    write_table(data, "symptom_vectors", vectors)
    assert _recall(approx_similar_cases(spark, data).collect(), vectors) == 1


def test_orderings_are_added_until_target_recall_is_reached(spark, data, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 16)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1200, 32))
    vectors = _make_vectors([*points, *[points[0]] * 600])
    write_table(data, "symptom_vectors", vectors)
    assert (
        _recall(approx_similar_cases(spark, data, target_recall=0).collect(), vectors)
        < 0.9
    )
    assert _recall(approx_similar_cases(spark, data).collect(), vectors) >= 0.9

    monkeypatch.setattr(neighbours, "MOST_ORDERINGS", 2)
    with pytest.raises(neighbours.RecallNotReachedError):
        approx_similar_cases(spark, data)


def test_incomplete_neighbour_lists_are_filled_when_target_recall_is_zero(
    spark, data, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 3)
    monkeypatch.setattr(neighbours, "CELLS_SEARCHED", 1)
    vectors = _make_vectors(np.random.default_rng(0).normal(size=(60, 32)))
    write_table(data, "symptom_vectors", vectors)
    assert (
        _recall(approx_similar_cases(spark, data, target_recall=0).collect(), vectors)
        > 0
    )


@pytest.fixture
def scattered(data, monkeypatch):
    """Write and return random vectors whose nearest-neighbour search requires multiple passes."""
    monkeypatch.setattr(neighbours, "CELL_ROWS", 16)
    vectors = _make_vectors(np.random.default_rng(0).normal(size=(1200, 32)))
    write_table(data, "symptom_vectors", vectors)
    return vectors


def test_later_passes_do_not_use_broadcast_joins(
    spark, data, scattered, monkeypatch, capsys
):
    original_nearest = neighbours._nearest
    monkeypatch.setattr(
        neighbours,
        "_nearest",
        lambda pairs, count: pairs.explain() or original_nearest(pairs, count),
    )
    approx_similar_cases(spark, data)
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_neighbours_are_deduplicated_across_passes(spark, data, scattered):
    rows = approx_similar_cases(spark, data).collect()
    assert (
        len({(row.vector_id, row.neighbour_id) for row in rows})
        == len(rows)
        == 5 * len(scattered)
    )
    assert _recall(rows, scattered) >= 0.9
