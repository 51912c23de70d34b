import random
from collections import Counter

import numpy as np
import pytest

from linepulse.llm.components import connected_components
from linepulse.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    iter_candidate_pairs,
)
from linepulse.toolkit import small_tables
from linepulse.toolkit.small_tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_prose,
)


def flip_random_bits(rng, value, num_bits, among=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


def make_clustered_fingerprints():
    """Return unrelated fingerprints, a near-duplicate chain, pairs around the Hamming distance threshold and a dense cluster."""
    rng = random.Random(0)
    fingerprints = [0, 7, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(60):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 3))
    fingerprints += [
        flip_random_bits(rng, value, 1 + i % 5)
        for i, value in enumerate(fingerprints[:200])
    ]
    return sorted(
        {
            *fingerprints,
            *(flip_random_bits(rng, fingerprints[5], 6, among=18) for _ in range(400)),
        }
    )


def partition(rows):
    nodes_by_root = {}
    for node, root in rows:
        nodes_by_root.setdefault(root, set()).add(node % 2**64)
    return set(map(frozenset, nodes_by_root.values()))


def test_pivot_filter_keeps_all_near_pairs_with_few_false_positives():
    fingerprints = make_clustered_fingerprints()
    candidates = {
        pair
        for batch in iter_candidate_pairs(np.array(fingerprints, np.uint64), 3)
        for pair in zip(*batch)
    }
    near_pairs = {
        (i, j)
        for j in range(len(fingerprints))
        for i in range(j)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    }
    assert near_pairs <= candidates and len(candidates) < 2 * len(near_pairs)


@pytest.mark.parametrize(
    ("distance", "table_rows"), [(3, 4096), (3, 64), (1, 64), (0, 64)]
)
def test_clusters_match_brute_force_regardless_of_bucket_splitting(
    spark, distance, table_rows
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_local_dataframe(
        spark,
        "fingerprint long",
        np.array(fingerprints, np.uint64).view(np.int64)[:, None].tolist(),
    )
    expected = {
        group
        for group in brute_force.group_near_duplicates(fingerprints, distance).values()
        if len(group) > 1
    }
    assert (
        partition(cluster_fingerprints(fingerprints_df, distance, table_rows).collect())
        == expected
    )


def test_connected_components_contracts_chains_and_stars_above_task_edge_limit(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, 501 + n) for n in range(200)]
        + [(901, 900), (900, 901)]
    )
    edges_df = create_local_dataframe(
        spark, "a long, b long", [*edges, (950, 950), (None, 3)]
    )
    expected = set(
        brute_force.groups({node for edge in edges for node in edge}, edges).values()
    )
    assert (
        partition(connected_components(edges_df, task_edges=20).collect()) == expected
    )


@pytest.mark.parametrize("filter_words", [1, small_tables.FILTER_WORDS])
def test_saturated_id_filter_does_not_drop_unique_documents(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(small_tables, "FILTER_WORDS", filter_words)
    rows = [(n, generate_prose(n if n % 3 else 0, 30)) for n in range(1200)]
    actual = to_multiset(drop_near_duplicates(documents(spark, rows)), "doc_id", "text")
    assert actual == Counter(row for row in rows if row[0] % 3 or row[0] == 0)


def test_drop_near_duplicates_retains_one_unchanged_row_per_cluster(spark):
    input_df = documents(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(input_df)
    rows = to_multiset(deduped_df)
    assert deduped_df.columns == input_df.columns and rows <= to_multiset(input_df)
    ids = Counter(row[0] for row in rows.elements())
    assert ids == Counter(
        doc_id
        for doc_id, _, _, is_kept in brute_force.find_near_duplicates(
            make_edge_case_rows()
        )
        if is_kept
    )
    assert 22 in ids and 23 not in ids
