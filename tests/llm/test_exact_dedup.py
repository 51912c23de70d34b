from collections import Counter

import pytest
from pyspark.sql.functions import col

from linepulse.llm import exact_dedup
from linepulse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, to_multiset, documents


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    rows = [(2, "a b"), (1, "a\t\n b"), (3, " a b"), (4, "A b"), (6, None), (5, "")]
    assert sorted(
        to_multiset(
            find_exact_duplicates(documents(spark, rows)),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
        )
    ) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
    ]


@pytest.mark.parametrize("filter_words", [1, exact_dedup.FILTER_WORDS])
def test_finds_duplicate_groups_of_any_size_regardless_of_filter_saturation(
    spark, filter_words
):
    group_sizes = [*range(1, 35), 256, 4096]
    rows = make_edge_case_rows() + [
        (1000 + 5000 * size + i, f"text {size}")
        for size in group_sizes
        for i in range(size)
    ]
    assert to_multiset(
        find_exact_duplicates(documents(spark, rows), filter_words)
    ) == brute_force.copies(rows)


def test_candidate_filter_has_low_false_positive_rate(spark):
    digests_df = spark.range(20_000).select(
        exact_dedup._digest(col("id").cast("string")).alias("digest")
    )
    unique_df, candidates_df = exact_dedup._split_unique_and_candidates(
        digests_df, 20_000, exact_dedup.FILTER_WORDS
    )
    assert candidates_df.count() == 20_000 - unique_df.count() < 800


def test_drop_exact_duplicates_returns_retained_rows_unchanged(spark):
    input_df = documents(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(input_df)
    rows = to_multiset(deduped_df)
    assert deduped_df.columns == input_df.columns and rows <= to_multiset(input_df)
    assert Counter(row[0] for row in rows.elements()) == Counter(
        doc_id
        for doc_id, _, _, is_kept, _ in brute_force.copies(make_edge_case_rows())
        if is_kept
    )
