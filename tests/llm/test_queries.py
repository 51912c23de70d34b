"""Tests for the corpus jobs and pipeline on typical, edge-case and empty corpora."""

import re
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from linepulse.llm import queries, queries_sql
from linepulse.llm.__main__ import main
from linepulse.toolkit.scratch import materialize
from tests.llm import brute_force
from tests.llm.brute_force import packed, sha256
from tests.llm.corpora import make_edge_case_rows, to_multiset, read_rows, write_corpus
from tests.llm.test_decontamination import ITEMS
from tests.llm.test_sharding import assert_balanced_shards


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def corpus(request, tiny_fleet, tmp_path_factory):
    if request.param == "ordinary":
        return tiny_fleet
    labels = [
        (3, 1, 0),
        (3, 1, 0),
        (4, 1, 0),
        (6, 1, 1),
        (10, 0, 1),
        (16, 0, None),
        (22, 1, 0),
        (None, 1, 1),
    ]
    tables = (
        (make_edge_case_rows(), labels, ITEMS) if request.param == "awkward" else ([],)
    )
    return write_corpus(tmp_path_factory.mktemp(request.param), *tables)


def texts(corpus_dir):
    return read_rows(corpus_dir, "documents", "doc_id", "text")


def items(corpus_dir):
    return read_rows(corpus_dir, "benchmark", "item_id", "text")


def run_reference_sql(corpus_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return Counter(connection.sql(query).fetchall())


def test_exact_dedup(spark, corpus):
    actual = to_multiset(queries.exact_dedup(spark, corpus))
    assert (
        actual
        == brute_force.copies(texts(corpus))
        == run_reference_sql(corpus, queries_sql.EXACT_DEDUP)
    )


def test_substring_dedup(spark, corpus):
    actual = to_multiset(queries.substring_dedup(spark, corpus))
    assert (
        actual
        == brute_force.remove_repeated_spans(texts(corpus))
        == run_reference_sql(corpus, queries_sql.SUBSTRING_DEDUP)
    )


def test_licence_scan(spark, corpus):
    actual = to_multiset(
        queries.licence_scan(spark, corpus).selectExpr("doc_id", "licence IS NOT NULL")
    )
    notice_pattern = re.compile("(?i)licensed under|released under|rights reserved")
    assert actual == Counter(
        (doc_id, bool(notice_pattern.search(text or "")))
        for doc_id, text in texts(corpus)
    )


def test_benchmark_decontamination(spark, corpus):
    actual = to_multiset(queries.benchmark_decontamination(spark, corpus))
    assert actual == brute_force.compute_contamination(texts(corpus), items(corpus))


def test_balanced_sharding(spark, corpus):
    rows = queries.balanced_sharding(spark, corpus).collect()
    assert_balanced_shards(rows, 16)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts(corpus)]
    assert Counter(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    )


def test_token_files(spark, corpus):
    rows = sorted(
        queries.token_files(spark, corpus).collect(), key=lambda row: row.start
    )
    encoded = [
        (doc_id, [*brute_force.json_encoder()(text), 2])
        for doc_id, text in brute_force.sort_by_id(texts(corpus))
    ]
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in encoded]
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows),
    ][:-1]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == Counter((doc_id, len(ids), zlib.crc32(packed(ids))) for doc_id, ids in encoded)


def test_bpe_round_trip(spark, corpus):
    encoded = [
        (doc_id, text or "", brute_force.rank_encoder()(text or ""))
        for doc_id, text in texts(corpus)
    ]
    assert to_multiset(queries.bpe_round_trip(spark, corpus)) == Counter(
        (doc_id, len(ids), sha256(packed(ids)), sha256(text))
        for doc_id, text, ids in encoded
    )


def test_simhash_dedup(spark, corpus):
    actual = to_multiset(
        queries.simhash_dedup(spark, corpus),
        "doc_id",
        "fingerprint",
        "component_id",
        "kept",
    )
    assert actual == brute_force.find_near_duplicates(texts(corpus))


CLASSIFIERS = [
    (queries.quality_scores, "quality", 5, 0, 0.3),
    (queries.toxicity_scores, "toxic", 3, 1, 0.7),
]


@pytest.mark.parametrize(
    ("job", "label", "folds", "held_out", "threshold"), CLASSIFIERS
)
def test_scores_every_document(spark, corpus, job, label, folds, held_out, threshold):
    rows = job(spark, corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in texts(corpus)
    )
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == (
            row.doc_id is not None
            and zlib.crc32(str(row.doc_id).encode()) % folds == held_out
        )


@pytest.mark.parametrize(("job", "label"), [config[:2] for config in CLASSIFIERS])
def test_predicts_held_out_labels_without_leakage(spark, fleet, data, job, label):
    rows = job(spark, fleet).collect()
    true_labels = dict(read_rows(fleet, "labels", "doc_id", label))
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.9 * confusion_matrix.total()
    )
    assert (
        confusion_matrix[0, 0] > confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    flipped_labels = [
        (doc_id, *[value ^ (doc_id in held_out_ids)] * 2)
        for doc_id, value in true_labels.items()
    ]
    rerun_rows = job(
        spark, write_corpus(data, texts(fleet)[::-1], flipped_labels)
    ).collect()
    assert {row.doc_id: row.score for row in rerun_rows} == pytest.approx(
        {row.doc_id: row.score for row in rows}
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, corpus):
    high_quality_ids = Counter(
        row.doc_id
        for row in queries.quality_scores(spark, corpus).collect()
        if row.predicted
    )
    reference_stages = [
        lambda rows: high_quality_ids,
        lambda rows: Counter(row[0] for row in brute_force.copies(rows) if row[3]),
        lambda rows: Counter(
            row[0] for row in brute_force.find_near_duplicates(rows) if row[3]
        ),
        lambda rows: Counter(
            row[0]
            for row in brute_force.compute_contamination(rows, items(corpus)).elements()
            if not row[5]
        ),
    ]
    docs_df = queries.read_corpus_table(spark, corpus)
    for (_, stage), reference_stage in zip(
        corpus_pipeline.STAGES[:-1], reference_stages, strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
            filtered_df
        ) <= to_multiset(docs_df)
        assert Counter(row.doc_id for row in filtered_df.collect()) == reference_stage(
            list(to_multiset(docs_df, "doc_id", "text").elements())
        )
        docs_df = filtered_df
    assert Counter(
        (row.doc_id, *row.ids) for row in corpus_pipeline.run(spark, corpus).collect()
    ) == Counter(
        (row.doc_id, *brute_force.rank_encoder()(row.text or ""))
        for row in docs_df.collect()
    )


@pytest.mark.parametrize("job", ["exact_dedup", "token_files"])
def test_cli_writes_job_output(spark, tiny_fleet, output, job):
    main([job, "--input", tiny_fleet, "--output", output])
    assert spark.read.parquet(f"{output}/{job}").count() == len(texts(tiny_fleet))
