"""Tests for corpus builds: resuming after failure, idempotent reruns and changed input."""

from pathlib import Path

import pytest
from pyspark import SparkContext

import corpus_pipeline
from linepulse.llm.workers import prepare_workers
from linepulse.toolkit import files
from linepulse.toolkit.scratch import scratch_scope
from tests.llm.corpora import to_multiset, write_corpus


@pytest.fixture
def calls(monkeypatch):
    """Stub the pipeline with three stages that each drop one doc_id, and return their call log."""
    call_log = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            call_log.append(doc_id)
            return docs_df.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    return call_log


def get_retained_doc_ids(spark, input_dir, output_dir):
    *_, final_path = corpus_pipeline.build_corpus(spark, input_dir, output_dir).values()
    return sorted(row.doc_id for row in spark.read.parquet(final_path).collect())


def test_interrupted_build_resumes_from_uncommitted_stage(
    spark, data, output, monkeypatch, calls
):
    write_corpus(data, [(doc_id, "text") for doc_id in range(5)])
    original_commit = files.commit

    def fail_on_second_stage(session, path):
        if len(calls) == 2:
            raise OSError("stopped by the test")
        original_commit(session, path)

    monkeypatch.setattr(files, "commit", fail_on_second_stage)
    with pytest.raises(OSError, match="stopped by the test"):
        get_retained_doc_ids(spark, data, output)
    written_paths = set(Path(output).rglob("*"))
    assert (
        get_retained_doc_ids(spark, data, output)
        == get_retained_doc_ids(spark, data, output)
        == [3, 4]
    )
    assert calls == [0, 1, 1, 2] and written_paths <= set(Path(output).rglob("*"))


def test_changed_input_triggers_full_rebuild(spark, data, output, calls):
    assert get_retained_doc_ids(spark, write_corpus(data, [(0, "text")]), output) == []
    assert get_retained_doc_ids(
        spark, write_corpus(data, [(0, "text"), (7, "more")]), output
    ) == [7]
    assert calls == [0, 1, 2] * 2


def test_cli_output_matches_direct_run(spark, tiny_fleet, output, capsys):
    corpus_pipeline.main(["--input", tiny_fleet, "--output", output])
    names, counts, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    stored_df = spark.read.parquet(paths[-1])
    expected_df = corpus_pipeline.run(spark, tiny_fleet)
    assert (
        list(names) == list(dict(corpus_pipeline.STAGES))
        and int(counts[-1]) == stored_df.count() > 0
    )
    assert to_multiset(stored_df, "doc_id", "ids_sha256") == to_multiset(
        expected_df, "doc_id", "ids_sha256"
    )


def test_executor_py_files_survive_scratch_cleanup(spark, monkeypatch):
    py_files = []
    monkeypatch.setattr(SparkContext, "listFiles", [])
    monkeypatch.setattr(SparkContext, "addPyFile", py_files.append)
    with scratch_scope(spark):
        prepare_workers(spark)
    assert [files.exists(spark, path) for path in py_files] == [True]
