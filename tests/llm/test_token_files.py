from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from linepulse.llm.token_files import TextTokenizer, TokenFiles, write_token_files
from linepulse.llm.wavelet import WaveletMatrix
from tests.llm.brute_force import sort_by_id, json_encoder
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    tokenizer_file,
)
from tests.llm.test_bpe import texts


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("largest", [0, 5, 50_256, 200_000])
def test_wavelet_matrix_queries_match_numpy(size, largest):
    values = np.random.default_rng(size).choice(
        [0, largest // 3, largest // 2, largest], size
    )
    matrix = WaveletMatrix.from_bytes(size, *WaveletMatrix.of(values).to_bytes())
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    queries = np.array([-1, 0, 1, largest // 2, largest, 4 * largest + 4])
    window = values[size // 4 : size // 2]
    assert matrix.count(queries, size // 4, size // 2).tolist() == [
        (window == value).sum() for value in queries
    ]
    for value in queries.tolist():
        assert (
            matrix.positions(value).tolist() == np.flatnonzero(values == value).tolist()
        )


def test_token_files_return_documents_tokens_counts_and_occurrences(spark, output):
    input_df = documents(spark, make_edge_case_rows())
    write_token_files(
        input_df,
        output,
        tokenizer_file("byte_bpe_50k.json"),
        end_id=2,
        shard_tokens=1000,
    )
    store = TokenFiles(spark, output)
    rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in sort_by_id(make_edge_case_rows())
    ]
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *json_encoder()(text), 2) for doc_id, text in make_edge_case_rows()
    )
    stream = [
        (row.start + offset, row.doc_id, offset, token)
        for row in rows
        for offset, token in enumerate(row.ids)
    ]
    assert [position for position, *_ in stream] == list(range(store.n_tokens))

    positions = [0, 999, 1000, 54_321, store.n_tokens - 1]
    assert set(to_multiset(store.tokens_at([-1, *positions, store.n_tokens]))) == {
        (n, stream[n][1], stream[n][3]) for n in positions
    }
    counts = Counter(token for *_, token in stream)
    assert set(to_multiset(store.count([2, 13, 50_256, 99_999]))) == {
        (n, counts[n]) for n in (2, 13, 50_256, 99_999)
    }
    assert set(to_multiset(store.occurrences(13))) == {
        entry[:3] for entry in stream if entry[3] == 13
    }

    shards = list(Path(output, "shards").glob("*.parquet"))
    assert len(shards) == store.shards.count() > 3
    assert max(shard.stat().st_size for shard in shards) < 2 * max(
        len(row.ids) for row in rows
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(input_df, output, "byte_bpe_50k.json", end_id=2)


def test_tokenizer_with_different_pretokenization_encodes_whole_texts():
    tokenizer = TextTokenizer(
        Path(tokenizer_file("word_bpe_49k.json")).read_text("utf-8")
    )
    texts = ["Mixed CASE, it's\nhere", ""]
    assert not tokenizer.splits_by_pattern
    assert tokenizer.encode([text.encode() for text in texts]).to_pylist() == [
        json_encoder("word_bpe_49k.json")(text) for text in texts
    ]


@cache
def byte_level_tokenizer():
    return TextTokenizer(Path(tokenizer_file("byte_bpe_50k.json")).read_text("utf-8"))


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(texts | st.text(), max_size=5))
def test_pretokenized_encoding_matches_whole_text_encoding(batch):
    tokenizer = byte_level_tokenizer()
    tokenizer._memory.known.clear()
    assert tokenizer.splits_by_pattern
    assert tokenizer.encode([text.encode() for text in batch]).to_pylist() == list(
        map(json_encoder(), batch)
    )
