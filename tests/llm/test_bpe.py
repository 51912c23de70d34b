import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from linepulse.llm.bpe import BYTES, BytePairCodec, PrefixTable, Vocabulary
from linepulse.toolkit.small_tables import create_local_dataframe
from tests.llm.brute_force import rank_encoder, ranks

FRAGMENTS = [
    *" \n\t\r'.-_0é漢😀\x1c\x7f\x85\xa0 　́²",
    " ",
    "  ",
    "'ll",
    "'s",
    "a",
    "re",
    "the",
    "12",
    "ing",
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@cache
def encoder(name="byte_bpe_50k.tiktoken"):
    return Vocabulary(ranks(name)).encoder


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(texts | st.text(st.characters(max_codepoint=0x7FF)), max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(name, batch):
    ids = encoder(name).encode([text.encode() for text in batch])
    assert ids.to_pylist() == [rank_encoder(name)(text) for text in batch]
    assert encoder(name).vocabulary.decode(ids).to_pylist() == [
        text.encode() for text in batch
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts, texts, texts, texts)
def test_incremental_edit_matches_full_reencoding(prefix, old, new, suffix):
    start = len(prefix.encode())
    stop = len((prefix + old).encode())
    edited_ids = encoder().edit(
        rank_encoder()(prefix + old + suffix), start, stop, new.encode()
    )
    assert edited_ids == rank_encoder()(prefix + new + suffix)


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_full_merge_even_with_out_of_order_ranks(seed):
    rng = random.Random(seed)
    tokens = list(
        dict.fromkeys(
            bytes(rng.choices(b"abc", k=rng.randint(2, 4))) for _ in range(30)
        )
    )
    tokens = sorted(tokens, key=len) if seed % 2 else tokens
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(BYTES + tokens)})
    table = PrefixTable(vocabulary.encoder)
    for _ in range(60):
        table.append(bytes(rng.choices(b"abc", k=2)))
        start = rng.randrange(len(table.data))
        table.replace(
            start,
            start + rng.randrange(2),
            bytes(rng.choices(b"abc", k=rng.randrange(3))),
        )
        assert [
            vocabulary.tokens[token_id] for token_id in table.ids()
        ] == vocabulary.merge(table.data)


def test_edit_in_long_pretoken_recomputes_only_nearby_entries(monkeypatch):
    table, step_calls = PrefixTable(encoder()), []
    table.append(bytes(random.Random(0).choices(b"etaoinshr", k=20_000)))
    original_step = encoder().step
    monkeypatch.setattr(
        encoder(), "step", lambda *args: step_calls.append(args) or original_step(*args)
    )
    table.replace(100, 103, b"changed")
    assert table.ids() == rank_encoder()(table.data.decode()) and len(step_calls) < 500


def test_column_functions_handle_nulls_appends_edits_and_invalid_utf8(spark):
    codec = BytePairCodec(spark, "byte_bpe_50k.tiktoken")
    # The last row deliberately contains invalid UTF-8.
    input_df = create_local_dataframe(
        spark,
        "data binary, more string",
        [(b"Hello wor", "ld!"), (None, "new"), (b"abc \xff", None)],
    )
    encoded_df = input_df.withColumn("ids", codec.encode(col("data").cast("string")))
    ids = col("ids")
    result_columns = [
        codec.decode(ids),
        codec.append(ids, col("more")),
        codec.edit(ids, lit(0), lit(1), lit("J")),
    ]
    assert [tuple(row) for row in encoded_df.select(result_columns).collect()] == [
        (b"Hello wor", rank_encoder()("Hello world!"), rank_encoder()("Jello wor")),
        (b"", rank_encoder()("new"), rank_encoder()("J")),
        ("abc �".encode(), rank_encoder()("abc �"), rank_encoder()("Jbc �")),
    ]
    null_ids_df = create_local_dataframe(
        spark, "ids array<int>", [(None,), ([None, ranks()[b"a"]],)]
    )
    assert [row[0] for row in null_ids_df.select(codec.decode(ids)).collect()] == [
        b"",
        b"a",
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
