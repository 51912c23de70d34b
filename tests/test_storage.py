from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from linepulse.sources import batch_tables
from linepulse.sources.batch_tables import BatchLog, KeyedTable
from linepulse.sources.formats import read_csv, read_records, write_csv, write_records
from linepulse.sources.tables import MissingColumnsError, read_table
from linepulse.toolkit import files, small_tables
from linepulse.toolkit.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    working_tables,
)
from linepulse.toolkit.small_tables import (
    broadcast_if_small,
    create_local_dataframe,
    prefilter_by_keys,
    split_by_keys,
)
from tests.building import START, frame, write_table
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    "",
    None,
    " a ",
    "a,b",
    'a"b',
    '""',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    "#x",
    "null",
    "é",
]
KEY_VALUE_SCHEMA = "key STRING, value INT"


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(),
            st.none() | st.floats(),
            st.none() | st.datetimes(START),
        ),
        min_size=20,
    )
)
@example([(text, None, None) for text in EDGE_CASE_TEXTS])
def test_csv_and_json_round_trip(spark, tmp_path_factory, rows):
    output_dir = tmp_path_factory.mktemp("formats")
    df = create_local_dataframe(
        spark, "text STRING, number DOUBLE, time TIMESTAMP_NTZ", rows
    )
    write_csv(df, f"{output_dir}/csv")
    assert_same_rows(read_csv(spark, f"{output_dir}/csv", df.schema).collect(), rows)
    assert_same_rows(write_records(df, f"{output_dir}/json").collect(), rows)


def test_read_csv_rejects_header_mismatch(spark, output):
    write_csv(create_local_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]), output)
    with pytest.raises(Exception, match="header"):
        read_csv(spark, output, "value STRING, key INT").collect()


def test_read_records_accepts_json_array(spark, tmp_path):
    (tmp_path / "all.json").write_text(
        '[\n {"key": "é", "value": 1},\n {"key": "b"}\n]', "utf-8"
    )
    assert_same_rows(
        read_records(spark, str(tmp_path), KEY_VALUE_SCHEMA, arrays=True).collect(),
        [("é", 1), ("b", None)],
    )


def test_batch_log_ignores_replayed_and_uncommitted_batches(spark, output):
    log = BatchLog(spark, output, KEY_VALUE_SCHEMA)
    assert log.read().collect() == []
    log.append(create_local_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]), 0)
    log.append(create_local_dataframe(spark, KEY_VALUE_SCHEMA, [("again", 1)]), 0)
    create_local_dataframe(
        spark, KEY_VALUE_SCHEMA, [("half written", 2)]
    ).write.parquet(f"{output}/000000000001")
    assert_same_rows(log.read().collect(), [("a", 1)])
    log.append(
        create_local_dataframe(spark, KEY_VALUE_SCHEMA, [("b", 2)]), log.next_batch()
    )
    assert_same_rows(log.read().collect(), [("a", 1), ("b", 2)])


def test_compaction_preserves_upserts(spark, output, monkeypatch):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_BASE", 3)
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for batch_id in range(7):
        changes = {f"new {batch_id}": batch_id, f"old {batch_id % 2}": batch_id}
        table.upsert(
            create_local_dataframe(spark, KEY_VALUE_SCHEMA, changes.items()), batch_id
        )
        expected |= changes
    assert dict(table.read().collect()) == expected
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    assert dict(
        table.read(
            only=create_local_dataframe(spark, "key STRING", [("old 1",)])
        ).collect()
    ) == {"old 1": 5}


def test_precedence_columns_override_write_order(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], precedence=["value"])
    for batch_id, value in enumerate([5, 9, 7]):
        table.upsert(
            create_local_dataframe(spark, KEY_VALUE_SCHEMA, [("a", value)]), batch_id
        )
    assert dict(table.read().collect()) == {"a": 9}


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_local_session_creates_checkpoint_dir_only_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=context
            )
        )
        == "/shared"
    )
    assert checkpoint_dirs == [None]
    assert Path(
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()


def test_create_temp_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_folder(spark, str(tmp_path))


def test_only_tables_within_row_limit_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(small_tables, "BROADCAST_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert broadcast_if_small(large_df) is large_df
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(small_df).collect() == small_df.collect()


def test_wide_rows_over_byte_limit_are_not_collected_or_broadcast(spark, monkeypatch):
    pin_results, original_pin = [], small_tables.pin
    monkeypatch.setattr(
        small_tables,
        "pin",
        lambda df: pin_results.append(original_pin(df)) or pin_results[-1],
    )
    monkeypatch.setattr(small_tables, "BROADCAST_BYTES", 100_000)
    wide_df = spark.range(0, 20, numPartitions=10).selectExpr(
        "id", "array(repeat(string(id), 10000)) AS notes"
    )
    assert broadcast_if_small(wide_df) is wide_df
    assert sum(pinned.values.nbytes for pinned in pin_results) < 1000


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None)], [("a", 1), ("a", 1), (None, 2)], [("a" * 9999, 1), ("b", 2)]],
)
def test_broadcast_preserves_null_duplicate_and_wide_rows(spark, rows):
    input_df = create_local_dataframe(spark, KEY_VALUE_SCHEMA, rows)
    broadcast_df = broadcast_if_small(input_df)
    assert broadcast_df is not input_df and broadcast_df.dtypes == input_df.dtypes
    assert_same_rows(broadcast_df.collect(), rows)


@pytest.mark.parametrize(
    "entries", [None, [], [{"tags": ["a" * 9999]}]], ids=["null", "empty", "wide"]
)
def test_broadcast_preserves_nested_arrays(spark, checked_fetches, entries):
    input_df = create_local_dataframe(
        spark, "entries ARRAY<STRUCT<tags: ARRAY<STRING>>>", [(entries,)]
    )
    broadcast_df = broadcast_if_small(input_df)
    assert broadcast_df is not input_df and broadcast_df.collect() == input_df.collect()


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_files = materialize(spark.range(3)).inputFiles()
    with working_tables(spark) as materialize_working_table:
        working_files = materialize_working_table(spark.range(3)).inputFiles()
    assert unscoped_df.count() == 3 and not any(
        files.exists(spark, path) for path in scratch_files + working_files
    )


@pytest.mark.parametrize(
    ("words", "most"), [(1, 5000), (small_tables.FILTER_WORDS, 510)]
)
def test_key_prefilter_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr(small_tables, "FILTER_WORDS", words)
    candidate_ids = [
        row.id
        for row in prefilter_by_keys(
            spark.range(5000), spark.range(0, 5000, 10), "id"
        ).collect()
    ]
    assert set(range(0, 5000, 10)) <= set(candidate_ids) and len(candidate_ids) <= most


@pytest.mark.parametrize("wanted", ["false", "key IS NULL OR key < 10"])
def test_split_by_keys_assigns_each_row_to_exactly_one_output(spark, wanted):
    df = spark.range(1000).selectExpr("id", "nullif(id % 100, 99) AS key")
    candidate_rows, unmatched_rows = (
        split_df.collect() for split_df in split_by_keys(df, df.filter(wanted), "key")
    )
    assert_same_rows(candidate_rows + unmatched_rows, df.collect())
    assert (
        set(df.filter(wanted).collect()) <= set(candidate_rows)
        and len(unmatched_rows) > 850
    )


def test_read_table_keeps_only_common_and_partition_columns(spark, tmp_path, data):
    df = frame(spark, "fibre_readings", [{"reading_id": 1, "city": "Brô, Nord"}])
    df.write.partitionBy("city").parquet(f"{tmp_path}/fibre_readings.parquet")
    assert (
        read_table(spark, str(tmp_path), "fibre_readings").first().city == "Brô, Nord"
    )
    write_table(data, "fibre_readings", [])
    df.drop("vendor").write.mode("append").parquet(f"{data}/fibre_readings.parquet")
    assert (
        read_table(spark, data, "fibre_readings").columns == df.drop("vendor").columns
    )


@pytest.mark.parametrize("mounted", [False, True])
def test_read_table_detects_column_missing_from_one_of_many_files(
    spark, tmp_path, mounted
):
    partition_dir = tmp_path / "fibre_readings.parquet" / "city=Le Port"
    root = str(tmp_path)
    partition_dir.mkdir(parents=True)
    if mounted:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.many.link./tables", tmp_path.as_uri()
        )
        root = "viewfs://many/tables"
    complete_table = pa.table({"reading_id": [1], "RX_power_dbm": [-20.0]})
    for part in range(200):
        pq.write_table(complete_table, partition_dir / f"part-{part}.parquet")
    df = read_table(spark, root, "fibre_readings", require=["rx_power_dbm", "city"])
    pq.write_table(
        complete_table.drop_columns("RX_power_dbm"),
        partition_dir / Path(df.inputFiles()[1]).name,
    )
    assert read_table(spark, root, "fibre_readings").columns == ["reading_id", "city"]
    with pytest.raises(MissingColumnsError, match="rx_power_dbm"):
        read_table(spark, root, "fibre_readings", require=["rx_power_dbm"])
