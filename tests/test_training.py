import random
import shutil
from pathlib import Path

import pytest

from linepulse.cli import main
from linepulse.families import FIBRE
from linepulse.models.fitting import EmptyTrainingSetError
from linepulse.operators.splitting import split_train_test, stratify
from linepulse.plans import training
from linepulse.toolkit.small_tables import create_local_dataframe
from tests.building import at, by, document, records, report, write_table
from tests.comparing import assert_same_rows
from tests.expectations import (
    accuracy_and_f1,
    assert_decisions,
    assert_device_holdout,
    assert_stratified,
    held_out,
)


def _make_devices(spark, class_sizes, seed=0):
    rows = [
        ("fibre", f"box {label} {i:04d}", label)
        for label, size in enumerate(class_sizes)
        for i in range(size)
    ]
    return create_local_dataframe(
        spark,
        "family STRING, device_id STRING, health_score INT",
        random.Random(seed).sample(rows, len(rows)),
    )


@pytest.fixture(scope="module")
def trained(spark, fleet, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("trained"))
    return (
        output_dir,
        training.fibre_health_training(spark, fleet, output_dir).collect(),
    )


@pytest.mark.parametrize("sizes", [(50, 30, 20), (1, 1, 1), (7, 0, 4), (1,)])
def test_split_sizes_are_exact(spark, sizes):
    assert_stratified(stratify(_make_devices(spark, sizes)).collect())
    assert_device_holdout(
        split_train_test(_make_devices(spark, sizes).drop("family"), FIBRE).collect()
    )


def test_split_is_independent_of_row_order_and_block_size(spark, request):
    baseline_rows = stratify(_make_devices(spark, (400, 90, 13))).collect()
    request.getfixturevalue("small_blocks")
    assert_same_rows(
        stratify(_make_devices(spark, (400, 90, 13), seed=1)).collect(), baseline_rows
    )
    assert (
        25 < sum(row.device_id < "box 0 0200" for row in held_out(baseline_rows)) < 55
    )


def test_train_and_test_splits_are_written_with_features_and_metadata(
    spark, awkward_fleet, output
):
    rows = training.stratified_split(spark, awkward_fleet, output).collect()
    for family in ("fibre", "copper"):
        assert_stratified([row for row in rows if row.family == family])
    assert {*FIBRE.features, "vendor", "city", "data_split"} < set(
        spark.read.parquet(f"{output}/fibre/split").columns
    )


def test_random_forest_is_accurate_on_held_out_devices(trained):
    output_dir, rows = trained
    assert_stratified(rows)
    accuracy, f1 = accuracy_and_f1(
        [(row.health_score, row.predicted) for row in held_out(rows)]
    )
    assert accuracy >= 0.80 and f1 >= 0.75

    summary = document(output_dir, "fibre", "training.json")
    importances = [entry["importance"] for entry in summary["feature_importance"]]
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert (summary["classes"], summary["n_test"], summary["parameters"]["trees"]) == (
        [0, 1, 2],
        len(held_out(rows)),
        100,
    )
    train_pairs = [
        (row.health_score, row.predicted) for row in rows if row.data_split == "train"
    ]
    assert report(output_dir, "fibre_training")["train_accuracy"] == pytest.approx(
        accuracy_and_f1(train_pairs)[0]
    )


def test_reloaded_model_passes_quality_gate_and_publishes_decisions(spark, trained):
    output_dir, original_rows = trained
    rows = training.fibre_gated_scoring(
        spark, "not read again", output_dir, retrain=False, strict=True
    ).collect()
    assert_decisions(rows)
    assert {row.device_id: row.p_critical for row in rows} == {
        row.device_id: row.p_critical for row in original_rows
    }
    assert (
        by(records(output_dir, "fibre", "decisions"), "device_id").keys()
        == by(held_out(rows), "device_id").keys()
    )
    metrics = document(output_dir, "fibre", "metrics.json")
    expected = accuracy_and_f1(
        [(row.health_score, row.predicted) for row in held_out(original_rows)]
    )
    assert (metrics["test"]["accuracy"], metrics["test"]["f1_macro"]) == pytest.approx(
        expected
    )
    assert [entry["vendor"] for entry in metrics["per_vendor"]] == ["QUILMA", "ZORVEK"]


def test_failed_quality_gate_exits_nonzero_and_preserves_existing_decisions(
    spark, awkward_fleet, output
):
    existing_path = Path(output, "fibre", "decisions", "earlier.json")
    existing_path.parent.mkdir(parents=True)
    existing_path.write_text('{"device_id": "earlier"}')
    assert (
        main(["fibre_gated_scoring", "--input", awkward_fleet, "--output", output]) == 1
    )
    assert records(existing_path.parent) == [{"device_id": "earlier"}]
    assert not document(output, "fibre", "metrics.json")["gate_passed"]
    assert "macro_avg" in Path(output, "fibre", "report.txt").read_text()


def test_training_handles_missing_class_and_all_null_features(spark, data):
    readings = [
        {
            "reading_id": id_,
            "device_id": str(id_),
            "measured_at": at(),
            "snr_margin_down_db": 20.0 - id_ % 2 * 10,
            "health_score": id_ % 2,
        }
        for id_ in range(60)
    ]
    write_table(data, "copper_readings", readings)
    rows = training.copper_health_training(spark, data).collect()
    assert all(
        row.p_critical == 0 and row.predicted == row.health_score for row in rows
    )


def test_training_raises_without_valid_labels(spark, data):
    write_table(data, "copper_readings", [{"reading_id": 1, "health_score": 9}])
    with pytest.raises(EmptyTrainingSetError, match="copper"):
        training.copper_gated_scoring(spark, data)


def test_feature_importance(spark, fleet):
    rows = training.feature_importance(spark, fleet).collect()
    rank = {row.feature: row.importance_rank for row in rows}
    assert (
        rank["rx_power_dbm"] < rank["supply_voltage_v"]
        and rank["snr_margin_down_db"] < rank["downstream_max_rate_kbps"]
    )
    assert sum(row.importance for row in rows) == pytest.approx(2) and len(rows) == 9


def test_copper_random_forest_is_accurate_and_passes_quality_gate(spark, fleet, output):
    test_rows = held_out(
        training.copper_health_training(spark, fleet, output).collect()
    )
    accuracy, f1 = accuracy_and_f1(
        [(row.health_score, row.predicted) for row in test_rows]
    )
    assert accuracy >= 0.80 and f1 >= 0.75
    rows = training.copper_gated_scoring(spark, fleet, output).collect()
    assert_decisions(rows)
    assert all(row.gate_passed for row in rows) and len(
        records(output, "copper", "decisions")
    ) == len(test_rows)
