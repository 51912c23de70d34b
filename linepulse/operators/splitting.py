"""Deterministic train/test splits with exact sizes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from linepulse.families import SEED, Family
from linepulse.toolkit.scratch import materialize
from linepulse.toolkit.timeline import Timeline, aggregate_over_key, preceding

TEST_SPLIT_DIVISOR = 5


def compute_class_split_sizes(devices: DataFrame) -> DataFrame:
    """Compute the device count, split sizes and balanced training class weight per ``family`` and ``health_score``.

    The test set is a fifth of each family, rounded up, allocated to classes by the largest remainder method with
    ties going to the lower class. The allocation uses integer arithmetic to avoid rounding errors.
    """
    family_window = Window.partitionBy("family")
    class_counts = devices.groupBy("family", "health_score").agg(
        count("*").alias("devices")
    )
    allocations = (
        class_counts.withColumn("fleet", F.sum("devices").over(family_window))
        .withColumn(
            "seats",
            expr(f"(fleet + {TEST_SPLIT_DIVISOR - 1}) div {TEST_SPLIT_DIVISOR}"),
        )
        .withColumn("claim", expr("cast(devices AS DECIMAL(19)) * seats"))
        .withColumn("whole", expr("claim div fleet"))
    )
    remainder_rank = row_number().over(
        family_window.orderBy(expr("claim % fleet").desc(), "health_score")
    )
    rounds_up = remainder_rank <= col("seats") - F.sum("whole").over(family_window)
    n_train = col("train_devices")
    return (
        allocations.withColumn("test_devices", col("whole") + rounds_up.cast("int"))
        .withColumn("train_devices", col("devices") - col("test_devices"))
        .withColumn(
            "weight",
            try_divide(
                F.sum(n_train).over(family_window),
                count_if(n_train > 0).over(family_window) * n_train,
            ),
        )
        .select(
            "family",
            "health_score",
            "devices",
            "test_devices",
            "train_devices",
            "weight",
        )
    )


def _lot(seed: int) -> Column:
    """Return a pseudorandom sort key that depends only on the device id and the seed."""
    return xxhash64(lit(seed), "device_id").alias("_lot")


def stratify(devices: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``class_test_size`` and ``data_split`` to labelled devices, using :func:`compute_class_split_sizes`.

    ``devices`` is scanned more than once, so it should be materialized.
    """
    class_keys = ["family", "health_score"]
    test_sizes = compute_class_split_sizes(devices).select(
        *class_keys, col("test_devices").alias("class_test_size")
    )
    hash_ordered = Timeline.of(
        devices.select("*", _lot(seed)), class_keys, ["_lot", "device_id"]
    )
    # Safe to broadcast: one test size per family and health class, six rows at most.
    ranked = (
        hash_ordered.accumulate(_ahead=preceding("sum", lit(1)))
        .rows()
        .join(broadcast(test_sizes), class_keys)
    )
    data_split = when(col("_ahead") < col("class_test_size"), "test").otherwise("train")
    return ranked.select(
        *devices.columns, "class_test_size", data_split.alias("data_split")
    )


def split_train_test(df: DataFrame, family: Family, seed: int = SEED) -> DataFrame:
    """Materialize a family's rows and add ``family`` and ``data_split`` (``test`` for a fifth of devices, rounded up).

    Only the ids are ranked to find the test set cutoff. The full rows are then compared with it without a shuffle.
    """
    materialized = materialize(df.select(lit(family.name).alias("family"), "*"))
    sort_keys = materialized.select("family", _lot(seed), "device_id")
    hash_ordered = Timeline.of(
        sort_keys, ["family"], ["_lot", "device_id"], distinct=True
    )
    ranked = hash_ordered.accumulate(
        ahead=preceding("sum", lit(1)), devices=aggregate_over_key("sum", lit(1))
    ).rows()
    test_devices = ranked.filter(col("ahead") * TEST_SPLIT_DIVISOR < col("devices"))
    cutoff_hash, cutoff_id = test_devices.agg(
        F.max(struct("_lot", "device_id"))
    ).first()[0] or (0, "")
    cutoff = struct(
        lit(cutoff_hash).cast("long").alias("_lot"), lit(cutoff_id).alias("device_id")
    )
    return materialized.withColumn(
        "data_split",
        when(struct(_lot(seed), "device_id") <= cutoff, "test").otherwise("train"),
    )
