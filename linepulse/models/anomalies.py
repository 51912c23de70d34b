"""Unsupervised anomaly scoring of devices relative to the rest of the fleet.

Uses the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Each feature is binned, a bin's surprisal
is the log ratio of the feature's largest bin count to its own, and surprisals are summed per device. Only counts are
needed, so the model is fitted on the whole fleet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, ln, log2, signum, struct, xxhash64

from linepulse.operators.gateways import SAMPLE_ORDER
from linepulse.toolkit.frames import keep_last
from linepulse.toolkit.small_tables import broadcast_if_small

# Total surprisal, in nats, that maps to an anomaly score of 0.5.
SURPRISAL_MIDPOINT = 6.0


def latest_behaviour(counters_df: DataFrame) -> DataFrame:
    """Return each device's uptime, traffic rates, firmware and model from its latest complete sample."""
    metric_cols = ["uptime_s", "bytes_received", "bytes_sent"]
    complete_df = counters_df.filter("uptime_s > 0").dropna(
        subset=["device_id", "measured_at", *metric_cols]
    )
    projected_df = complete_df.select(
        "device_id", *SAMPLE_ORDER, *metric_cols, "product_class", "software_version"
    )
    return keep_last(projected_df, ["device_id"], struct(*SAMPLE_ORDER)).selectExpr(
        "device_id",
        "product_class",
        "software_version",
        "uptime_s",
        "bytes_received / uptime_s AS receive_rate",
        "bytes_sent / uptime_s AS send_rate",
    )


def _feature_bins() -> dict[str, Column]:
    """Return each feature's bin expression. Numeric features use log-scale bins; a null category gets its own bin."""

    def signed_log2(col_name: str) -> Column:
        return signum(col_name) * log2(1 + F.abs(col(col_name).cast("double")))

    return {
        "uptime": floor(signed_log2("uptime_s") / 2),
        "received": floor(signed_log2("receive_rate")),
        "sent": floor(signed_log2("send_rate")),
        "balance": floor(signed_log2("send_rate") - signed_log2("receive_rate")),
        "model": xxhash64("product_class"),
        "firmware": xxhash64("software_version"),
    }


def anomaly_scores(devices_df: DataFrame) -> DataFrame:
    """Compute each device's ``anomaly_score``, from 0 to 1, from materialised :func:`latest_behaviour` output."""
    output_cols = ["device_id", "product_class", "receive_rate", "send_rate"]
    feature_bins = _feature_bins()
    binned_df = devices_df.withColumns(feature_bins).unpivot(
        output_cols, list(feature_bins), "trait", "bin"
    )
    bin_counts_df = binned_df.groupBy("trait", "bin").count()
    max_counts_df = bin_counts_df.groupBy("trait").agg(F.max("count").alias("fullest"))
    # Cast to decimal so that the sum does not depend on aggregation order.
    surprisal = ln(col("fullest") / col("count")).cast("decimal(8,6)").alias("surprise")
    surprisals_df = broadcast_if_small(
        bin_counts_df.join(max_counts_df, "trait").select("trait", "bin", surprisal)
    )
    total_surprisal = F.sum("surprise").cast("double")
    return (
        binned_df.join(surprisals_df, ["trait", "bin"])
        .groupBy(*output_cols)
        .agg(
            (total_surprisal / (total_surprisal + SURPRISAL_MIDPOINT)).alias(
                "anomaly_score"
            )
        )
    )
