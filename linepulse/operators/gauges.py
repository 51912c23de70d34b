"""Gauge metrics for the monitoring dashboard, in total and broken down by vendor and city."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    format_string,
    grouping,
    inline,
    lit,
    lower,
    map_entries,
    nanvl,
    nullifzero,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from linepulse.families import FAMILIES, FAMILY_NAMES
from linepulse.functions.numbers import first_match, map_lookup
from linepulse.functions.trend import is_urgent
from linepulse.operators.cleaning import label_or_unknown, append_family_placeholders
from linepulse.operators.evaluation import meets_quality_thresholds
from linepulse.operators.promotion import RUN_ORDER
from linepulse.toolkit.frames import keep_last
from linepulse.toolkit.small_tables import add_placeholder_rows

ALL = "ALL"
TOTAL = "total"
DIAGNOSED_TOTAL = "diagnosed_total"
SLOPE_DECIMALS = 4

# Principal-cause buckets and their lowercase keywords. A cause is assigned to the first bucket with a matching keyword.
CAUSE_BUCKETS = {
    "fibre": {
        "perturbation": ("perturbation",),
        "saturation": ("saturation",),
        "attenuation": ("attenuation", "atténuation"),
        "vieillissement": ("vieillissement",),
        "macrobend": ("macrobend",),
        "rupture": ("rupture",),
    },
    "copper": {
        "line_degradation": ("line degradation", "dégradation"),
        "interference": ("interference", "noise"),
        "crosstalk": ("crosstalk",),
        "config": ("config",),
    },
}
OTHER_BUCKET = "other"


def explode_gauges(**values: Column) -> Column:
    """Explode the named values into one (``gauge``, ``gauge_value``) row each."""
    pairs = (
        struct(lit(name).alias("gauge"), value.cast("double").alias("gauge_value"))
        for name, value in values.items()
    )
    return inline(array(*pairs))


def format_exposition_lines(snapshot: DataFrame) -> DataFrame:
    """Render a gauge snapshot in the Prometheus text exposition format: ``name{label="value",...} number``."""

    def format_label(entry: Column) -> Column:
        escaped = replace(
            regexp_replace(entry["value"], r'[\\"]', r"\\$0"), lit("\n"), lit(r"\n")
        )
        return format_string('%s="%s"', entry["key"], escaped)

    labels = array_join(transform(map_entries("labels"), format_label), ",")
    line = format_string("linepulse_%s{%s} %s", "gauge", labels, "value").alias("line")
    return snapshot.filter(col("value").isNotNull()).select(line).orderBy("line")


def aggregate_by_breakdown(
    devices: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Aggregate per family and ``keys`` in one pass: in total, by city and, if it has vendors, by vendor and both."""
    filtered = devices.filter(col("family").isin(*FAMILY_NAMES))
    labelled = filtered.withColumns(
        {name: label_or_unknown(name) for name in ("vendor", "city")}
    )
    grouping_sets = [
        ["family", *dimensions, *keys]
        for dimensions in ([], ["vendor"], ["city"], ["vendor", "city"])
    ]
    by_vendor = grouping("vendor") == 0
    by_city = grouping("city") == 0
    breakdown = first_match(
        [
            (by_vendor & by_city, "city_vendor"),
            (by_vendor, "vendor"),
            (by_city, "city"),
        ],
        TOTAL,
    )
    grouped = labelled.groupingSets(
        grouping_sets, "family", "vendor", "city", *keys
    ).agg(
        breakdown.alias("breakdown"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    families_with_vendors = [family.name for family in FAMILIES if family.has_vendors]
    applicable_groups = grouped.filter(
        col("family").isin(families_with_vendors) | col("vendor").isNull()
    )
    return applicable_groups.fillna(ALL, ["vendor", "city"]).select(
        "family", "breakdown", "vendor", "city", *keys, *aggregates
    )


def count_devices(
    devices: DataFrame, state_col: str, required_states: Iterable[str] = ()
) -> DataFrame:
    """Count devices by ``state_col`` in every breakdown. Totals include ``required_states`` even with a count of 0."""
    placeholders = [(name, state) for name in FAMILY_NAMES for state in required_states]
    if placeholders:
        devices = add_placeholder_rows(devices, ["family", state_col], placeholders)
    counts = aggregate_by_breakdown(devices, [state_col], devices=count("device_id"))
    return counts.filter((col("devices") > 0) | (col("breakdown") == TOTAL))


def urgency_and_slope_aggregates() -> dict[str, Column]:
    """Return aggregates for the urgent device count and mean slope. Slopes are first rounded to published precision."""
    return {
        "urgent_devices": count_if(is_urgent(col("remaining"))),
        "avg_slope": avg(bround("slope", SLOPE_DECIMALS)),
    }


def compute_trend_gauges(trends: DataFrame) -> DataFrame:
    """Compute :func:`urgency_and_slope_aggregates` per breakdown. Empty gauges are omitted, but totals default to 0."""
    grouped = aggregate_by_breakdown(
        append_family_placeholders(trends), [], **urgency_and_slope_aggregates()
    )
    default_value = when(col("breakdown") == TOTAL, 0)
    gauges = explode_gauges(
        urgent_devices=coalesce(nullifzero("urgent_devices"), default_value),
        avg_slope=when(
            col("breakdown") != "city_vendor", coalesce("avg_slope", default_value)
        ),
    )
    non_null_gauges = grouped.select("*", gauges).filter(col("gauge_value").isNotNull())
    return non_null_gauges.select(
        "family", "gauge", "breakdown", "vendor", "city", "gauge_value"
    )


def count_cause_buckets(diagnoses: DataFrame) -> DataFrame:
    """Count devices per family and ``principal_cause`` bucket. Devices with a null cause count only in the total."""
    cause = col("cause")

    def match_bucket(buckets: dict[str, tuple[str, ...]]) -> Column:
        cases = (
            (cause.contains(keyword), name)
            for name, keywords in buckets.items()
            for keyword in keywords
        )
        return first_match(cases, when(cause.isNotNull(), OTHER_BUCKET))

    bucket = map_lookup(
        "family",
        {name: match_bucket(buckets) for name, buckets in CAUSE_BUCKETS.items()},
    )
    device_buckets = (
        diagnoses.filter(col("family").isin(*FAMILY_NAMES))
        .select("family", "device_id", lower("principal_cause").alias("cause"))
        .select(
            "family",
            "device_id",
            explode(array(bucket, lit(DIAGNOSED_TOTAL))).alias("bucket"),
        )
        .filter(col("bucket").isNotNull())
    )
    placeholders = [
        (name, bucket_name)
        for name, buckets in CAUSE_BUCKETS.items()
        for bucket_name in (*buckets, OTHER_BUCKET, DIAGNOSED_TOTAL)
    ]
    with_placeholders = add_placeholder_rows(
        device_buckets, ["family", "bucket"], placeholders
    )
    return with_placeholders.groupBy("family", "bucket").agg(
        count("device_id").alias("devices")
    )


def get_latest_metrics(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest run with non-null ``metrics`` for each combination of ``keys``."""
    runs_with_metrics = runs.filter(col("metrics").isNotNull()).select(
        *keys, *RUN_ORDER, "metrics"
    )
    return keep_last(runs_with_metrics, keys, struct(*RUN_ORDER))


def compute_model_gauges(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quality gauges from the latest run with metrics, for vendor ``ALL`` and for each vendor in that run."""
    metrics = col("metrics")

    def build_gauge(name: str, vendor: Column | str, value: Column) -> Column:
        return struct(
            lit(name).alias("gauge"),
            lit(vendor).alias("vendor"),
            value.cast("double").alias("gauge_value"),
        )

    def metric_or_null(name: str) -> Column:
        return nanvl(metrics[name], lit(None))

    def build_vendor_gauges(vendor: Column) -> Column:
        entry = element_at(
            F.filter(metrics["per_vendor"], lambda x: x["vendor"] == vendor), -1
        )
        return array(
            build_gauge("accuracy_by_vendor", vendor, entry["accuracy"]),
            build_gauge("f1_by_vendor", vendor, entry["f1_macro"]),
        )

    overall_gauges = array(
        *(
            build_gauge(name, ALL, metrics[name])
            for name in ("accuracy", "f1_macro", "train_test_gap", "degraded_recall")
        ),
        build_gauge(
            "retraining_trigger",
            ALL,
            coalesce(metrics["trigger_retraining"], lit(False)),
        ),
        build_gauge(
            "gatekeeping",
            ALL,
            meets_quality_thresholds(
                metric_or_null("accuracy"), metric_or_null("f1_macro")
            ),
        ),
    )
    vendors = array_distinct(
        array_compact(coalesce(metrics["per_vendor"]["vendor"], array()))
    )
    gauges = inline(
        concat(overall_gauges, flatten(transform(vendors, build_vendor_gauges)))
    )
    return (
        get_latest_metrics(runs, keys)
        .select(*keys, gauges)
        .dropna(subset="gauge_value")
    )
