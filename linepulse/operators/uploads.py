"""Parse uploaded CSV files (one file per row) into typed readings and rejected lines."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnull,
    lit,
    max_by,
    posexplode,
    shiftleft,
    struct,
    transform,
    when,
    zeroifnull,
)

from linepulse.families import FIBRE
from linepulse.functions.csv_text import header_line, split_fields, split_lines, unquote
from linepulse.functions.health import is_health_class
from linepulse.functions.numbers import first_match, map_lookup, parse_decimal
from linepulse.functions.times import parse_timestamp
from linepulse.toolkit.frames import evaluate_once, spread
from linepulse.toolkit.timeline import Timeline, preceding

COPPER_FEED = "copper"
HEADER = "header"
LINE_BITS = 31
TEXT_COLUMNS = (
    "device_id",
    "DeviceID",
    "timestamp",
    "Timestamp",
    "product_class",
    "root_cause",
    "Root_Cause",
    "city",
)


@dataclass(frozen=True)
class Layout:
    """Expected CSV columns for a device family, with a mapping from legacy to current column names."""

    columns: tuple[str, ...]
    old_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def typed_columns(self) -> list[str]:
        """Output column names after casting."""
        return ["measured_at" if name == "timestamp" else name for name in self.columns]


FIBRE_LAYOUT = Layout(
    (
        "device_id",
        "product_class",
        "timestamp",
        *FIBRE.features,
        "health_score",
        "root_cause",
        "city",
    )
)

COPPER_LAYOUT = Layout(
    columns=(
        "device_id",
        "timestamp",
        "downstream_curr_rate_kbps",
        "downstream_max_rate_kbps",
        "upstream_curr_rate_kbps",
        "upstream_max_rate_kbps",
        "snr_margin_down_db",
        "snr_margin_up_db",
        "attenuation_down_db",
        "attenuation_up_db",
        "crc_errors_total",
        "health_score",
        "root_cause",
        "city",
    ),
    old_names={
        "DeviceID": "device_id",
        "Timestamp": "timestamp",
        "DownstreamCurrRate": "downstream_curr_rate_kbps",
        "DownstreamMaxRate": "downstream_max_rate_kbps",
        "SNRMargin": "snr_margin_down_db",
        "Attenuation": "attenuation_down_db",
        "CRCErrors": "crc_errors_total",
        "Health_Score": "health_score",
        "Root_Cause": "root_cause",
    },
)


def upload_order() -> Column:
    """Return the sort key that orders the versions of an object."""
    return struct("modified_at", "upload_id")


def get_latest_upload_ids(uploads: DataFrame) -> DataFrame:
    """Return the ``upload_id`` of each object's latest version without reading the file contents."""
    return uploads.groupBy("object_key").agg(
        max_by("upload_id", upload_order()).alias("upload_id")
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest version of each object, partitioned across the available cores."""
    return spread(uploads).join(
        get_latest_upload_ids(uploads), "upload_id", "left_semi"
    )


def parse_header_names(column_mapping: Mapping[str, str] | None = None) -> Column:
    """Parse an upload's header into column names, renaming legacy ones. Return null if it cannot be split."""

    def normalize_name(raw_name: Column) -> Column:
        name = coalesce(unquote(raw_name), lit(""))
        return map_lookup(name, column_mapping, name) if column_mapping else name

    return transform(split_fields(header_line(col("csv_text"))), normalize_name)


def explode_file_lines(uploads: DataFrame, **file_columns: Column) -> DataFrame:
    """Return one row per header or non-empty data line, with its ``fields`` and columns computed once per file."""
    files = uploads.filter("csv_text != ''").withColumns(file_columns)
    exploded = posexplode(split_lines(col("csv_text"))).alias("line_no", "line")
    lines = files.select("upload_id", "feed", *file_columns, exploded).filter(
        "line_no = 0 OR line != ''"
    )
    return evaluate_once(
        lines.withColumn("line_no", col("line_no") + 1),
        "fields",
        split_fields(col("line")),
    )


def cast_field(name: str, raw_value: Column) -> Column:
    """Cast a raw field to its column's type, returning null for invalid values."""
    if name == "timestamp":
        return parse_timestamp(raw_value).alias("measured_at")
    if name in TEXT_COLUMNS:
        return raw_value.alias(name)
    number = parse_decimal(raw_value)
    return (
        when(is_health_class(number), number).cast("int")
        if name == "health_score"
        else number
    ).alias(name)


def parse_lines(uploads: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into typed columns. Headers and rejected lines get a ``reject_reason`` and keep the raw ``line``."""
    with_header = evaluate_once(uploads, "header", parse_header_names(layout.old_names))
    positions = struct(
        *(
            (array_position("header", name) - 1).cast("int").alias(name)
            for name in layout.columns
        )
    )
    lines = explode_file_lines(
        with_header, places=positions, width=array_size("header")
    )
    raw_values = struct(
        *(
            unquote(get("fields", col("places")[name])).alias(name)
            for name in layout.columns
        )
    )
    typed_lines = evaluate_once(lines, "texts", raw_values).select(
        "*", *(cast_field(name, col("texts")[name]) for name in layout.columns)
    )
    reject_rules = {
        HEADER: "line_no = 1",
        "unusable_header": "width IS NULL OR places.device_id < 0 OR places.timestamp < 0",
        "broken_quoting": "fields IS NULL",
        "wrong_field_count": "array_size(fields) != width",
        "invalid_timestamp": "texts.timestamp IS NOT NULL AND measured_at IS NULL",
    }
    reject_reason = first_match(
        (expr(condition), name) for name, condition in reject_rules.items()
    )
    return typed_lines.select(
        "upload_id",
        "line_no",
        *layout.typed_columns,
        "feed",
        reject_reason.alias("reject_reason"),
        when(reject_reason.isNotNull(), col("line")).alias("line"),
    )


def with_reading_ids(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add a unique ``reading_id`` that increases with upload ID, then with line number.

    If all upload IDs fit in 32 bits, they are embedded directly, which keeps reading IDs stable across runs.
    Otherwise, their ranks are used instead.
    """
    min_id, max_id = uploads.agg(
        zeroifnull(F.min("upload_id")), zeroifnull(F.max("upload_id"))
    ).first()
    upload_key = col("upload_id")
    if max(-min_id, max_id) >> (63 - LINE_BITS):
        ids = uploads.select(isnull("upload_id").alias("unnamed"), "upload_id")
        ranks = (
            Timeline.of(ids, ["unnamed"], ["upload_id"])
            .accumulate(upload_rank=preceding("sum", lit(1)))
            .rows()
        )
        lines = lines.join(ranks.drop("unnamed"), "upload_id")
        upload_key = col("upload_rank")
    return lines.withColumn(
        "reading_id", shiftleft(upload_key, LINE_BITS) + col("line_no")
    )


def find_layout_mismatches(headers: DataFrame, layout: Layout) -> DataFrame:
    """Return the files whose header ``line`` has missing or extra columns compared with the expected layout."""
    expected = lit(list(layout.columns))
    parsed = evaluate_once(
        headers.withColumnRenamed("line", "csv_text"),
        "header",
        parse_header_names(layout.old_names),
    )
    header = coalesce("header", array())
    column_diffs = parsed.select(
        "upload_id",
        "object_key",
        "feed",
        array_except(expected, header).alias("missing_columns"),
        array_except(header, expected).alias("extra_columns"),
    )
    return column_diffs.filter("size(missing_columns) + size(extra_columns) > 0")


def profile_field_quality(uploads: DataFrame) -> DataFrame:
    """Count empty, numeric and unparseable raw fields for each feed and numeric column."""
    lines = explode_file_lines(spread(uploads), header=parse_header_names())
    lines = lines.filter("line_no > 1 AND array_size(fields) = array_size(header)")
    cells = lines.select(
        "feed", inline(arrays_zip("header", "fields")).alias("column_name", "raw")
    )
    text = unquote(col("raw"))
    field_counts = (
        cells.filter(~col("column_name").isin(*TEXT_COLUMNS))
        .groupBy("feed", "column_name")
        .agg(
            count("*").alias("fields"),
            count_if(text.isNull()).alias("empty_fields"),
            count(parse_decimal(text)).alias("numeric_fields"),
        )
    )
    return field_counts.withColumn(
        "bad_fields", expr("fields - empty_fields - numeric_fields")
    )
