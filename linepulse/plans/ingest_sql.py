"""DuckDB SQL equivalents of the jobs in :mod:`linepulse.plans.ingest`."""

from linepulse.plans.common_sql import FEATURES, METADATA, parse_decimal, union_families

_FIELD_PATTERN = '"([^"]|"")*"|[^",]*'


def _split_fields_sql(line_expr: str) -> str:
    return f"""
        CASE WHEN regexp_full_match(',' || {line_expr}, '(,({_FIELD_PATTERN}))+')
             THEN [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
                   FOR f IN regexp_extract_all(',' || {line_expr}, ',({_FIELD_PATTERN})', 1)] END"""


def _explode_lines_sql(uploads_sql: str) -> str:
    return rf"""(
        SELECT upload_id, feed, line_no::INT AS line_no, header, {_split_fields_sql("line")} AS fields
        FROM (SELECT upload_id, feed, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
              FROM (SELECT upload_id, feed, lines, {_split_fields_sql("ltrim(lines[1], chr(65279))")} AS header
                    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM {uploads_sql})))
        WHERE line_no > 1 AND line != '')"""


def _text(*names: str) -> str:
    positions = ", ".join(f"list_position(header, '{name}')" for name in names)
    return f"nullif(fields[coalesce({positions})], '')"


def _number_sql(*names: str) -> str:
    return f"{parse_decimal(_text(*names))} AS {names[0]}"


def _label_sql(*names: str) -> str:
    label_expr = parse_decimal(_text(*names))
    return f"(CASE WHEN {label_expr} IN (0, 1, 2) THEN {label_expr} END)::INT AS health_score"


LATEST_UPLOADS = """(
    FROM csv_uploads
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, upload_id DESC) = 1)"""


def _validated_lines_sql(id_cols: list[str], time_cols: list[str]) -> str:
    return rf"""(
        SELECT *, {_text(*id_cols)} AS device_id, {_text(*time_cols)} AS time_text,
               CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                    THEN try_cast(time_text[:26] AS TIMESTAMP) END AS measured_at,
               coalesce(list_has_any(header, {id_cols}) AND list_has_any(header, {time_cols}) AND len(fields) = len(header)
                        AND (time_text IS NULL OR measured_at IS NOT NULL), false) AS is_accepted
        FROM {_explode_lines_sql(LATEST_UPLOADS)})"""


FIBRE_LINES = f"(FROM {_validated_lines_sql(['device_id'], ['timestamp'])} WHERE feed != 'copper')"

FIBRE_VENDOR_MERGE = f"""
    SELECT upload_id, line_no, device_id, {_text("product_class")} AS product_class, measured_at,
           {", ".join(map(_number_sql, FEATURES["fibre"]))}, {_label_sql("health_score")},
           {_text("root_cause")} AS root_cause, {_text("city")} AS city, feed AS vendor
    FROM {FIBRE_LINES} WHERE is_accepted"""

COPPER_CSV_INGEST = f"""
    SELECT upload_id, line_no, device_id, measured_at,
           {_number_sql("downstream_curr_rate_kbps", "DownstreamCurrRate")},
           {_number_sql("downstream_max_rate_kbps", "DownstreamMaxRate")},
           {_number_sql("upstream_curr_rate_kbps")}, {_number_sql("upstream_max_rate_kbps")},
           {_number_sql("snr_margin_down_db", "SNRMargin")}, {_number_sql("snr_margin_up_db")},
           {_number_sql("attenuation_down_db", "Attenuation")}, {_number_sql("attenuation_up_db")},
           {_number_sql("crc_errors_total", "CRCErrors")}, {_label_sql("health_score", "Health_Score")},
           {_text("root_cause", "Root_Cause")} AS root_cause, {_text("city")} AS city
    FROM {_validated_lines_sql(["device_id", "DeviceID"], ["timestamp", "Timestamp"])}
    WHERE feed = 'copper' AND is_accepted"""

CSV_QUALITY_REPORT = f"""
    SELECT feed, column_name, count(*) AS fields, count(*) FILTER (field = '') AS empty_fields,
           count({parse_decimal("field")}) AS numeric_fields,
           count(*) FILTER (field != '' AND {parse_decimal("field")} IS NULL) AS bad_fields
    FROM (SELECT feed, unnest(header) AS column_name, unnest(fields) AS field
          FROM {_explode_lines_sql("csv_uploads")} WHERE len(fields) = len(header))
    WHERE column_name NOT IN
          ('device_id', 'DeviceID', 'timestamp', 'Timestamp', 'product_class', 'root_cause', 'Root_Cause', 'city')
    GROUP BY ALL"""


def _snapshot_from_lines_sql(family: str) -> str:
    imputed_cols = (
        f"coalesce({name}, avg({name}) OVER ()) AS {name}" for name in FEATURES[family]
    )
    return f"""
        SELECT coalesce(lines.device_id, 'nan') AS device_id, upload_id, measured_at, {", ".join(imputed_cols)},
               health_score, {METADATA[family]}
        FROM ({FIBRE_VENDOR_MERGE if family == "fibre" else COPPER_CSV_INGEST}) lines
        QUALIFY row_number() OVER (PARTITION BY coalesce(lines.device_id, 'nan')
                                   ORDER BY measured_at DESC NULLS FIRST, upload_id DESC, line_no DESC) = 1"""


CSV_TO_SNAPSHOT = f"""
    SELECT family, device_id, upload_id, measured_at, {", ".join(FEATURES["fibre"] + FEATURES["copper"])},
           health_score, vendor, city
    FROM {union_families(_snapshot_from_lines_sql)}"""
