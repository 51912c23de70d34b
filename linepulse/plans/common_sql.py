"""DuckDB SQL fragments shared by the ``*_sql`` modules. Every rule is implemented independently of the Spark code."""

FEATURES = {
    "fibre": ["temperature_c", "rx_power_dbm", "bias_current_ua", "supply_voltage_v"],
    "copper": [
        "downstream_curr_rate_kbps",
        "downstream_max_rate_kbps",
        "snr_margin_down_db",
        "attenuation_down_db",
        "crc_errors_total",
    ],
}
METADATA = {"fibre": "vendor, city", "copper": "city"}
NEWEST_FIRST = "ORDER BY measured_at DESC NULLS FIRST, reading_id DESC"
BOTH_FAMILIES = "(VALUES ('fibre'), ('copper')) families(family)"


def finite(value: str) -> str:
    """Return SQL that casts a value to a double, or null if it is not finite."""
    return f"CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END"


def parse_decimal(text: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite(f'try_cast(trim({text}) AS DOUBLE)')} END"


def union_families(build_query) -> str:
    """Return SQL that unions ``build_query(family)`` for both families and adds a ``family`` column."""
    queries = (
        f"SELECT '{name}' AS family, * FROM ({build_query(name)})" for name in FEATURES
    )
    return f"({' UNION ALL BY NAME '.join(queries)})"


def snapshot(family: str) -> str:
    """Return SQL for each device's latest reading, with mean-imputed features and the device's row count."""
    imputed = (
        f"coalesce({finite(name)}, avg({finite(name)}) OVER ()) AS {name}"
        for name in FEATURES[family]
    )
    return f"""
        SELECT coalesce(r.device_id, 'nan') AS device_id, reading_id, measured_at, {", ".join(imputed)},
               health_score, {METADATA[family]}, count(*) OVER (PARTITION BY coalesce(r.device_id, 'nan')) AS row_count
        FROM {family}_readings r
        QUALIFY row_number() OVER (PARTITION BY coalesce(r.device_id, 'nan') {NEWEST_FIRST}) = 1"""


READINGS = f"""(
    SELECT 'fibre' AS family, *, {finite("rx_power_dbm")} AS signal, -28::DOUBLE AS threshold FROM fibre_readings
    UNION ALL BY NAME
    SELECT 'copper' AS family, *, {finite("snr_margin_down_db")} AS signal, 6::DOUBLE AS threshold
    FROM copper_readings)"""

RISK_LEVEL = """
    CASE WHEN slope >= 0 THEN 'stable' WHEN remaining < 2.005 THEN 'critique' WHEN remaining < 7.005 THEN 'eleve'
         WHEN remaining < 30.005 THEN 'modere' ELSE 'faible' END"""

TRENDS = f"""(
    SELECT *, {RISK_LEVEL} AS risk_level FROM (
        SELECT family, device_id, threshold, series, series[10].signal AS last_signal,
               series[10].health_score AS health_score, series[10].root_cause AS root_cause,
               series[10].vendor AS vendor, series[10].city AS city,
               (last_signal - series[1].signal) / 9 AS slope,
               CASE WHEN slope < 0 THEN (threshold - last_signal) / slope END AS remaining
        FROM (SELECT family, device_id, threshold,
                     list(struct_pack(signal, measured_at, health_score, root_cause, vendor, city)
                          ORDER BY measured_at NULLS LAST, reading_id) AS series
              FROM {READINGS} WHERE device_id IS NOT NULL GROUP BY ALL HAVING count(*) = 10)))"""

HISTORIES = f"""(
    SELECT *, row_number() OVER in_time AS k, count(*) OVER (PARTITION BY family, device_id) AS readings,
           first(signal) OVER series AS series_start, avg(signal) OVER series AS signal_mean,
           list_aggregate(list(signal) OVER series, 'stddev_samp') AS signal_std,
           lead(signal) OVER in_time AS next_signal
    FROM (SELECT DISTINCT family, device_id, measured_at, reading_id, signal, threshold FROM {READINGS}
          WHERE device_id IS NOT NULL AND measured_at IS NOT NULL AND signal IS NOT NULL)
    WINDOW in_time AS (PARTITION BY family, device_id ORDER BY measured_at, reading_id),
           series AS (in_time ROWS 9 PRECEDING))"""

ROLLING_TRENDS = f"""(
    SELECT *, (signal - series_start) / nullif(least(k - 1, 9), 0) AS slope,
           CASE WHEN slope < 0 THEN (threshold - signal) / slope END AS remaining, {RISK_LEVEL} AS risk_level
    FROM {HISTORIES})"""

SCORES = """(
    SELECT *, CASE WHEN p_optimal >= p_degraded AND p_optimal >= p_critical THEN 0
                   WHEN p_degraded >= p_critical THEN 1 ELSE 2 END AS predicted,
           ['optimal', 'degraded', 'critical'][predicted + 1] AS predicted_class
    FROM (SELECT DISTINCT *, class_probabilities.optimal AS p_optimal, class_probabilities.degraded AS p_degraded,
                 class_probabilities.critical AS p_critical FROM model_scores)
    WHERE p_optimal BETWEEN 0 AND 1 AND p_degraded BETWEEN 0 AND 1 AND p_critical BETWEEN 0 AND 1
          AND isfinite(p_optimal + p_degraded + p_critical))"""

LATEST_SCORES = f"""(
    FROM {SCORES}
    QUALIFY row_number() OVER (PARTITION BY family, device_id ORDER BY scored_at DESC, score_id DESC) = 1)"""


def parse_strict_json(text: str) -> str:
    """Return SQL that parses JSON, or null if invalid. Reject trailing commas, NaN and Infinity, which DuckDB allows."""
    outside_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return (
        f"(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END)::JSON"
    )


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts the string at a JSON path, or null if the value is missing or not a string."""
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


REPLIES = rf"""(
    SELECT *, CASE WHEN json_type(doc, '$.diagnostic.probabilites') = 'OBJECT'
                   THEN {json_string("doc", "$.diagnostic.cause_principale")} END AS principal_cause,
           principal_cause IS NOT NULL AS parsed
    FROM (SELECT *, {parse_strict_json("braced")} AS doc
          FROM (SELECT DISTINCT *, regexp_extract(raw_response, '(?s)\{{.*\}}') AS braced FROM diagnosis_replies)))"""


def latest_replies(partition_keys: str) -> str:
    """Return SQL for the latest reply per key, whether or not it parsed successfully."""
    return f"""(
        FROM {REPLIES} QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY received_at DESC, reply_id DESC) = 1)"""
