"""DuckDB SQL equivalents of the exact (non-approximate) reports in :mod:`linepulse.plans.profiles`."""

from linepulse.plans.common_sql import (
    BOTH_FAMILIES,
    FEATURES,
    READINGS,
    finite,
    union_families,
)


def _values(family: str) -> str:
    return f"""
        SELECT reading_id, device_id, measured_at, health_score, unnest({FEATURES[family]}) AS feature,
               unnest([{", ".join(map(finite, FEATURES[family]))}]) AS value
        FROM {family}_readings"""


FEATURE_VALUES = union_families(_values)

FLEET_SHAPE_REPORT = f"""
    WITH devices AS (
        SELECT family, split_part(coalesce(device_id, 'nan'), '_', 1) AS id_prefix, count(*) AS n,
               count(device_id) AS named
        FROM {READINGS} GROUP BY family, coalesce(device_id, 'nan'))
    SELECT family, is_total, id_prefix, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS devices,
           row_count - count(n) AS removed_rows, count(*) FILTER (named = 10) AS ten_row_devices
    FROM (SELECT family, false AS is_total, id_prefix, n, named FROM devices
          UNION ALL
          SELECT family, true, 'ALL', n, named FROM {BOTH_FAMILIES} LEFT JOIN devices USING (family))
    GROUP BY family, is_total, id_prefix"""

LABEL_DISTRIBUTION = f"""
    SELECT family, label_column, label_value, count(*) AS readings, 100 * count(*) / any_value(total) AS share_percent
    FROM (SELECT family, total, unnest(['health_score', 'root_cause']) AS label_column,
                 unnest([health_score::VARCHAR, root_cause]) AS label_value
          FROM (SELECT *, count(*) OVER (PARTITION BY family) AS total FROM {READINGS}))
    WHERE label_value IS NOT NULL GROUP BY ALL"""

MEASURE_PROFILE = f"""
    SELECT *, (row_number() OVER (PARTITION BY family ORDER BY abs(correlation) DESC NULLS LAST, feature))::INT
                  AS strength_rank
    FROM (SELECT family, feature, count(value) AS present, count(reading_id) - count(value) AS missing,
                 avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
                 nullif(corr(value, health_score) FILTER (health_score IN (0, 1, 2)), 'nan') AS correlation
          FROM {union_families(lambda family: f"SELECT unnest({FEATURES[family]}) AS feature")}
               LEFT JOIN {FEATURE_VALUES} USING (family, feature)
          GROUP BY ALL)"""

FEATURE_DRIFT = f"""
    WITH weekly AS (
        SELECT DISTINCT family, feature, reading_id, date_trunc('week', measured_at)::DATE AS week_start, value
        FROM {FEATURE_VALUES} WHERE measured_at IS NOT NULL AND value IS NOT NULL),
    samples AS (
        SELECT family, feature, week_start, value, true AS is_now FROM weekly
        UNION ALL
        SELECT family, feature, week_start + 7, value, false FROM weekly),
    shares AS (
        SELECT *, sum(is_now::INT) OVER up_to / sum(is_now::INT) OVER whole
                  - sum((NOT is_now)::INT) OVER up_to / sum((NOT is_now)::INT) OVER whole AS difference
        FROM samples WINDOW whole AS (PARTITION BY family, feature, week_start), up_to AS (whole ORDER BY value))
    SELECT family, feature, week_start, count(*) FILTER (is_now) AS n, count(*) FILTER (NOT is_now) AS n_before,
           avg(value) FILTER (is_now) - avg(value) FILTER (NOT is_now) AS mean_shift,
           max(abs(difference)) AS ks_distance
    FROM shares GROUP BY ALL HAVING n > 0 AND n_before > 0"""

UNSTABLE_DEVICES = f"""
    SELECT *, quantile_cont(deviation, 0.75) OVER (PARTITION BY family, feature) AS fleet_p75
    FROM (SELECT family, device_id, feature, count(value) AS readings, stddev_samp(value) AS deviation
          FROM (SELECT DISTINCT * FROM {FEATURE_VALUES})
          WHERE device_id IS NOT NULL GROUP BY ALL HAVING count(value) > 1)
    QUALIFY deviation - fleet_p75 > 0.000001"""

CITY_INCIDENTS = f"""
    WITH windows AS (
        SELECT family, city, time_bucket(INTERVAL 6 HOUR, measured_at) AS slot,
               list(DISTINCT device_id) FILTER (health_score > 0) AS affected, count(DISTINCT device_id) AS reporting
        FROM {READINGS}
        WHERE device_id IS NOT NULL AND measured_at IS NOT NULL AND city IS NOT NULL AND health_score IN (0, 1, 2)
        GROUP BY ALL),
    bad AS (
        SELECT *, epoch(slot) / 21600 - row_number() OVER (PARTITION BY family, city ORDER BY slot) AS run
        FROM windows WHERE len(affected) >= 3 AND len(affected) > reporting / 2)
    SELECT family, city, min(slot) AS started_at, max(slot) + INTERVAL 6 HOUR AS ended_at, count(*)::INT AS windows,
           len(list_distinct(flatten(list(affected)))) AS affected_devices
    FROM bad GROUP BY family, city, run"""
