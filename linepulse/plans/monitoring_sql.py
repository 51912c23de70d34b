"""DuckDB SQL equivalents of the reports and jobs in :mod:`linepulse.plans.monitoring`."""

from linepulse.plans.common_sql import (
    BOTH_FAMILIES,
    LATEST_SCORES,
    TRENDS,
    latest_replies,
)


def _expand_breakdowns_sql(devices_sql: str) -> str:
    return f"""(
        SELECT * REPLACE (if(contains(breakdown, 'vendor'), coalesce(vendor, 'UNKNOWN'), 'ALL') AS vendor,
                          if(contains(breakdown, 'city'), coalesce(city, 'UNKNOWN'), 'ALL') AS city)
        FROM {devices_sql}
             JOIN (VALUES ('fibre', 'total'), ('fibre', 'vendor'), ('fibre', 'city'), ('fibre', 'city_vendor'),
                          ('copper', 'total'), ('copper', 'city')) breakdowns(family, breakdown) USING (family))"""


def _device_counts_sql(
    devices_sql: str, state_col: str, zero_fill_states: list[str]
) -> str:
    return f"""
        SELECT family, breakdown, vendor, city, {state_col}, count(device_id) AS devices
        FROM (SELECT family, breakdown, vendor, city, {state_col}, device_id FROM {_expand_breakdowns_sql(devices_sql)}
              UNION ALL
              SELECT family, 'total', 'ALL', 'ALL', unnest({zero_fill_states}::VARCHAR[]), NULL FROM {BOTH_FAMILIES})
        GROUP BY ALL"""


def _latest_runs_sql(keys: str) -> str:
    return f"""(
        FROM model_runs WHERE metrics IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY finished_at DESC, run_id DESC) = 1)"""


def _model_gauges_sql(keys: str) -> str:
    return f"""
        WITH latest AS (SELECT {keys}, unnest(metrics) FROM {_latest_runs_sql(keys)}),
        vendors AS (
            FROM (SELECT {keys}, unnest(per_vendor) AS entry, generate_subscripts(per_vendor, 1) AS place FROM latest)
            WHERE entry.vendor IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {keys}, entry.vendor ORDER BY place DESC) = 1)
        FROM (
            SELECT {keys},
                   unnest(['accuracy', 'f1_macro', 'train_test_gap', 'degraded_recall', 'retraining_trigger',
                           'gatekeeping']) AS gauge,
                   'ALL' AS vendor,
                   unnest([accuracy, f1_macro, train_test_gap, degraded_recall, if(trigger_retraining, 1, 0),
                           if(accuracy >= 0.80 AND f1_macro >= 0.75 AND NOT isnan(accuracy + f1_macro), 1, 0)])
                       AS gauge_value
            FROM latest
            UNION ALL
            SELECT {keys}, unnest(['accuracy_by_vendor', 'f1_by_vendor']), entry.vendor,
                   unnest([entry.accuracy, entry.f1_macro])
            FROM vendors)
        WHERE NOT isnan(gauge_value)"""


MODEL_KPI_GAUGES = _model_gauges_sql("site_id, family")

CLASS_COUNT_GAUGES = _device_counts_sql(
    LATEST_SCORES, "predicted_class", ["optimal", "degraded", "critical"]
)

RISK_LEVEL_GAUGES = _device_counts_sql(
    TRENDS, "risk_level", ["critique", "eleve", "modere", "faible", "stable"]
)

_HEALTH_STATES = f"""(
    SELECT *, CASE health_score WHEN 0 THEN 'optimal' WHEN 1 THEN 'degraded' WHEN 2 THEN 'critical' ELSE 'unknown' END
                  AS health_state
    FROM {TRENDS})"""

POPULATION_STATE_GAUGES = f"FROM ({_device_counts_sql(_HEALTH_STATES, 'health_state', [])}) WHERE breakdown != 'total'"

URGENCY_SLOPE_GAUGES = f"""
    WITH devices AS (
        SELECT family, breakdown, vendor, city, slope, remaining FROM {_expand_breakdowns_sql(TRENDS)}
        UNION ALL
        SELECT family, 'total', 'ALL', 'ALL', NULL, NULL FROM {BOTH_FAMILIES})
    SELECT family, 'urgent_devices' AS gauge, breakdown, vendor, city,
           (count(*) FILTER (remaining < 7.005))::DOUBLE AS gauge_value
    FROM devices GROUP BY ALL HAVING gauge_value > 0 OR breakdown = 'total'
    UNION ALL
    SELECT family, 'avg_slope', breakdown, vendor, city, coalesce(avg(round_even(slope, 4)), 0)
    FROM devices WHERE breakdown != 'city_vendor' GROUP BY ALL HAVING count(slope) > 0 OR breakdown = 'total'"""

CAUSE_BUCKET_GAUGES = f"""
    WITH buckets(family, place, bucket, pattern) AS (VALUES
        ('fibre', 1, 'perturbation', 'perturbation'), ('fibre', 2, 'saturation', 'saturation'),
        ('fibre', 3, 'attenuation', 'attenuation|atténuation'), ('fibre', 4, 'vieillissement', 'vieillissement'),
        ('fibre', 5, 'macrobend', 'macrobend'), ('fibre', 6, 'rupture', 'rupture'), ('fibre', 7, 'other', ''),
        ('copper', 1, 'line_degradation', 'line degradation|dégradation'),
        ('copper', 2, 'interference', 'interference|noise'), ('copper', 3, 'crosstalk', 'crosstalk'),
        ('copper', 4, 'config', 'config'), ('copper', 5, 'other', '')),
    latest AS {latest_replies("family, device_id")},
    sorted AS (
        SELECT family, device_id, arg_min(bucket, place) AS bucket
        FROM latest JOIN buckets USING (family) WHERE regexp_matches(lower(principal_cause), pattern) GROUP BY ALL)
    SELECT family, bucket, count(device_id) AS devices FROM buckets LEFT JOIN sorted USING (family, bucket) GROUP BY ALL
    UNION ALL
    SELECT family, 'diagnosed_total', count(device_id)
    FROM {BOTH_FAMILIES} LEFT JOIN latest USING (family) GROUP BY ALL"""

MONITORING_REFRESH = f"""
    SELECT family, 'accuracy' AS gauge, metrics.accuracy AS gauge_value
    FROM {BOTH_FAMILIES} LEFT JOIN {_latest_runs_sql("family")} USING (family)
    UNION ALL
    SELECT family, unnest(['boxes_optimal', 'boxes_degraded', 'boxes_critical']),
           unnest([count(*) FILTER (predicted = 0), count(*) FILTER (predicted = 1), count(*) FILTER (predicted = 2)])
    FROM {BOTH_FAMILIES} LEFT JOIN {LATEST_SCORES} USING (family) GROUP BY family
    UNION ALL
    SELECT family, 'diagnosed_total', count(DISTINCT device_id)
    FROM {BOTH_FAMILIES} LEFT JOIN diagnosis_replies USING (family) GROUP BY family
    UNION ALL
    SELECT family, unnest(['total_devices', 'urgent_devices', 'avg_slope']),
           unnest([count(device_id), count(*) FILTER (remaining < 7.005), coalesce(avg(round_even(slope, 4)), 0)])
    FROM {BOTH_FAMILIES} LEFT JOIN {TRENDS} USING (family) GROUP BY family"""

DASHBOARD_REFRESH = f"""
    SELECT family, gauge, 'ALL' AS breakdown, vendor, 'ALL' AS city, 'ALL' AS state, gauge_value
    FROM ({_model_gauges_sql("family")}) WHERE family IN ('fibre', 'copper')
    UNION ALL
    SELECT family, 'devices_by_class', breakdown, vendor, city, predicted_class, devices FROM ({CLASS_COUNT_GAUGES})
    UNION ALL
    SELECT family, 'devices_by_cause', 'ALL', 'ALL', 'ALL', bucket, devices FROM ({CAUSE_BUCKET_GAUGES})
    UNION ALL
    SELECT family, 'devices_by_risk', breakdown, vendor, city, risk_level, devices FROM ({RISK_LEVEL_GAUGES})
    UNION ALL
    SELECT family, 'total_devices', 'total', 'ALL', 'ALL', 'ALL', sum(devices)::DOUBLE
    FROM ({RISK_LEVEL_GAUGES}) WHERE breakdown = 'total' GROUP BY family
    UNION ALL
    SELECT family, 'devices_by_label', breakdown, vendor, city, health_state, devices FROM ({POPULATION_STATE_GAUGES})
    UNION ALL
    SELECT family, gauge, breakdown, vendor, city, 'ALL', gauge_value FROM ({URGENCY_SLOPE_GAUGES})"""
