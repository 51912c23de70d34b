"""DuckDB SQL equivalents of the jobs in :mod:`linepulse.plans.trends`."""

from linepulse.functions.wording import ADVICE
from linepulse.plans.common_sql import (
    BOTH_FAMILIES,
    HISTORIES,
    LATEST_SCORES,
    METADATA,
    READINGS,
    ROLLING_TRENDS,
    TRENDS,
)


def _trend_features_sql(family: str, prefix: str) -> str:
    values = ", ".join(
        f"series[{step}].signal AS {prefix}_t{step}" for step in range(1, 11)
    )
    timestamps = ", ".join(
        f"series[{step}].measured_at AS timestamp_t{step}" for step in range(1, 11)
    )
    return f"""
        SELECT device_id, {values}, {timestamps}, health_score, root_cause, {METADATA[family]}, slope,
               list_avg(signals) AS {prefix}_mean, list_aggregate(signals, 'stddev_samp') AS {prefix}_std,
               list_min(signals) AS {prefix}_min, list_max(signals) AS {prefix}_max,
               signals[1] AS {prefix}_first, last_signal AS {prefix}_last,
               last_signal - 1.96 * {prefix}_std AS ci_lower, last_signal + 1.96 * {prefix}_std AS ci_upper,
               threshold AS {prefix}_threshold, remaining AS readings_to_threshold, risk_level
        FROM (SELECT *, [reading.signal FOR reading IN series] AS signals FROM {TRENDS} WHERE family = '{family}')"""


def _trend_diagnostics_sql(family: str, labels: list[str]) -> str:
    cause_clauses = " ".join(
        f"WHEN contains(lower(root_cause), lower('{label}')) THEN '{label}'"
        for label in labels
    )
    advice_clauses = " ".join(
        f"WHEN '{level}' THEN $${text}$$" for level, text in ADVICE[family].items()
    )
    return f"""
        SELECT device_id, {METADATA[family]}, root_cause, slope, remaining, risk_level,
               CASE WHEN slope >= 0.5 THEN 'amélioration rapide' WHEN slope >= 0.1 THEN 'amélioration légère'
                    WHEN slope >= -0.1 THEN 'stable' WHEN slope >= -0.5 THEN 'dégradation légère'
                    WHEN slope >= -1 THEN 'dégradation modérée' ELSE 'dégradation rapide' END AS tendency,
               CASE WHEN risk_level = 'stable' THEN 'stable' WHEN slope IS NULL THEN 'undetermined'
                    WHEN remaining < 0.005 THEN 'crossed' ELSE 'expected' END AS outlook,
               CASE WHEN risk_level = 'stable' THEN 'none' {cause_clauses} ELSE 'other' END AS risk_cause,
               CASE risk_level {advice_clauses} END AS advice
        FROM {TRENDS} WHERE family = '{family}'"""


FIBRE_TREND_FEATURES = _trend_features_sql("fibre", "rx")

COPPER_TREND_FEATURES = _trend_features_sql("copper", "snr")

FIBRE_TREND_DIAGNOSTICS = _trend_diagnostics_sql(
    "fibre",
    ["OPTICAL_AGING", "CRITICAL_FIBER_ISSUE", "ENVIRONMENTAL", "POWER_ISSUE", "NORMAL"],
)

COPPER_TREND_DIAGNOSTICS = _trend_diagnostics_sql(
    "copper",
    [
        "Line degradation",
        "High Interference / Noise",
        "Crosstalk / Saturation",
        "Configuration / Ports overload",
        "NORMAL",
    ],
)

TREND_SUMMARY = f"""
    SELECT family,
           (SELECT count(DISTINCT device_id) FROM {READINGS} r WHERE r.family = families.family) AS devices_seen,
           count(device_id) AS devices, avg(slope) AS mean_slope,
           count(*) FILTER (risk_level = 'critique') AS critique, count(*) FILTER (risk_level = 'eleve') AS eleve,
           count(*) FILTER (risk_level = 'modere') AS modere, count(*) FILTER (risk_level = 'faible') AS faible,
           count(*) FILTER (risk_level = 'stable') AS stable
    FROM {BOTH_FAMILIES} LEFT JOIN {TRENDS} USING (family) GROUP BY family"""

CRITICAL_SHORTLIST = f"""
    SELECT family, (row_number() OVER (PARTITION BY family ORDER BY device_id))::INT AS place, device_id,
           last_signal, slope, remaining, count(*) OVER (PARTITION BY family) AS critical_devices
    FROM {TRENDS} WHERE remaining < 2.005 QUALIFY place <= 5"""

HIDDEN_RISK_DEVICES = f"""
    SELECT family, device_id, t.city, score_id, p_optimal, slope, remaining
    FROM {TRENDS} t JOIN {LATEST_SCORES} s USING (family, device_id) WHERE remaining < 7.005 AND predicted = 0"""

ROLLING_TREND_RISK = f"""
    SELECT family, reading_id, device_id, measured_at, slope, signal_mean, signal_std, remaining, risk_level
    FROM {ROLLING_TRENDS} WHERE k >= 10"""

ALERT_LEAD_TIME = f"""
    SELECT family, device_id, min(measured_at) FILTER (k = breach) AS breach_at,
           min(measured_at) FILTER (k >= 3 AND k < breach AND remaining < 7.005) AS alert_at,
           (epoch_us(breach_at) - epoch_us(alert_at)) / 3600e6 AS lead_hours
    FROM (SELECT *, min(k) FILTER (signal < threshold) OVER (PARTITION BY family, device_id) AS breach
          FROM {ROLLING_TRENDS})
    WHERE breach IS NOT NULL GROUP BY family, device_id"""

TREND_BACKTEST = f"""
    SELECT family, measured_at::DATE AS case_date, count(*) AS cases,
           avg(abs(signal + slope - next_signal)) AS forecast_mae, avg(abs(signal - next_signal)) AS naive_mae,
           avg((abs(next_signal - signal) <= 1.96 * signal_std)::DOUBLE) AS band_coverage
    FROM {ROLLING_TRENDS} WHERE k >= 10 AND k < readings GROUP BY ALL"""

DAYS_TO_THRESHOLD = f"""
    WITH lines AS (
        SELECT family, device_id, threshold, count(*) AS readings, max(measured_at) AS last_at,
               CASE WHEN min(day) < 0 THEN regr_slope(signal, day) END AS slope, avg(day) AS middle,
               CASE WHEN min(day) < 0 THEN regr_intercept(signal, day) END AS level,
               nullif(corr(signal, day), 'nan') AS fit
        FROM (SELECT *, epoch_us(measured_at - max(measured_at) OVER (PARTITION BY family, device_id)) / 864e8 AS day
              FROM {HISTORIES})
        GROUP BY ALL)
    SELECT family, device_id, coalesce(readings, 0) AS readings, last_at, slope AS slope_per_day,
           fit ** 2 AS r_squared, level AS fitted_signal,
           CASE WHEN slope * middle > 1e-9 THEN (threshold - level) / slope END AS days_to_threshold
    FROM (SELECT DISTINCT family, device_id FROM {READINGS} WHERE device_id IS NOT NULL)
    LEFT JOIN lines USING (family, device_id)"""

LASER_BIAS_FORECAST = """
    SELECT *, CASE WHEN slope_per_day > 0 THEN (15000 - last_bias) / slope_per_day END AS days_to_limit,
           CASE WHEN last_bias > 15000 THEN 'over_limit' WHEN slope_per_day > 0 THEN 'rising'
                ELSE 'steady' END AS status
    FROM (SELECT device_id, count(*) AS readings, last(bias_current_ua ORDER BY measured_at, reading_id) AS last_bias,
                 (last_bias - first(bias_current_ua ORDER BY measured_at, reading_id))
                 / ((epoch_us(max(measured_at)) - epoch_us(min(measured_at))) / 86400e6) AS slope_per_day
          FROM (SELECT DISTINCT * FROM fibre_readings)
          WHERE device_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(bias_current_ua)
          GROUP BY device_id HAVING min(measured_at) < max(measured_at))"""
