"""DuckDB SQL queries for the expected output of each streaming job once all input has been processed."""

from linepulse.plans.common_sql import (
    FEATURES,
    LATEST_SCORES,
    NEWEST_FIRST,
    ROLLING_TRENDS,
    SCORES,
    finite,
)
from linepulse.plans.ingest_sql import FIBRE_LINES, LATEST_UPLOADS
from linepulse.plans.lifecycle_sql import poll_outcomes

STREAM_CSV_INGEST = f"""
    SELECT object_key, upload_id, count(*) FILTER (is_accepted) AS accepted,
           count(*) FILTER (NOT is_accepted) AS rejected, max(measured_at) FILTER (is_accepted) AS latest_measured_at
    FROM {LATEST_UPLOADS} u LEFT JOIN {FIBRE_LINES} USING (upload_id) WHERE u.feed != 'copper' GROUP BY ALL"""

STREAM_LATEST_READING = f"""
    SELECT coalesce(r.device_id, 'nan') AS device_id, reading_id, measured_at,
           {", ".join(f"{finite(name)} AS {name}" for name in FEATURES["fibre"])}, health_score, vendor, city
    FROM fibre_readings r QUALIFY row_number() OVER (PARTITION BY coalesce(r.device_id, 'nan') {NEWEST_FIRST}) = 1"""

STREAM_ROLLING_TREND = f"""
    SELECT family, device_id, measured_at AS last_at, signal AS last_signal, slope, signal_std, remaining, risk_level
    FROM {ROLLING_TRENDS} WHERE k >= 10 AND k = readings"""

STREAM_CITY_HEALTH = f"""
    SELECT date_trunc('hour', measured_at) AS window_start, coalesce(r.city, 'UNKNOWN') AS city,
           coalesce(r.vendor, 'UNKNOWN') AS vendor, count(*) AS readings, count(*) FILTER (health_score = 0) AS optimal,
           count(*) FILTER (health_score = 1) AS degraded, count(*) FILTER (health_score = 2) AS critical,
           avg({finite("rx_power_dbm")}) AS mean_rx, min({finite("rx_power_dbm")}) AS min_rx
    FROM (SELECT DISTINCT * FROM fibre_readings WHERE measured_at IS NOT NULL) r GROUP BY ALL"""

STREAM_GAUGE_REFRESH = f"""
    SELECT family, coalesce(s.city, 'UNKNOWN') AS city, predicted_class, count(*) AS devices
    FROM {LATEST_SCORES} s GROUP BY ALL"""

STREAM_AUTO_TICKETS = f"""
    SELECT family, device_id, min(scored_at) FILTER (is_signal) AS opened_at,
           max(scored_at) FILTER (is_signal) AS last_signal_at, count(*) FILTER (is_signal) AS signals,
           last(is_signal ORDER BY scored_at, score_id) AS still_critical
    FROM (SELECT *, p_critical > 0.8 AND round_even(greatest(p_optimal, p_degraded, p_critical), 3) > 0.8 AS is_signal
          FROM {SCORES})
    GROUP BY ALL HAVING signals > 0"""

STREAM_REPLY_MATCHING = f"""
    SELECT s.score_id, s.family, s.device_id, predicted_class, reply_id,
           (epoch_us(received_at) - epoch_us(scored_at)) / 1e6 AS wait_seconds
    FROM {SCORES} s LEFT JOIN diagnosis_replies r
         ON r.score_id = s.score_id AND received_at BETWEEN scored_at AND scored_at + INTERVAL 1 HOUR
    WHERE predicted > 0 QUALIFY row_number() OVER (PARTITION BY s.score_id ORDER BY received_at, reply_id) = 1"""

STREAM_RETRAINING_TRIGGERS = f"""
    SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY polled_at, poll_id))::INT AS launch_no,
           poll_id, polled_at, reasons
    FROM ({poll_outcomes()}) WHERE outcome = 'launched'"""
