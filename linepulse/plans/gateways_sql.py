"""DuckDB SQL equivalents of the jobs in :mod:`linepulse.plans.gateways` that do not require a model."""

_SAMPLES = "(SELECT DISTINCT * FROM gateway_counters WHERE device_id IS NOT NULL AND measured_at IS NOT NULL)"
_DEVICE_TIME_WINDOW = "PARTITION BY device_id ORDER BY measured_at, sample_id"
_WIFI_SAMPLES = f"""(
    SELECT *, row_number() OVER ({_DEVICE_TIME_WINDOW}) AS turn
    FROM {_SAMPLES} WHERE wifi_channel IS NOT NULL AND wifi_errors >= 0 AND wifi_associations > 0)"""

REBOOT_LABELS = f"""
    SELECT sample_id, device_id, measured_at, rebooted,
           min(measured_at) FILTER (rebooted) OVER ({_DEVICE_TIME_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               AS next_reboot_at,
           CASE WHEN next_reboot_at <= measured_at + INTERVAL 12 HOUR THEN true
                WHEN max(measured_at) OVER (PARTITION BY device_id) >= measured_at + INTERVAL 12 HOUR THEN false
           END AS reboot_within_12h
    FROM (SELECT *, coalesce(uptime_s < lag(uptime_s) OVER ({_DEVICE_TIME_WINDOW}), false) AS rebooted
          FROM {_SAMPLES} WHERE uptime_s IS NOT NULL)"""

WIFI_CHANNEL_CHOICE = f"""
    SELECT device_id, arg_max(wifi_channel, last_turn) AS current_channel, arg_max(rate, last_turn) AS current_rate,
           first(wifi_channel ORDER BY rate, last_turn != final_turn, wifi_channel) AS best_channel,
           min(rate) AS best_rate, count(*)::INT AS channels_tried
    FROM (SELECT device_id, wifi_channel, sum(wifi_errors) / sum(wifi_associations) AS rate, max(turn) AS last_turn,
                 max(max(turn)) OVER (PARTITION BY device_id) AS final_turn
          FROM {_WIFI_SAMPLES} GROUP BY device_id, wifi_channel)
    GROUP BY device_id"""

WIFI_SWITCH_EFFECT = f"""
    WITH stays AS (
        SELECT device_id, wifi_channel, min(turn) AS first_turn, max(turn) AS last_turn,
               sum(wifi_errors) AS errors, sum(wifi_associations) AS stations
        FROM (SELECT *, turn - row_number() OVER (PARTITION BY device_id, wifi_channel ORDER BY turn) AS stay
              FROM {_WIFI_SAMPLES})
        GROUP BY device_id, wifi_channel, stay)
    SELECT a.wifi_channel AS from_channel, b.wifi_channel AS to_channel, count(*) AS switches,
           count(*) FILTER (b.errors / b.stations < a.errors / a.stations) AS improved,
           sum(a.errors) / sum(a.stations) AS rate_before, sum(b.errors) / sum(b.stations) AS rate_after
    FROM stays a JOIN stays b ON a.device_id = b.device_id AND b.first_turn = a.last_turn + 1 GROUP BY ALL"""
