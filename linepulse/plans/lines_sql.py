"""DuckDB SQL equivalents of the reports in :mod:`linepulse.plans.lines`."""

from linepulse.plans.common_sql import finite

_LINES = f"""(
    SELECT DISTINCT *, downstream_curr_rate_kbps AS rate, downstream_max_rate_kbps AS top, crc_errors_total AS errors,
           {finite("snr_margin_down_db")} AS snr, {finite("attenuation_down_db")} AS loss,
           CASE WHEN top > 0 THEN rate / top END AS ratio,
           log2(1 + pow(10, snr / 10)) / 10 * greatest(0.1, 1 - loss / 80) AS capacity,
           CASE WHEN snr < 6 OR loss > 55 THEN 2 WHEN snr < 10 OR loss > 45 THEN 1 ELSE 0 END AS line_class
    FROM copper_readings)"""

FIBRE_RULE_HEALTH = f"""
    SELECT reading_id, device_id,
           CASE WHEN heat > 65 OR bias > 15000 THEN 2 WHEN heat > 55 OR bias > 13000 THEN 1 ELSE 0 END AS rule_class,
           CASE WHEN health_score IN (0, 1, 2) THEN rule_class = health_score END AS agrees
    FROM (SELECT DISTINCT *, {finite("temperature_c")} AS heat, {finite("bias_current_ua")} AS bias
          FROM fibre_readings)"""

COPPER_RULE_HEALTH = f"""
    SELECT reading_id, device_id, ratio AS rate_ratio,
           CASE WHEN ratio < 0.3 OR errors > 3000 THEN 2 WHEN ratio < 0.6 OR errors > 1000 THEN 1 ELSE 0 END
               AS rate_class,
           line_class
    FROM {_LINES}"""

COPPER_PROFILE_HEALTH = f"""
    SELECT reading_id, device_id, lower(trim(root_cause, ' ')) AS profile,
           CASE profile WHEN 'normal' THEN if(snr >= 10 AND loss < 45, 0, 1)
                        WHEN 'line degradation' THEN line_class
                        WHEN 'high interference / noise' THEN if(snr < 8, 2, 1)
                        WHEN 'crosstalk / saturation' THEN if(snr < 7, 2, if(snr < 10, 1, 0))
                        WHEN 'configuration / ports overload' THEN if(ratio < least(1, capacity) / 2, 1, 0)
           END AS rule_class
    FROM {_LINES} WHERE ratio + snr + loss IS NOT NULL AND rule_class IS NOT NULL"""

LINE_CAPACITY = f"""
    SELECT reading_id, device_id, least(top, top * capacity) AS theoretical_kbps,
           rate / nullif(theoretical_kbps, 0) AS efficiency, ratio AS bandwidth_ratio,
           theoretical_kbps - rate AS shortfall_kbps
    FROM {_LINES} WHERE top > 0 AND snr + loss IS NOT NULL"""

PEAK_HOUR_SNR = f"""
    SELECT device_id, count(*) FILTER (hour(measured_at) >= 18) AS peak_readings,
           count(*) FILTER (hour(measured_at) < 18) AS offpeak_readings,
           avg(snr) FILTER (hour(measured_at) >= 18) AS peak_snr,
           avg(snr) FILTER (hour(measured_at) < 18) AS offpeak_snr,
           offpeak_snr - peak_snr AS drop_db, coalesce(round(drop_db, 6) >= 2, false) AS crosstalk_suspect
    FROM {_LINES} WHERE device_id IS NOT NULL AND measured_at IS NOT NULL AND snr IS NOT NULL GROUP BY device_id"""

CRC_BAND_OUTLIERS = f"""
    SELECT reading_id, device_id, snr_margin_down_db, crc_errors_total, low::BIGINT AS crc_low,
           high::BIGINT AS crc_high, if(errors < low, 'low', 'high') AS side
    FROM {_LINES}
         JOIN (VALUES ('-inf'::DOUBLE, 4, 480, 5400), (4, 6, 320, 3888), (6, 8, 160, 2592), (8, 10, 64, 1296),
                      (10, 12, 32, 756), (12, 15, 9, 324), (15, 'inf'::DOUBLE, 0, 172)) bands(lower, upper, low, high)
             ON snr >= lower AND snr < upper
    WHERE errors NOT BETWEEN low AND high"""
