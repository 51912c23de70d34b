"""Declared schemas of the input tables. Schema inference is never used."""

TABLES = {
    "fibre_readings": """
        reading_id BIGINT, device_id STRING, product_class STRING, measured_at TIMESTAMP_NTZ,
        temperature_c DOUBLE, rx_power_dbm DOUBLE, bias_current_ua DOUBLE, supply_voltage_v DOUBLE,
        health_score INT, root_cause STRING, vendor STRING, city STRING""",
    "copper_readings": """
        reading_id BIGINT, device_id STRING, measured_at TIMESTAMP_NTZ,
        downstream_curr_rate_kbps BIGINT, downstream_max_rate_kbps BIGINT,
        upstream_curr_rate_kbps BIGINT, upstream_max_rate_kbps BIGINT,
        snr_margin_down_db DOUBLE, snr_margin_up_db DOUBLE, attenuation_down_db DOUBLE, attenuation_up_db DOUBLE,
        crc_errors_total BIGINT, health_score INT, root_cause STRING, city STRING""",
    "csv_uploads": "upload_id BIGINT, object_key STRING, feed STRING, modified_at TIMESTAMP_NTZ, csv_text STRING",
    "gateway_counters": """
        sample_id BIGINT, device_id STRING, measured_at TIMESTAMP_NTZ, product_class STRING, software_version STRING,
        uptime_s BIGINT, bytes_received BIGINT, bytes_sent BIGINT, errors_received BIGINT, errors_sent BIGINT,
        rx_power_dbm DOUBLE, wifi_channel INT, wifi_associations INT, wifi_errors BIGINT""",
    "model_scores": """
        score_id BIGINT, family STRING, model_version STRING, device_id STRING, scored_at TIMESTAMP_NTZ,
        data_split STRING, health_score INT,
        class_probabilities STRUCT<optimal: DOUBLE, degraded: DOUBLE, critical: DOUBLE>, vendor STRING, city STRING""",
    "diagnosis_replies": """
        reply_id BIGINT, score_id BIGINT, family STRING, device_id STRING, received_at TIMESTAMP_NTZ,
        raw_response STRING""",
    "score_requests": "request_id BIGINT, family STRING, received_at TIMESTAMP_NTZ, payload STRING",
    "model_runs": """
        run_id BIGINT, site_id BIGINT, family STRING, finished_at TIMESTAMP_NTZ,
        metrics STRUCT<
            accuracy: DOUBLE, f1_macro: DOUBLE, train_test_gap: DOUBLE, degraded_recall: DOUBLE,
            trigger_retraining: BOOLEAN,
            per_vendor: ARRAY<STRUCT<vendor: STRING, accuracy: DOUBLE, f1_macro: DOUBLE>>>""",
    "watcher_polls": """
        poll_id BIGINT, site_id BIGINT, polled_at TIMESTAMP_NTZ,
        fibre_modified_at TIMESTAMP_NTZ, copper_modified_at TIMESTAMP_NTZ, launcher_up BOOLEAN""",
    "symptom_vectors": "vector_id BIGINT, family STRING, device_id STRING, embedding ARRAY<FLOAT>",
    "cause_catalog": """
        cause_id BIGINT, family STRING, cause STRING, indicators ARRAY<STRING>, description STRING, root_cause STRING,
        checks ARRAY<STRUCT<feature: STRING, above: DOUBLE, below: DOUBLE>>, embedding ARRAY<FLOAT>""",
}
