"""DuckDB SQL equivalents of the jobs in :mod:`linepulse.plans.serving` that do not require a model."""

from linepulse.plans.common_sql import (
    FEATURES,
    SCORES,
    parse_decimal,
    parse_strict_json,
)

DECISIONS = """
    round_even(greatest(p_optimal, p_degraded, p_critical), 3) AS confidence,
    round_even(p_optimal + p_degraded / 2, 3) AS health, round_even(1 - health, 3) AS risk_score,
    CASE WHEN risk_score < 0.3 THEN 'low' WHEN risk_score < 0.6 THEN 'medium' ELSE 'high' END AS risk_level,
    CASE WHEN risk_score > 0.8 THEN 1 WHEN risk_score > 0.5 THEN 2 ELSE 3 END AS priority_level,
    CASE WHEN p_critical > 0.7 THEN 'dispatch_technician' WHEN p_degraded > 0.7 THEN 'monitor' ELSE 'no_action' END
        AS recommended_action,
    p_critical > 0.8 AND confidence > 0.8 AS auto_ticket"""

DECISION_RECORDS = f"""
    SELECT score_id, family, model_version, device_id, predicted_class, p_optimal, p_degraded, p_critical, {DECISIONS}
    FROM {SCORES}"""

REQUEST_VALIDATION = f"""
    WITH requests AS (
        SELECT request_id, family, {parse_strict_json("payload")} AS doc,
               CASE family WHEN 'fibre' THEN {FEATURES["fibre"]} WHEN 'copper' THEN {FEATURES["copper"]} END AS names,
               CASE WHEN names IS NOT NULL AND json_type(doc, '$.instances') = 'ARRAY'
                         AND list_has_all(['OBJECT'], json_type(doc, '$.instances[*]'))
                    THEN json_extract(doc, '$.instances[*]') END AS listed
        FROM (SELECT DISTINCT * FROM score_requests)),
    cells AS (
        SELECT request_id, instance, instance_no, unnest(names) AS feature, generate_subscripts(names, 1) AS place
        FROM (SELECT *, unnest(listed) AS instance, generate_subscripts(listed, 1) AS instance_no FROM requests)),
    faults AS (
        SELECT request_id, instance_no, feature, json_exists(instance, feature) AS is_present
        FROM cells WHERE {parse_decimal("json_extract_string(instance, feature)")} IS NULL
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY instance_no, place) = 1)
    SELECT request_id, family,
           CASE WHEN names IS NULL THEN 'unknown_model' WHEN listed IS NULL THEN 'malformed'
                WHEN len(listed) = 0 THEN 'empty' WHEN is_present THEN 'bad_value'
                WHEN NOT is_present THEN 'missing_feature' ELSE 'ok' END AS status,
           len(listed)::INT AS instances, instance_no::INT AS instance_no, feature
    FROM requests LEFT JOIN faults USING (request_id)"""
