"""DuckDB SQL reference queries for the :mod:`linepulse.plans.diagnosis` jobs that produce exact results."""

from linepulse.plans.common_sql import (
    FEATURES,
    LATEST_SCORES,
    NEWEST_FIRST,
    READINGS,
    REPLIES,
    union_families,
    json_string,
    latest_replies,
    snapshot,
)

_IS_VALID_VECTOR = "coalesce(len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32, false)"


def _root_cause(family: str) -> str:
    return f"""
        SELECT s.device_id, score_id, predicted_class, greatest(p_optimal, p_degraded, p_critical) AS confidence,
               {", ".join(FEATURES[family])},
               CASE WHEN reading_id IS NULL THEN 'not_found' WHEN reply_id IS NULL THEN 'no_reply'
                    WHEN parsed THEN 'diagnosed' ELSE 'unparsed' END AS status,
               if(status = 'diagnosed', r.principal_cause, NULL) AS principal_cause,
               if(status = 'diagnosed', {json_string("doc", "$.diagnostic.explication")}, NULL) AS explanation,
               if(status = 'diagnosed', {json_string("doc", "$.diagnostic.action_recommandee")}, NULL) AS advice,
               if(status = 'unparsed', r.raw_response, NULL) AS raw_response
        FROM {LATEST_SCORES} s LEFT JOIN ({snapshot(family)}) USING (device_id)
             LEFT JOIN {latest_replies("score_id")} r USING (score_id)
        WHERE s.family = '{family}' AND predicted > 0"""


FIBRE_ROOT_CAUSE = _root_cause("fibre")

COPPER_ROOT_CAUSE = _root_cause("copper")

CAUSE_INDEX_BUILD = f"""
    SELECT cause_id, family, (row_number() OVER (PARTITION BY family ORDER BY cause_id) - 1)::INT AS slot,
           concat('Cause: ', cause, chr(10), 'Indicateurs: ', array_to_string(indicators, ', '), chr(10),
                  'Description: ', description) AS document,
           len(embedding)::INT AS dimensions, {_IS_VALID_VECTOR} AS indexed
    FROM cause_catalog"""

NEAREST_CAUSES = f"""
    SELECT vector_id, device_id,
           (row_number() OVER (PARTITION BY vector_id ORDER BY squared_distance, cause_id))::INT AS cause_rank,
           cause_id, cause, squared_distance
    FROM (SELECT vector_id, device_id, cause_id, cause,
                 list_sum([(v.embedding[i]::DOUBLE - c.embedding[i]::DOUBLE) ** 2 FOR i IN range(1, 33)])
                     AS squared_distance
          FROM (FROM symptom_vectors WHERE {_IS_VALID_VECTOR}) v
               JOIN (FROM cause_catalog WHERE {_IS_VALID_VECTOR}) c USING (family))
    QUALIFY cause_rank <= 3"""

_MEASURE = "CASE c.feature {} END".format(
    " ".join(
        f"WHEN '{name}' THEN {name}" for names in FEATURES.values() for name in names
    )
)

RANK_CAUSES_BY_CHECKS = f"""
    WITH scored AS (
        SELECT family, device_id, cause_id, cause,
               coalesce(len([c FOR c IN checks IF {_MEASURE} > coalesce(c.above, '-inf')
                                              AND {_MEASURE} < coalesce(c.below, 'inf')])
                        / nullif(len(checks), 0), 0) AS score
        FROM (SELECT family, device_id FROM {LATEST_SCORES} WHERE predicted > 0)
             JOIN {union_families(snapshot)} USING (family, device_id) JOIN cause_catalog USING (family)),
    best AS (
        SELECT family, device_id,
               (row_number() OVER (PARTITION BY family, device_id ORDER BY score DESC, cause_id))::INT AS cause_rank,
               cause_id, cause, score
        FROM scored QUALIFY cause_rank <= 3)
    SELECT *, coalesce(100 * score / nullif(sum(score) OVER (PARTITION BY family, device_id), 0), 0) AS probability
    FROM best"""


def _cause_sql(rank: int) -> str:
    return f"if(parsed, {json_string('doc', f'$.diagnostic.probabilites.cause_{rank}.nom')}, NULL) AS cause_{rank}"


def _percent_sql(rank: int) -> str:
    path = f"'$.diagnostic.probabilites.cause_{rank}.probabilite'"
    return rf"""
        try_cast(CASE WHEN NOT parsed THEN NULL
                      WHEN json_type(doc, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN doc ->> {path}
                      WHEN json_type(doc, {path}) = 'VARCHAR'
                      THEN regexp_extract(doc ->> {path}, '^ *(\d+(\.\d+)?) *%? *$', 1) END AS DOUBLE)
        AS percent_{rank}"""


PARSE_DIAGNOSIS_REPLIES = f"""
    SELECT reply_id, device_id, parsed, principal_cause, {_cause_sql(1)}, {_cause_sql(2)}, {_cause_sql(3)},
           {_percent_sql(1)}, {_percent_sql(2)}, {_percent_sql(3)},
           coalesce(abs(percent_1 + percent_2 + percent_3 - 100) <= 0.01, false) AS sums_to_100,
           if(parsed, NULL, r.raw_response) AS raw_response
    FROM {REPLIES} r"""


def _member_text_sql(member: str) -> str:
    return f"if(json_type(m, '$.{member}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), m ->> '$.{member}', '?')"


DIAGNOSIS_SUMMARY = f"""
    SELECT family, device_id, reply_id, len(members)::INT AS causes,
           coalesce(array_to_string([{_member_text_sql("nom")} || ' (' || {_member_text_sql("probabilite")} || ')' FOR m IN members],
                                    ' | '), '') AS summary
    FROM (SELECT *, json_extract(doc, '$.diagnostic.probabilites.*') AS members
          FROM {latest_replies("family, device_id")} WHERE parsed)"""

DIAGNOSIS_ACCURACY = f"""
    WITH labelled AS (
        SELECT family, device_id, lower(trim(root_cause, ' ')) AS true_cause FROM {READINGS}
        QUALIFY row_number() OVER (PARTITION BY family, device_id {NEWEST_FIRST}) = 1),
    causes AS (SELECT family, cause_id, cause, lower(trim(root_cause, ' ')) AS label FROM cause_catalog),
    named AS (
        SELECT family, device_id, true_cause,
               min(cause_id) FILTER (contains(lower(principal_cause), lower(cause))) AS cause_id
        FROM {latest_replies("family, device_id")} JOIN labelled USING (family, device_id) JOIN causes USING (family)
        GROUP BY ALL HAVING bool_or(label = true_cause))
    SELECT family, true_cause, count(*) AS devices, count(cause_id) AS recognised,
           count(*) FILTER (label = true_cause) AS correct, correct / devices AS accuracy
    FROM named LEFT JOIN causes USING (family, cause_id) GROUP BY family, true_cause"""

DISPATCH_WORKLIST = f"""
    SELECT coalesce(s.city, 'UNKNOWN') AS city,
           (row_number() OVER (in_city ORDER BY p_critical DESC, scored_at, score_id))::INT AS place,
           s.family, s.device_id, score_id, p_critical, principal_cause, count(*) OVER in_city AS waiting
    FROM {LATEST_SCORES} s LEFT JOIN {latest_replies("score_id")} USING (score_id)
    WHERE p_critical > 0.7 WINDOW in_city AS (PARTITION BY coalesce(s.city, 'UNKNOWN')) QUALIFY place <= 20"""
