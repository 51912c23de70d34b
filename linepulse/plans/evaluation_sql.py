"""DuckDB SQL equivalents of the jobs in :mod:`linepulse.plans.evaluation`."""

from linepulse.plans.common_sql import SCORES

_LABELLED_SCORES = f"(FROM {SCORES} WHERE health_score IN (0, 1, 2))"
_TEST_SCORES = f"(FROM {_LABELLED_SCORES} WHERE data_split = 'test')"


def _class_metrics_sql(group_keys: str) -> str:
    return f"""(
        SELECT {group_keys}, label, count(*) FILTER (health_score = label) AS support,
               count(*) FILTER (health_score = predicted) AS hits,
               coalesce(hits / nullif(count(*) FILTER (predicted = label), 0), 0) AS precision,
               coalesce(hits / nullif(support, 0), 0) AS recall,
               2 * hits / (support + count(*) FILTER (predicted = label)) AS f1
        FROM (SELECT *, unnest(list_distinct([health_score, predicted])) AS label FROM {_TEST_SCORES})
        GROUP BY {group_keys}, label)"""


MODEL_EVALUATION_GATE = f"""
    WITH test AS (
        SELECT family, model_version, sum(support)::BIGINT AS n_test, sum(hits) / sum(support) AS accuracy,
               avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro,
               sum(f1 * support) / sum(support) AS f1_weighted,
               coalesce(max(recall) FILTER (label = 1), 0) AS degraded_recall
        FROM {_class_metrics_sql("family, model_version")} GROUP BY ALL),
    train AS (
        SELECT family, model_version, count(*) AS n, avg((health_score = predicted)::DOUBLE) AS train_accuracy
        FROM {_LABELLED_SCORES} WHERE data_split = 'train' GROUP BY ALL)
    SELECT family, model_version, coalesce(n, 0) AS n_train, n_test, train_accuracy, accuracy, precision_macro,
           recall_macro, f1_macro, f1_weighted, degraded_recall, train_accuracy - accuracy AS gap,
           CASE WHEN gap < 0.10 THEN 'good' WHEN gap < 0.15 THEN 'moderate' WHEN gap >= 0.15 THEN 'high' END
               AS overfit_status,
           degraded_recall < 0.55 AS trigger_retraining,
           coalesce(accuracy >= 0.80 AND f1_macro >= 0.75 AND overfit_status != 'high', false) AS gate_passed
    FROM test LEFT JOIN train USING (family, model_version)"""

CONFUSION_MATRIX = f"""
    SELECT family, model_version, truth::INT AS true_class, guess::INT AS predicted,
           count(*) FILTER (health_score = truth AND s.predicted = guess) AS n,
           coalesce(100 * n / nullif(count(*) FILTER (health_score = truth), 0), 0) AS row_percent
    FROM {_TEST_SCORES} s, range(3) truths(truth), range(3) guesses(guess)
    GROUP BY family, model_version, truth, guess"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS {_class_metrics_sql("family, model_version")}
    SELECT family, model_version, ['optimal', 'degraded', 'critical'][label + 1] AS entry,
           precision, recall, f1, support
    FROM classes
    UNION ALL
    SELECT family, model_version, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT family, model_version, 'weighted_avg', sum(precision * support) / sum(support),
           sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT family, model_version, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY ALL"""

PER_VENDOR_EVALUATION = f"""
    SELECT model_version, vendor, sum(support)::BIGINT AS n_test, sum(hits) / sum(support) AS accuracy,
           avg(f1) AS f1_macro
    FROM {_class_metrics_sql("family, model_version, vendor")}
    WHERE family = 'fibre' AND vendor IN ('ZORVEK', 'QUILMA') GROUP BY ALL"""

VERSION_DISAGREEMENT = f"""
    WITH latest AS (
        FROM {SCORES} QUALIFY
        row_number() OVER (PARTITION BY family, model_version, device_id ORDER BY scored_at DESC, score_id DESC) = 1)
    SELECT family, a.model_version AS version_a, b.model_version AS version_b, count(*) AS devices,
           count(*) FILTER (b.predicted > a.predicted) AS escalated,
           count(*) FILTER (b.predicted < a.predicted) AS relaxed,
           avg((a.predicted = b.predicted)::DOUBLE) AS agreement,
           avg(b.p_critical - a.p_critical) AS mean_critical_shift
    FROM latest a JOIN latest b USING (family, device_id) WHERE a.model_version < b.model_version GROUP BY ALL"""
