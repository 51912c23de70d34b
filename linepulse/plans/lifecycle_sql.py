"""DuckDB SQL equivalents of the jobs in :mod:`linepulse.plans.lifecycle` that do not require a model."""


def _promotion_decisions_sql(margin: float) -> str:
    return f"""
        WITH RECURSIVE runs AS MATERIALIZED (
            SELECT run_id, site_id, family, finished_at, metrics IS NULL AS is_blank,
                   if(NOT isnan(metrics.accuracy), metrics.accuracy, 0) AS accuracy,
                   if(NOT isnan(metrics.f1_macro), metrics.f1_macro, 0) AS f1_macro,
                   row_number() OVER (PARTITION BY site_id, family ORDER BY finished_at, run_id) AS turn
            FROM model_runs),
        contests AS (
            SELECT DISTINCT site_id, family, 0::BIGINT AS turn, NULL::BIGINT AS run_id, NULL::VARCHAR AS decision,
                   NULL::BIGINT AS champion_before, NULL::BIGINT AS champion_after
            FROM runs
            UNION ALL
            SELECT r.site_id, r.family, r.turn, r.run_id,
                   CASE WHEN r.is_blank THEN 'skipped' WHEN c.run_id IS NULL THEN 'initial'
                        WHEN r.accuracy > c.accuracy + {margin}::DOUBLE THEN 'better_accuracy'
                        WHEN abs(r.accuracy - c.accuracy) <= {margin}::DOUBLE AND r.f1_macro > c.f1_macro
                        THEN 'better_f1' ELSE 'kept' END AS verdict,
                   c.run_id, if(verdict IN ('skipped', 'kept'), c.run_id, r.run_id)
            FROM contests p JOIN runs r ON r.site_id = p.site_id AND r.family = p.family AND r.turn = p.turn + 1
                 LEFT JOIN runs c ON c.run_id = p.champion_after)"""


CHAMPION_PROMOTION = f"""
    {_promotion_decisions_sql(0.0)}
    SELECT site_id, family, run_id, finished_at, accuracy, f1_macro, challengers, promotions
    FROM (SELECT arg_max(champion_after, turn) AS run_id, count(*) AS challengers,
                 count(*) FILTER (decision != 'kept') AS promotions
          FROM contests WHERE decision != 'skipped' GROUP BY site_id, family)
         JOIN runs USING (run_id)"""

PROMOTION_HISTORY = f"""
    {_promotion_decisions_sql(0.01)}
    SELECT run_id, site_id, family, decision, champion_before, champion_after FROM contests WHERE turn > 0"""

_FLAGGED_RUNS = """(
    SELECT *, coalesce(metrics.accuracy < 0.80, false) AS low_accuracy,
           coalesce(metrics.trigger_retraining, false) AS low_recall
    FROM model_runs)"""

DEGRADATION_ALERTS = f"""
    SELECT site_id, family, unnest(last(struct_pack(run_id, low_accuracy, low_recall) ORDER BY finished_at, run_id)),
           count(*) AS degraded_runs, min(finished_at) AS degraded_since
    FROM (FROM {_FLAGGED_RUNS} QUALIFY bool_and(low_accuracy OR low_recall)
          OVER (PARTITION BY site_id, family ORDER BY finished_at DESC, run_id DESC))
    GROUP BY site_id, family"""

_POLLS = """(
    SELECT *, row_number() OVER in_time AS turn, min(polled_at) OVER in_time AS first_poll_at,
           max(fibre_modified_at) OVER earlier AS fibre_seen, max(copper_modified_at) OVER earlier AS copper_seen
    FROM (SELECT DISTINCT * FROM watcher_polls)
    WINDOW in_time AS (PARTITION BY site_id ORDER BY polled_at, poll_id),
           earlier AS (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

NEW_DATA_SIGNALS = " UNION ALL ".join(
    f"""SELECT poll_id, '{family}' AS family, site_id, polled_at, {family}_modified_at AS modified_at,
               {family}_seen AS previous_modified_at
        FROM {_POLLS} WHERE {family}_modified_at > {family}_seen"""
    for family in ("fibre", "copper")
)


_EMPTY_RUNS = """(
    SELECT 0 AS site_id, '' AS family, 0 AS run_id, NULL::TIMESTAMP AS finished_at, false AS low_accuracy,
           false AS low_recall)"""


def poll_outcomes(runs_sql: str = _EMPTY_RUNS) -> str:
    """Build the query that returns every poll with a reason to retrain, along with its outcome.

    Degraded models in ``runs_sql`` also count as reasons to retrain.
    """
    return f"""
        WITH RECURSIVE runs AS (
            FROM {runs_sql}
            QUALIFY row_number() OVER (PARTITION BY site_id, family, finished_at ORDER BY run_id DESC) = 1),
        polls AS MATERIALIZED (
            SELECT p.*,
                   nullif(concat_ws(' ; ', if(fibre_modified_at > fibre_seen, 'data:fibre', NULL),
                                    if(copper_modified_at > copper_seen, 'data:copper', NULL)), '') AS of_data,
                   nullif(concat_ws(' ; ', if(f.low_accuracy, 'accuracy:fibre', NULL),
                                    if(f.low_recall, 'recall:fibre', NULL), if(c.low_accuracy, 'accuracy:copper', NULL),
                                    if(c.low_recall, 'recall:copper', NULL)), '') AS of_models
            FROM {_POLLS} p
                 ASOF LEFT JOIN (FROM runs WHERE family = 'fibre') f
                     ON p.site_id = f.site_id AND p.polled_at >= f.finished_at
                 ASOF LEFT JOIN (FROM runs WHERE family = 'copper') c
                     ON p.site_id = c.site_id AND p.polled_at >= c.finished_at),
        launches AS (
            SELECT DISTINCT site_id, 0::BIGINT AS turn, NULL::TIMESTAMP AS launched_at FROM polls
            UNION ALL
            SELECT p.site_id, min(p.turn), min(polled_at)
            FROM launches l JOIN polls p ON p.site_id = l.site_id AND p.turn > l.turn
            WHERE launcher_up AND coalesce(polled_at >= launched_at + INTERVAL 30 MINUTE, true)
                  AND (coalesce(of_data, of_models) IS NOT NULL
                       OR polled_at >= coalesce(launched_at, first_poll_at) + INTERVAL 6 HOUR)
            GROUP BY p.site_id)
        SELECT poll_id, p.site_id, polled_at,
               concat_ws(' ; ', of_data,
                         if(polled_at >= coalesce(launched_at, first_poll_at) + INTERVAL 6 HOUR, 'schedule', NULL),
                         of_models) AS reasons,
               CASE WHEN polled_at < launched_at + INTERVAL 30 MINUTE THEN 'cooldown'
                    WHEN launcher_up THEN 'launched' ELSE 'failed' END AS outcome
        FROM polls p ASOF JOIN launches l ON p.site_id = l.site_id AND p.turn > l.turn
        WHERE reasons != ''"""


RETRAINING_WATCHER = poll_outcomes(_FLAGGED_RUNS)
