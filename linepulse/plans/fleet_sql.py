"""DuckDB SQL equivalents of the jobs in :mod:`linepulse.plans.fleet`."""

from linepulse.plans.common_sql import FEATURES


def _history_causes(family: str, aliases: str, cause_rules: dict[str, str]) -> str:
    """Build the query that ranks the top three causes for each unhealthy device.

    Each feature has a one-letter alias: ``x`` is its last value, ``x0`` its first, and ``x_wild`` flags high variance.
    """
    aggregates = (
        f"""last({name} ORDER BY measured_at, reading_id)::DOUBLE AS {x}, min({name}) AS {x}_min,
            first({name} ORDER BY measured_at, reading_id) AS {x}0, stddev_samp({name}) AS {x}_sd,
            avg({name}) FILTER (hour(measured_at) < 18) - avg({name}) FILTER (hour(measured_at) >= 18) AS {x}_drop"""
        for x, name in zip(aliases, FEATURES[family], strict=True)
    )
    flags = (
        f"coalesce({x}_sd - quantile_cont({x}_sd, 0.75) OVER () > 1e-6, false) AS {x}_wild"
        for x in aliases
    )
    score_queries = (
        f"""SELECT device_id, {position} AS place, '{cause}' AS cause,
                   list_avg([coalesce(holds, false)::INT FOR holds IN [{predicates}]]) AS score
            FROM devices WHERE unwell"""
        for position, (cause, predicates) in enumerate(cause_rules.items())
    )
    return f"""
        WITH devices AS (
            SELECT *, {", ".join(flags)},
                   city IS NOT NULL AND sum(unwell::INT) OVER area >= greatest(3, count(*) OVER area // 2 + 1) AS shared
            FROM (SELECT device_id, {", ".join(aggregates)}, max(measured_at)::DATE AS day,
                         last(city ORDER BY measured_at, reading_id) AS city,
                         last(health_score ORDER BY measured_at, reading_id) IN (1, 2) AS unwell
                  FROM (SELECT DISTINCT * FROM {family}_readings)
                  WHERE device_id IS NOT NULL AND measured_at IS NOT NULL
                        AND {" AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES[family])}
                  GROUP BY device_id)
            WINDOW area AS (PARTITION BY city, day))
        SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY score DESC, place))::INT AS cause_rank,
               cause, score
        FROM ({" UNION ALL ".join(score_queries)}) QUALIFY cause_rank <= 3"""


FIBRE_HISTORY_CAUSES = _history_causes(
    "fibre",
    "trbv",
    {
        "environment": "r < -24 AND r_wild, t < 10 OR t > 65, b > 13000 AND b_wild, v_wild",
        "configuration": "r >= -20 AND r <= -10, b < 12000, t < 60",
        "zone": "r_drop > 1.999999, shared",
        "distance": "r < -24 AND NOT r_wild, b > 12000, t >= 55 AND t <= 65",
        "throttling": "r >= -20 AND r <= -10, b < 11000, t < 55, v >= 3.25 AND v <= 3.35",
        "ageing": "b > 13000 AND b > b0, r < r0, t_min > 60, v_wild",
        "power": "v < 3.1 OR v > 3.5, b_wild, r_wild",
        "macrobend": "r < -24, b > 12000, t > 58, v >= 3.1 AND v <= 3.5",
        "rupture": "r < -28, b > 16000, t > 70",
    },
)

COPPER_HISTORY_CAUSES = _history_causes(
    "copper",
    "cmsae",
    {
        "degradation": "a > 45, s < 12, c < m / 2, e > 100",
        "noise": "s < 6, e > 200, c_wild, NOT a_wild",
        "crosstalk": "s < 10, e > 50, c < m / 2, s_drop > 1.999999",
        "configuration": "c < m / 2, s > 12, a < 40, e < 50",
        "interruptions": "e > 500, s_wild, c_wild, m_wild",
        "distance": "a > 55, m < 4000, s < 8, c > 0.9 * m",
        "throttling": "s > 20, a < 25, e < 10, c < m / 2",
        "ageing": "e > e0, s < s0, c < c0, m < m0",
        "infrastructure": "a < 40, shared",
    },
)
