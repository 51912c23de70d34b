"""DuckDB SQL equivalents of the jobs in :mod:`linepulse.plans.training` that do not require a model."""

from linepulse.plans.common_sql import union_families, snapshot

CLASS_BALANCE_WEIGHTS = f"""
    WITH classes AS (
        SELECT family, health_score, count(*) AS devices, sum(count(*)) OVER (PARTITION BY family) AS fleet
        FROM {union_families(snapshot)} WHERE health_score IN (0, 1, 2) GROUP BY family, health_score),
    shares AS (SELECT *, ceil(fleet / 5)::BIGINT AS seats, devices * seats // fleet AS whole FROM classes),
    split AS (
        SELECT family, health_score, devices,
               (whole + (row_number() OVER (PARTITION BY family ORDER BY devices * seats % fleet DESC, health_score)
                         <= seats - sum(whole) OVER (PARTITION BY family))::INT)::BIGINT AS test_devices
        FROM shares)
    SELECT *, sum(train_devices) OVER fleet
              / nullif(count(*) FILTER (train_devices > 0) OVER fleet * train_devices, 0) AS weight
    FROM (SELECT *, devices - test_devices AS train_devices FROM split)
    WINDOW fleet AS (PARTITION BY family)"""
