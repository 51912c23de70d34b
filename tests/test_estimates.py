from bisect import bisect_left, bisect_right

import pytest

from linepulse.plans import profiles
from linepulse.plans.common_sql import READINGS
from linepulse.plans.profiles_sql import FEATURE_VALUES
from tests.comparing import connect


@pytest.fixture(params=["fleet", "awkward_fleet"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_devices_are_within_tolerance_of_exact_counts(spark, folder):
    exact = connect(folder).sql(f"""
        SELECT family, breakdown, if(contains(breakdown, 'day'), measured_at::DATE::VARCHAR, 'ALL'),
               if(contains(breakdown, 'city'), coalesce(city, 'UNKNOWN'), 'ALL'), count(DISTINCT device_id)
        FROM (SELECT *, unnest(['day_city', 'day', 'city', 'total']) AS breakdown FROM {READINGS})
        WHERE device_id IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL""")
    estimates = sorted(profiles.approx_active_devices(spark, folder).collect())
    counts = sorted(exact.fetchall())
    for estimate, (*group_key, count) in zip(estimates, counts, strict=True):
        assert list(estimate[:4]) == group_key and abs(estimate.devices - count) <= max(
            2, 0.05 * count
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = connect(folder).sql(f"""
        SELECT family, feature, health_score, list(value ORDER BY value) FROM {FEATURE_VALUES}
        WHERE value IS NOT NULL AND health_score IN (0, 1, 2) GROUP BY ALL""")
    groups = {row[:3]: row[3] for row in exact.fetchall()}
    rows = profiles.approx_measure_quantiles(spark, folder).collect()
    assert len(rows) == 7 * len(groups)
    for row in rows:
        values = groups[row[:3]]
        target_rank = row.n * row.pct / 100
        tol = 0.002 * row.n + 1
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        assert (
            row.n == len(values)
            and min_rank <= max_rank
            and min_rank - tol <= target_rank <= max_rank + tol
        )
