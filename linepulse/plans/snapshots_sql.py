"""DuckDB SQL equivalents of the jobs in :mod:`linepulse.plans.snapshots`."""

from linepulse.plans.common_sql import snapshot

FIBRE_SNAPSHOT = (
    f"SELECT * EXCLUDE (reading_id, measured_at, row_count) FROM ({snapshot('fibre')})"
)

COPPER_SNAPSHOT = (
    f"SELECT * EXCLUDE (reading_id, measured_at, row_count) FROM ({snapshot('copper')})"
)

INCREMENTAL_SNAPSHOT_MERGE = snapshot("copper")
