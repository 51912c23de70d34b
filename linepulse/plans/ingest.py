"""Jobs that ingest uploaded and exported files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from linepulse.families import (
    ALL_FEATURES,
    COPPER,
    FAMILIES,
    FAMILY_NAMES,
    FIBRE,
    Family,
)
from linepulse.functions.numbers import first_match
from linepulse.operators import uploads
from linepulse.operators.cleaning import (
    DEVICE_KEY,
    fill_with_means,
    get_latest_readings,
)
from linepulse.plans.snapshots import store_snapshot
from linepulse.session import map_concurrently, run_concurrently
from linepulse.sources import raw_files
from linepulse.sources.formats import write_by_outcome, write_parquet, write_records
from linepulse.sources.knowledge_base import read_knowledge_base
from linepulse.sources.tables import (
    conform_to_schema,
    create_table,
    read_table,
    table_path,
)
from linepulse.sources.workspace import Workspace, collect_summary
from linepulse.toolkit import files
from linepulse.toolkit.frames import union_all
from linepulse.toolkit.scratch import materialize

LAYOUTS = {FIBRE: uploads.FIBRE_LAYOUT, COPPER: uploads.COPPER_LAYOUT}


def fibre_vendor_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest version of every fibre vendor's CSV files into one typed dataset, tagged by vendor.

    Returns one row per accepted line. Unparseable numbers become null; lines with malformed quoting, the wrong number
    of fields or an invalid timestamp are rejected.

    Writes accepted and quarantined lines to ``fibre/lines``. Files whose columns differ from the vendors' common
    schema are listed in ``fibre/odd_layouts``.
    """
    workspace = Workspace.at(spark, output_dir)
    csv_uploads = read_table(spark, data_dir, "csv_uploads")
    lines = _write_lines(workspace, csv_uploads, FIBRE)
    headers = lines.filter(col("outcome") == uploads.HEADER)
    keys = csv_uploads.select("upload_id", "object_key")
    layout_mismatches = uploads.find_layout_mismatches(
        headers.join(keys, "upload_id"), uploads.FIBRE_LAYOUT
    )
    run_concurrently(
        spark,
        lambda: _report_lines(workspace, lines, FIBRE),
        lambda: write_records(
            layout_mismatches, workspace.path(FIBRE.name, "odd_layouts")
        ),
    )
    return _accepted(lines, FIBRE).withColumnRenamed("feed", "vendor")


def copper_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the latest version of every copper CSV file, in the current or legacy layout, into one typed dataset.

    Returns one row per accepted line. The legacy layout's CamelCase columns are mapped to the current names, and its
    missing columns are null.

    Writes accepted and quarantined lines to ``copper/lines``.
    """
    workspace = Workspace.at(spark, output_dir)
    lines = _write_lines(workspace, read_table(spark, data_dir, "csv_uploads"), COPPER)
    _report_lines(workspace, lines, COPPER)
    return _accepted(lines, COPPER).drop("feed")


def csv_to_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate both families' CSV uploads, impute missing values and build the snapshots used for training.

    Returns one row per family and device, from its latest accepted line. Each run is a full refresh from each object's
    latest upload, so late-arriving and replaced uploads leave no stale data from earlier runs.

    Writes ``<family>/lines`` (including quarantined lines), ``<family>/snapshot`` and the ``readings`` directory, which
    is valid input for any job that consumes readings. In ``readings``, rates and error counts are rounded to integers.
    """
    workspace = Workspace.at(spark, output_dir)
    csv_uploads = read_table(spark, data_dir, "csv_uploads")

    def build_family_snapshot(family: Family) -> tuple[DataFrame, dict]:
        lines = _write_lines(workspace, csv_uploads, family)
        readings = uploads.with_reading_ids(
            _accepted(lines, family), csv_uploads
        ).withColumnRenamed("feed", "vendor")
        snapshot_columns = [*family.features, "health_score", *family.metadata]
        origin = struct("upload_id", "measured_at").alias("origin")
        latest_readings = get_latest_readings(
            readings, [origin, *snapshot_columns], rows=count("*")
        )
        readings_path = table_path(workspace.path("readings"), family.table)
        snapshot, counts, _ = run_concurrently(
            spark,
            lambda: materialize(
                fill_with_means(latest_readings, readings, family.features)
            ),
            lambda: _report_lines(workspace, lines, family),
            lambda: write_parquet(
                conform_to_schema(readings, family.table), readings_path
            ),
        )
        return snapshot.withColumn("family", lit(family.name)), counts | store_snapshot(
            workspace, snapshot, family
        )

    snapshots, reports = zip(
        *map_concurrently(spark, build_family_snapshot, FAMILIES), strict=True
    )
    workspace.report("csv_to_snapshot", **dict(zip(FAMILY_NAMES, reports, strict=True)))
    return union_all(snapshots).select(
        *DEVICE_KEY, "origin.*", *ALL_FEATURES, "health_score", "vendor", "city"
    )


def csv_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, empty and unparseable numeric values per feed and column across all uploads.

    Ingestion silently converts invalid numbers to null, so use this report to detect a broken feed. Older versions
    of each file are included.
    """
    return uploads.profile_field_quality(read_table(spark, data_dir, "csv_uploads"))


def collect_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the small CSV files under ``<data_dir>/<feed>/`` into a new ``csv_uploads`` table in ``output_dir``."""
    return create_table(
        raw_files.read_uploads(spark, data_dir),
        Workspace.at(spark, output_dir).root,
        "csv_uploads",
    )


def import_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    family: Family = FIBRE,
) -> DataFrame:
    """Append CSV exports of any size, all with the same header, to the readings table in ``output_dir``.

    Each batch's reading IDs start after the existing ones, and re-importing the same files is a no-op. Invalid lines
    are quarantined under ``imports``.
    """
    workspace = Workspace.at(spark, output_dir)
    source_files = {
        data_dir + name: stamp
        for name, stamp in files.list_data_files(spark, data_dir).items()
    }
    batch_dir = workspace.path("imports", family.table, files.fingerprint(source_files))
    if not files.is_committed(spark, batch_dir):
        reading_id = col("line_id") + _reserve_start_id(workspace, batch_dir, family)
        lines = materialize(
            raw_files.read_readings(spark, data_dir, family).withColumn(
                "reading_id", reading_id
            )
        )
        rejected = write_parquet(
            lines.select("reject_reason", "line").dropna(how="all"),
            f"{batch_dir}/quarantine",
        )
        accepted = conform_to_schema(
            lines.filter("reject_reason IS NULL"), family.table
        )
        accepted.write.mode("append").parquet(table_path(workspace.root, family.table))
        workspace.report(
            f"{family.name}_import",
            folder=batch_dir,
            lines=lines.count(),
            refused=rejected.count(),
        )
        files.commit(spark, batch_dir)
    return read_table(spark, workspace.root, family.table)


def import_knowledge_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the causes in ``fibre.json`` and ``copper.json`` into a new ``cause_catalog`` table in ``output_dir``.

    Threshold indicators on a latest value become the catalog's checks. All parsed indicators, including those on
    ratios and histories, are written to ``cause_rules.json`` for the history rankings. Unparsed indicators are listed
    in the report.
    """
    workspace = Workspace.at(spark, output_dir)
    knowledge_base = read_knowledge_base(spark, data_dir)
    catalog = create_table(knowledge_base.catalog, workspace.root, "cause_catalog")
    files.write_json(spark, workspace.path("cause_rules.json"), knowledge_base.rules)
    workspace.report("import_knowledge_base", unread_indicators=knowledge_base.unread)
    return catalog


def _reserve_start_id(workspace: Workspace, batch_dir: str, family: Family) -> int:
    """Return the batch's start ID, persisted so that retrying an interrupted import only adds exact duplicates."""
    spark = workspace.spark
    path = f"{batch_dir}/first_id.json"
    if not files.exists(spark, path):
        max_id = None
        if files.exists(spark, table_path(workspace.root, family.table)):
            max_id = (
                read_table(spark, workspace.root, family.table)
                .agg(F.max("reading_id"))
                .first()[0]
            )
        files.write_json(spark, path, 0 if max_id is None else max_id + 1)
    return files.read_json(spark, path)


def _write_lines(
    workspace: Workspace, csv_uploads: DataFrame, family: Family
) -> DataFrame:
    """Parse the family's latest uploads in a single pass and overwrite ``<family>/lines``."""
    latest = uploads.get_latest_uploads(csv_uploads).filter(
        (col("feed") == uploads.COPPER_FEED) == (family is COPPER)
    )
    reason = col("reject_reason")
    outcome = first_match(
        [(reason.isNull(), "accepted"), (reason == uploads.HEADER, uploads.HEADER)],
        "quarantined",
    )
    return write_by_outcome(
        uploads.parse_lines(latest, LAYOUTS[family]),
        workspace.path(family.name, "lines"),
        outcome,
    )


def _report_lines(
    workspace: Workspace, lines: DataFrame, family: Family
) -> dict[str, int]:
    outcome = coalesce("reject_reason", "outcome").alias("outcome")
    data_lines = lines.filter(col("outcome") != uploads.HEADER)
    counts = collect_summary(
        data_lines.groupBy("feed", outcome).agg(count("*").alias("lines"))
    )
    workspace.report(f"{family.name}_ingest", lines=counts)
    accepted_count = sum(row["lines"] for row in counts if row["outcome"] == "accepted")
    return {
        "lines_accepted": accepted_count,
        "lines_rejected": sum(row["lines"] for row in counts) - accepted_count,
    }


def _accepted(lines: DataFrame, family: Family) -> DataFrame:
    return lines.filter("outcome = 'accepted'").select(
        "upload_id", "line_no", *LAYOUTS[family].typed_columns, "feed"
    )
