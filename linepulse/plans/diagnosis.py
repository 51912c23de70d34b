"""Root cause analysis jobs and reports for unhealthy devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_if, desc, expr, inline, struct

from linepulse.families import COPPER, FIBRE, Family
from linepulse.functions.health import needs_technician
from linepulse.models import language
from linepulse.operators import causes, neighbours, replies
from linepulse.operators.cleaning import (
    DEVICE_KEY,
    build_device_snapshot,
    get_latest_readings,
    label_or_unknown,
)
from linepulse.operators.scoring import is_unhealthy, get_latest_scores
from linepulse.plans.snapshots import read_snapshot, write_snapshot
from linepulse.session import run_concurrently
from linepulse.sources.formats import observe_metrics, write_parquet, write_records
from linepulse.sources.tables import read_fleet, read_table
from linepulse.sources.workspace import Workspace, collect_summary
from linepulse.toolkit.frames import top_n_with_count, spread
from linepulse.toolkit.scratch import materialize
from linepulse.toolkit.small_tables import broadcast_if_small

INDEX_SCHEMA = """
    cause_id BIGINT, slot INT, document STRING, dimensions INT, indexed BOOLEAN, cause STRING, embedding ARRAY<FLOAT>,
    family STRING"""


def fibre_root_cause(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Write the measurements and parsed diagnosis of each degraded or critical fibre device to ``fibre/diagnoses``.

    Returns one row per device whose latest score is not optimal. ``status`` indicates whether the device was
    diagnosed, has no readings, has no reply, or has an unparseable reply.

    If ``rebuild`` is false, the existing snapshot in ``output_dir`` is reused.
    """
    return _root_cause(Workspace.at(spark, output_dir), data_dir, FIBRE, rebuild)


def copper_root_cause(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Write the measurements and parsed diagnosis of each degraded or critical copper line to ``copper/diagnoses``.

    Returns one row per line whose latest score is not optimal. ``status`` indicates whether the line was
    diagnosed, has no readings, has no reply, or has an unparseable reply.

    If ``rebuild`` is false, the existing snapshot in ``output_dir`` is reused.
    """
    return _root_cause(Workspace.at(spark, output_dir), data_dir, COPPER, rebuild)


def cause_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one document and embedding per knowledge base cause to ``cause_index``, partitioned by family.

    Returns one row per cause. Causes with a missing, short or non-finite embedding keep their slot but are excluded
    from search.
    """
    workspace = Workspace.at(spark, output_dir)
    documents = causes.build_cause_documents(
        read_table(spark, data_dir, "cause_catalog")
    )
    observed, metrics = observe_metrics(
        documents,
        indexed=count_if("indexed"),
        unusable_vectors=count_if(~col("indexed")),
    )
    observed.write.mode("overwrite").partitionBy("family").parquet(
        workspace.path("cause_index")
    )
    workspace.report("cause_index", **metrics.get)
    return read_cause_index(workspace).select(
        "cause_id", "family", "slot", "document", "dimensions", "indexed"
    )


def read_cause_index(workspace: Workspace) -> DataFrame:
    """Read the stored index, which holds a cause, document and embedding for each family and slot."""
    return workspace.spark.read.schema(INDEX_SCHEMA).parquet(
        workspace.path("cause_index")
    )


def nearest_causes(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Return the three nearest causes for each symptom embedding, from the index in ``index_dir`` or the catalog.

    Uses exact nearest-neighbour search by squared Euclidean distance within each family to shortlist candidate
    causes for a symptom description.
    """
    cause_vectors = (
        read_cause_index(Workspace.at(spark, index_dir))
        if index_dir
        else read_table(spark, data_dir, "cause_catalog")
    )
    return causes.find_nearest_causes(
        spread(read_table(spark, data_dir, "symptom_vectors")), cause_vectors
    )


def approx_similar_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    target_recall: float = neighbours.TARGET_RECALL,
) -> DataFrame:
    """Return five similar cases for each symptom embedding using approximate nearest-neighbour search.

    The results show support staff the outcomes of similar cases. Distances are exact, but some results may not be
    among the true five nearest. The job fails if it finds too few neighbours or misses ``target_recall``.
    """
    return neighbours.find_approx_neighbours(
        read_table(spark, data_dir, "symptom_vectors"), target_recall=target_recall
    )


def diagnosis_prompts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an LLM prompt for each degraded or critical device to ``prompts``.

    Each prompt contains the device's latest measurements and its family's full knowledge base, and asks for three
    causes in JSON. Devices without readings are skipped.
    """
    prompts = causes.with_prompts(
        _read_unhealthy_devices(spark, data_dir),
        read_table(spark, data_dir, "cause_catalog"),
    )
    records = prompts.select(
        *DEVICE_KEY, "score_id", "health_label", "context", "sentence", "prompt"
    )
    return write_records(records, Workspace.at(spark, output_dir).path("prompts"))


def rank_causes_by_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three causes for each degraded or critical device, using the knowledge base's threshold checks.

    A cause's score is the fraction of its checks that the latest reading satisfies, so the ranking is explainable
    and needs no model.
    """
    ranked = causes.with_ranked_causes(
        _read_unhealthy_devices(spark, data_dir),
        read_table(spark, data_dir, "cause_catalog"),
    )
    return ranked.select(*DEVICE_KEY, inline("ranking"))


def generate_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, model: str
) -> DataFrame:
    """Diagnose each degraded or critical device with an LLM and write the results to ``generated_diagnoses``.

    ``model`` names the client; see :func:`linepulse.models.language.query_llm`. Unparseable replies fall back to the
    knowledge base's checks if at least one matches. ``answered_by`` records the source, or is null if there is none.
    """
    workspace = Workspace.at(spark, output_dir)
    catalog = read_table(spark, data_dir, "cause_catalog")
    devices = causes.with_ranked_causes(
        causes.with_prompts(_read_unhealthy_devices(spark, data_dir), catalog), catalog
    )
    reply = language.query_llm(col("prompt"), model)
    raw_replies = devices.select(
        *DEVICE_KEY,
        "score_id",
        reply.alias("raw_response"),
        language.knowledge_base_reply().alias("fallback"),
    )
    # LLM calls are expensive and non-deterministic, so write the replies before any downstream step reads them.
    resolved_replies = replies.parse_replies(
        write_parquet(raw_replies, workspace.path("model_replies"))
    ).selectExpr(
        *DEVICE_KEY,
        "score_id",
        "CASE WHEN parsed THEN 'language_model' WHEN fallback IS NOT NULL THEN 'knowledge_base' END AS answered_by",
        "if(parsed, raw_response, fallback) AS raw_response",
    )
    parsed = replies.parse_replies(resolved_replies, numbers_as_text=True).withColumn(
        "summary", replies.cause_summary()
    )
    diagnoses = parsed.select(
        *DEVICE_KEY,
        "score_id",
        "answered_by",
        "principal_cause",
        "summary",
        "explanation",
        "advice",
    )
    return write_records(diagnoses, workspace.path("generated_diagnoses"))


def parse_diagnosis_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract causes and percentages from each reply, keeping the raw text when parsing fails.

    Returns one row per distinct reply. Text around the JSON is ignored, but malformed JSON is not repaired.
    """
    return replies.flatten_replies(read_table(spark, data_dir, "diagnosis_replies"))


def diagnosis_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-line summary of each diagnosed device's probable causes and percentages, for support staff.

    Only the latest reply per device is used. If it cannot be parsed, the device is omitted because an older diagnosis
    could be misleading.
    """
    workspace = Workspace.at(spark, output_dir)
    latest = replies.get_latest_replies(
        read_table(spark, data_dir, "diagnosis_replies"), DEVICE_KEY
    )
    summaries = replies.parse_replies(latest, numbers_as_text=True).select(
        *DEVICE_KEY,
        "reply_id",
        array_size("causes").alias("causes"),
        replies.cause_summary().alias("summary"),
        "parsed",
    )
    stored = write_parquet(summaries, workspace.path("diagnosis_summary"))
    counts = stored.groupBy("family").agg(
        count_if("parsed").alias("parsed"), expr("count_if(NOT parsed) AS unparsed")
    )
    workspace.report("diagnosis_summary", families=collect_summary(counts))
    return stored.filter("parsed").drop("parsed")


def diagnosis_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of the LLM's principal cause against the technician's ground-truth label.

    Returns one row per family and true cause, covering devices whose latest label is in the knowledge base.
    Unparseable replies count as incorrect.
    """

    def get_latest_labels(readings: DataFrame, _: Family) -> DataFrame:
        return get_latest_readings(
            readings.filter(col("device_id").isNotNull()), ["root_cause"]
        )

    predicted_causes = replies.get_principal_causes(
        read_table(spark, data_dir, "diagnosis_replies")
    )
    labelled_predictions = predicted_causes.join(
        read_fleet(spark, data_dir, get_latest_labels), DEVICE_KEY
    )
    return causes.evaluate_diagnoses(
        labelled_predictions, read_table(spark, data_dir, "cause_catalog")
    )


def dispatch_worklist(
    spark: SparkSession, data_dir: str, *, length: int = 20
) -> DataFrame:
    """Return the top ``length`` devices per city that need a technician, with the diagnosed cause if available.

    Devices are ranked by highest critical probability, then by oldest score. Both families are ranked together, and
    ``waiting`` is the total number of devices in the city that need a visit.
    """
    candidates = get_latest_scores(
        read_table(spark, data_dir, "model_scores"), ["city"]
    ).filter(needs_technician())
    projected = candidates.select(
        label_or_unknown("city"), *DEVICE_KEY, "score_id", "scored_at", "p_critical"
    )
    order = [desc("p_critical"), "scored_at", "score_id"]
    worklist = materialize(
        top_n_with_count(projected, "city", order, length, "waiting")
    )
    score_ids = broadcast_if_small(worklist.select("score_id"))
    matched_replies = read_table(spark, data_dir, "diagnosis_replies").join(
        score_ids, "score_id", "left_semi"
    )
    diagnosed = replies.parse_replies(
        worklist.join(
            replies.get_latest_replies(matched_replies, ["score_id"]),
            "score_id",
            "left",
        )
    )
    return diagnosed.select(
        "city",
        "place",
        *DEVICE_KEY,
        "score_id",
        "p_critical",
        "principal_cause",
        "waiting",
    )


def _read_unhealthy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices whose latest score is degraded or critical, with the features of their latest reading."""
    features = read_fleet(
        spark,
        data_dir,
        lambda readings, family: build_device_snapshot(readings, family, attributes=()),
    )
    return (
        get_latest_scores(read_table(spark, data_dir, "model_scores"))
        .filter(is_unhealthy())
        .join(features, DEVICE_KEY)
    )


def _root_cause(
    workspace: Workspace, data_dir: str, family: Family, rebuild: bool
) -> DataFrame:
    spark = workspace.spark
    family_scores = read_table(spark, data_dir, "model_scores").filter(
        col("family") == family.name
    )
    scores, score_metrics = observe_metrics(
        get_latest_scores(family_scores), ignored_as_optimal=count_if(~is_unhealthy())
    )
    candidates, _ = run_concurrently(
        spark,
        lambda: materialize(scores.filter(is_unhealthy())),
        lambda: rebuild and write_snapshot(workspace, data_dir, family),
    )
    snapshot = read_snapshot(workspace, family).select(
        "device_id", struct(*family.features).alias("measurements")
    )
    matched_replies = replies.get_replies_for_scores(
        read_table(spark, data_dir, "diagnosis_replies"), candidates
    )
    joined = candidates.join(snapshot, "device_id", "left").join(
        matched_replies, "score_id", "left"
    )
    counters = {name: count_if(col("status") == name) for name in replies.STATUSES}
    records, status_metrics = observe_metrics(
        replies.build_diagnosis_records(joined), **counters
    )
    stored = write_records(records, workspace.path(family.name, "diagnoses"))
    workspace.report(
        f"{family.name}_root_cause", **status_metrics.get, **score_metrics.get
    )
    diagnosis_columns = (
        f"diagnostic.{name}" for name in ("principal_cause", "explanation", "advice")
    )
    score_columns = ("score_id", "score.predicted_class", "score.confidence")
    return stored.select(
        "device_id",
        *score_columns,
        "measurements.*",
        "status",
        *diagnosis_columns,
        "raw_response",
    )
