"""Build the root-cause knowledge base and match devices against it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    format_string,
    ifnull,
    isnan,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from linepulse.families import ALL_FEATURES, FAMILIES, Family
from linepulse.functions import wording
from linepulse.functions.health import top_probability
from linepulse.functions.numbers import map_lookup, safe_ratio
from linepulse.functions.vectors import is_valid_embedding, squared_distance
from linepulse.operators.cleaning import normalize_label
from linepulse.operators.replies import EXPECTED_CAUSE_COUNT
from linepulse.toolkit.frames import evaluate_once
from linepulse.toolkit.small_tables import broadcast_if_small

NEAREST_CAUSES = 3


def _format_cause_entry(heading: Column, entry: Column) -> Column:
    indicators = array_join(entry["indicators"], ", ")
    return format_string(
        "%s: %s\nIndicateurs: %s\nDescription: %s",
        heading,
        entry["cause"],
        indicators,
        entry["description"],
    )


def _group_causes_by_family(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Collect each family's ``causes`` in catalog order. The knowledge base is curated, so the arrays are bounded."""
    causes = sort_array(collect_list(struct("cause_id", "cause", *columns)))
    return catalog.groupBy("family").agg(causes.alias("causes"))


def build_cause_documents(catalog: DataFrame) -> DataFrame:
    """Build a searchable document per cause, with its family index position (``slot``) and an ``indexed`` flag."""
    index_position = (
        row_number().over(Window.partitionBy("family").orderBy("cause_id")) - 1
    )
    return catalog.select(
        "cause_id",
        "family",
        index_position.alias("slot"),
        _format_cause_entry(
            lit("Cause"), struct("cause", "indicators", "description")
        ).alias("document"),
        array_size("embedding").alias("dimensions"),
        is_valid_embedding(col("embedding")).alias("indexed"),
        "cause",
        "embedding",
    )


def with_prompts(
    devices: DataFrame, catalog: DataFrame, families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Add ``health_label``, ``context``, ``sentence`` and ``prompt`` to scored devices with feature columns."""
    numbered_causes = transform(
        "causes",
        lambda entry, i: _format_cause_entry(format_string("Cause %d", i + 1), entry),
    )
    context = concat(array_join(numbered_causes, "\n\n"), lit("\n\n")).alias("context")
    contexts = _group_causes_by_family(catalog, "indicators", "description").select(
        "family", context
    )
    label = map_lookup("predicted_class", wording.HEALTH_LABELS)
    sentences = {
        family.name: wording.measurement_sentence(col("device_id"), label, family)
        for family in families
    }
    return (
        devices.join(broadcast_if_small(contexts), "family", "left")
        .withColumns(
            {
                "health_label": label,
                "context": ifnull("context", lit("")),
                "sentence": map_lookup("family", sentences),
            }
        )
        .withColumn(
            "prompt",
            format_string(
                wording.PROMPT_TEMPLATE, "sentence", 100 * top_probability(), "context"
            ),
        )
    )


def with_ranked_causes(devices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``ranking``: the top three causes in the device's family by fraction of matching checks.

    Each entry has that fraction as its ``score``, and its percentage of the three scores' sum as its ``probability``.
    Causes are ranked within each device row to avoid a shuffle.
    """
    features = {name: col(name) for name in ALL_FEATURES if name in devices.columns}

    def matches_check(check: Column) -> Column:
        value = map_lookup(check["feature"], features)
        lower = ifnull(check["above"], lit(float("-inf")))
        upper = ifnull(check["below"], lit(float("inf")))
        return (value > lower) & (value < upper) & ~isnan(upper)

    def score_cause(entry: Column) -> Column:
        score = safe_ratio(
            array_size(F.filter(entry["checks"], matches_check)),
            array_size(entry["checks"]),
        )
        return struct(
            (-score).alias("negated"),
            entry["cause_id"].alias("cause_id"),
            entry["cause"].alias("cause"),
        )

    with_causes = devices.join(
        broadcast_if_small(_group_causes_by_family(catalog, "checks")), "family", "left"
    )
    return with_top_causes(with_causes, transform("causes", score_cause)).drop("causes")


def with_top_causes(devices: DataFrame, scored_causes: Column) -> DataFrame:
    """Add ``ranking`` from an array of structs holding each cause's ``negated`` score, ``cause_id`` and ``cause``."""

    def build_ranking_entry(entry: Column, index: Column) -> Column:
        score = F.abs(entry["negated"])
        total = aggregate("_best", lit(0.0), lambda acc, cause: acc - cause["negated"])
        return struct(
            (index + 1).alias("cause_rank"),
            entry["cause_id"].alias("cause_id"),
            entry["cause"].alias("cause"),
            score.alias("score"),
            safe_ratio(100 * score, total).alias("probability"),
        )

    top_causes = evaluate_once(
        devices, "_best", F.slice(sort_array(scored_causes), 1, EXPECTED_CAUSE_COUNT)
    )
    return top_causes.withColumn(
        "ranking", transform("_best", build_ranking_entry)
    ).drop("_best")


def find_nearest_causes(vectors: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each valid symptom vector, find the three nearest causes in its family by Euclidean distance.

    Each family has only a few causes, so distances are computed within each vector's row to avoid a shuffle.
    """
    embedding = col("embedding")

    def build_distance_entry(entry: Column) -> Column:
        distance = squared_distance(embedding, entry["embedding"]).alias(
            "squared_distance"
        )
        return struct(
            distance, entry["cause_id"].alias("cause_id"), entry["cause"].alias("cause")
        )

    cause_index = broadcast_if_small(
        _group_causes_by_family(
            catalog.filter(is_valid_embedding(embedding)), "embedding"
        )
    )
    nearest = F.slice(
        sort_array(transform("causes", build_distance_entry)), 1, NEAREST_CAUSES
    )
    hits = (
        vectors.filter(is_valid_embedding(embedding))
        .join(cause_index, "family")
        .select("*", posexplode(nearest).alias("at", "hit"))
    )
    return hits.selectExpr(
        "vector_id",
        "device_id",
        "at + 1 AS cause_rank",
        "hit.cause_id",
        "hit.cause",
        "hit.squared_distance",
    )


def get_cause_labels(catalog: DataFrame, family: Family) -> list[str]:
    """Return a family's distinct root-cause labels, normalized and sorted."""
    family_causes = catalog.filter(col("family") == family.name)
    return family_causes.agg(
        sort_array(collect_set(normalize_label("root_cause")))
    ).first()[0]


def evaluate_diagnoses(diagnoses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per family and true cause, count how often ``principal_cause`` names a known cause and how often it is correct.

    ``diagnoses`` has one row per device with the technician's ``root_cause``. If a diagnosis names several causes,
    the first in catalog order is used.
    """
    causes = _group_causes_by_family(
        catalog,
        F.lower("cause").alias("phrase"),
        normalize_label("root_cause").alias("label"),
    )
    normalized = diagnoses.select(
        "family",
        normalize_label("root_cause").alias("true_cause"),
        F.lower("principal_cause").alias("said"),
    )
    with_matches = (
        normalized.join(broadcast_if_small(causes), "family")
        .filter("array_contains(causes.label, true_cause)")
        .withColumn(
            "named",
            expr("get(filter(causes, cause -> contains(said, cause.phrase)), 0)"),
        )
    )
    counts = with_matches.groupBy("family", "true_cause").agg(
        count("*").alias("devices"),
        count("named").alias("recognised"),
        count_if(col("named.label") == col("true_cause")).alias("correct"),
    )
    return counts.withColumn("accuracy", col("correct") / col("devices"))
