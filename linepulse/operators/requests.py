"""Validate scoring requests, explode them into instances and build the responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from linepulse.families import ALL_FEATURES, FAMILIES, Family
from linepulse.functions.json_text import parse_object
from linepulse.functions.numbers import first_match, map_lookup, parse_decimal
from linepulse.operators.scoring import decision_sections
from linepulse.toolkit.frames import evaluate_once

ACCEPTED = "ok"
_PAYLOAD_SCHEMA = f"instances: ARRAY<STRUCT<{', '.join(f'{name}: VARIANT' for name in ALL_FEATURES)}>>"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each distinct request, returning its ``status``, first error location and feature ``values``.

    ``values`` is a flat array of features, ordered by instance and then by the model's input order. ``payload`` is
    retained only for rejected requests.
    """

    def get_ordered_features(instance: Column) -> Column:
        return map_lookup(
            "family",
            {
                family.name: array(*(instance[name] for name in family.features))
                for family in FAMILIES
            },
        )

    deduplicated = requests.select("request_id", "family", "payload").distinct()
    parsed = evaluate_once(
        deduplicated,
        "listed",
        parse_object(col("payload"), _PAYLOAD_SCHEMA)["instances"],
    )
    with_raw_values = evaluate_once(
        parsed, "given", flatten(transform("listed", get_ordered_features))
    )
    # Casting to string treats JSON numbers and numeric strings alike; no other value parses as a number.
    with_values = evaluate_once(
        with_raw_values,
        "values",
        transform("given", lambda value: parse_decimal(value.try_cast("string"))),
    )
    with_error_index = with_values.withColumns(
        {
            "names": map_lookup(
                "family",
                {family.name: lit(list(family.features)) for family in FAMILIES},
            ),
            "fault": expr(
                "int(nullif(array_position(transform(values, value -> value IS NULL), true), 0)) - 1"
            ),
        }
    )
    rejection_rules = {
        "unknown_model": "names IS NULL",
        "malformed": "listed IS NULL OR exists(listed, instance -> instance IS NULL)",
        "empty": "size(listed) = 0",
        "missing_feature": "fault IS NOT NULL AND given[fault] IS NULL",
        "bad_value": "fault IS NOT NULL",
    }
    status_expr = first_match(
        ((expr(condition), name) for name, condition in rejection_rules.items()),
        ACCEPTED,
    )
    status = col("status")
    has_feature_error = status.isin("missing_feature", "bad_value")
    return with_error_index.withColumn("status", status_expr).select(
        "request_id",
        "family",
        "status",
        when(~status.isin("unknown_model", "malformed"), size("listed")).alias(
            "instances"
        ),
        when(has_feature_error, expr("int(fault div size(names)) + 1")).alias(
            "instance_no"
        ),
        when(has_feature_error, expr("names[fault % size(names)]")).alias("feature"),
        when(status == ACCEPTED, col("values")).alias("values"),
        when(status != ACCEPTED, col("payload")).alias("payload"),
    )


def explode_accepted_instances(validated: DataFrame, family: Family) -> DataFrame:
    """Explode the family's accepted requests into one row per instance, with a column per feature."""
    accepted = validated.filter(
        (col("status") == ACCEPTED) & (col("family") == family.name)
    )
    num_features = len(family.features)
    feature_arrays = transform(
        sequence(lit(0), col("instances") - 1),
        lambda i: F.slice("values", i * num_features + 1, num_features),
    )
    instances = accepted.select(
        "request_id", posexplode(feature_arrays).alias("place", "instance")
    )
    features = (
        col("instance")[index].alias(name) for index, name in enumerate(family.features)
    )
    return instances.select(
        "request_id", (col("place") + 1).alias("instance_no"), *features
    )


def responses(decisions: DataFrame) -> DataFrame:
    """Build one nested response per request, with predictions in instance order. Its size is bounded by the request's."""
    predictions = sort_array(collect_list(struct("instance_no", *decision_sections())))
    return decisions.groupBy("request_id", "family", "model_version").agg(
        predictions.alias("predictions")
    )
