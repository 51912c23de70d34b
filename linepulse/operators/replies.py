"""Parse LLM replies, which are requested as JSON but are often malformed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    map_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_variant_get,
    when,
)

from linepulse.functions.health import top_probability
from linepulse.functions.json_text import (
    number_value,
    extract_object_text,
    parse_object,
    string_value,
)
from linepulse.functions.numbers import first_match
from linepulse.operators.cleaning import DEVICE_KEY
from linepulse.operators.scoring import with_decisions
from linepulse.toolkit.frames import evaluate_once, keep_last
from linepulse.toolkit.small_tables import prefilter_by_keys

EXPECTED_CAUSE_COUNT = 3
PERCENT_PATTERN = r"\A *+(\d++(?:\.\d++)?) *+%? *+\z"
PERCENT_TOLERANCE = 0.01
STATUSES = ("not_found", "no_reply", "unparsed", "diagnosed")

_REPLY_SCHEMA = """diagnostic: STRUCT<
    cause_principale: VARIANT, probabilites: MAP<STRING, VARIANT>, explication: VARIANT, action_recommandee: VARIANT>"""
_NUMERIC_MEMBER_PATTERN = (
    r'("(?:nom|probabilite)"\s*:\s*)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)


def get_latest_replies(replies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest reply for each combination of ``keys``."""
    projected = replies.select(*keys, "received_at", "reply_id", "raw_response")
    return keep_last(projected, keys, struct("received_at", "reply_id"))


def get_replies_for_scores(replies: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the latest reply per ``score_id`` for joining to ``scores``; rows for other scores are unreliable.

    Replies are selected by id and timestamp first, so little text from other replies is sorted or shuffled.
    """
    candidates = prefilter_by_keys(
        replies.select("score_id", "received_at", "reply_id"), scores, "score_id"
    )
    latest_ids = keep_last(candidates, ["score_id"], struct("received_at", "reply_id"))
    return get_latest_replies(
        prefilter_by_keys(replies, latest_ids, "reply_id"), ["score_id"]
    )


def parse_replies(replies: DataFrame, numbers_as_text: bool = False) -> DataFrame:
    """Add a ``parsed`` flag, plus ``principal_cause``, ``explanation``, ``advice`` and ``causes`` (null if unparsed).

    A reply parses if the text between its outer braces is strict JSON whose ``diagnostic`` has a string
    ``cause_principale`` and an object ``probabilites``. ``causes`` lists that object's members in source order, each
    with its key (``member``), cause ``name``, raw probability (``stated``) and, if numeric, its ``percent``. With
    ``numbers_as_text``, names and probabilities given as JSON numbers are read as strings, exactly as written.
    """
    json_text = extract_object_text(col("raw_response"))
    if numbers_as_text:
        json_text = regexp_replace(json_text, _NUMERIC_MEMBER_PATTERN, '$1"$2"')
    diagnostic = col("_diagnostic")
    cause_map = diagnostic["probabilites"]

    def parse_cause(entry: Column) -> Column:
        name, probability = (
            try_variant_get(entry["value"], f"$.{key}", "variant")
            for key in ("nom", "probabilite")
        )
        raw_text = string_value(probability)
        percent = coalesce(
            number_value(probability),
            regexp_extract(raw_text, PERCENT_PATTERN, 1).try_cast("double"),
        )
        return struct(
            entry["key"].alias("member"),
            string_value(name).alias("name"),
            raw_text.alias("stated"),
            percent.alias("percent"),
        )

    def get_last_entry(key: Column) -> Column:
        return element_at(
            F.filter(map_entries(cause_map), lambda entry: entry["key"] == key), -1
        )

    fields = {
        "principal_cause": string_value(diagnostic["cause_principale"]),
        "explanation": string_value(diagnostic["explication"]),
        "advice": string_value(diagnostic["action_recommandee"]),
        "causes": transform(
            transform(array_distinct(map_keys(cause_map)), get_last_entry), parse_cause
        ),
    }
    with_text = evaluate_once(replies, "_text", json_text)
    return (
        evaluate_once(
            with_text,
            "_diagnostic",
            parse_object(col("_text"), _REPLY_SCHEMA)["diagnostic"],
        )
        .withColumn(
            "parsed", fields["principal_cause"].isNotNull() & cause_map.isNotNull()
        )
        .withColumns(
            {name: when(col("parsed"), value) for name, value in fields.items()}
        )
        .drop("_text", "_diagnostic")
    )


def get_principal_causes(replies: DataFrame) -> DataFrame:
    """Return the ``principal_cause`` from each device's latest reply, or null if that reply fails to parse."""
    return parse_replies(get_latest_replies(replies, DEVICE_KEY)).select(
        *DEVICE_KEY, "principal_cause"
    )


def unparsed_text() -> Column:
    """Return ``raw_response`` for replies that failed to parse, and null otherwise."""
    return when(~col("parsed"), col("raw_response")).alias("raw_response")


def flatten_replies(replies: DataFrame) -> DataFrame:
    """Flatten each distinct reply into a row with the three expected causes and whether their percentages sum to 100."""
    ranks = range(1, EXPECTED_CAUSE_COUNT + 1)
    parsed = parse_replies(
        replies.select("reply_id", "device_id", "raw_response").distinct()
    )
    cause_columns = {
        f"asked_{rank}": expr(
            f"get(filter(causes, cause -> cause.member = 'cause_{rank}'), 0)"
        )
        for rank in ranks
    }
    total_percent = sum(col(f"asked_{rank}.percent") for rank in ranks)
    return parsed.withColumns(cause_columns).select(
        "reply_id",
        "device_id",
        "parsed",
        "principal_cause",
        *(col(f"asked_{rank}.name").alias(f"cause_{rank}") for rank in ranks),
        *(col(f"asked_{rank}.percent").alias(f"percent_{rank}") for rank in ranks),
        coalesce(F.abs(total_percent - 100) <= PERCENT_TOLERANCE, lit(False)).alias(
            "sums_to_100"
        ),
        unparsed_text(),
    )


def build_diagnosis_records(devices: DataFrame) -> DataFrame:
    """Build a nested diagnosis record for each scored device from its ``measurements`` and reply, if present."""
    failure_conditions = (
        col("measurements").isNull(),
        col("reply_id").isNull(),
        ~col("parsed"),
    )
    status = first_match(
        zip(failure_conditions, STATUSES[:-1], strict=True), STATUSES[-1]
    )
    score = struct(
        "predicted_class",
        top_probability().alias("confidence"),
        "risk_level",
        "recommended_action",
    )
    ranked = expr(
        "transform(causes, (cause, at) -> struct(at + 1 AS rank, cause.name, cause.percent)) AS causes"
    )
    return with_decisions(parse_replies(devices)).select(
        "device_id",
        "score_id",
        status.alias("status"),
        score.alias("score"),
        "measurements",
        when(
            status == "diagnosed",
            struct("principal_cause", ranked, "explanation", "advice"),
        ).alias("diagnostic"),
        when(status == "unparsed", col("raw_response")).alias("raw_response"),
    )


def cause_summary() -> Column:
    """Format a parsed reply's ``causes`` as ``name (probability) | ...``, using ``?`` for missing values."""
    return expr(
        "array_join(transform(causes, c -> concat(ifnull(c.name, '?'), ' (', ifnull(c.stated, '?'), ')')), ' | ')"
    )
