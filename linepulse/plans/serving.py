"""Jobs that turn logged scores and scoring requests into operational decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from linepulse.families import FAMILIES, Family
from linepulse.functions.health import PROBABILITY_COLUMNS
from linepulse.models.health import predict
from linepulse.operators import requests, scoring
from linepulse.plans.training import get_or_train_serving_model
from linepulse.session import map_concurrently
from linepulse.sources.formats import (
    observe_metrics,
    write_records,
    write_with_quarantine,
)
from linepulse.sources.tables import read_table
from linepulse.sources.workspace import Workspace
from linepulse.toolkit.frames import union_all
from linepulse.toolkit.scratch import materialize


def decision_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive health and risk scores, an action, a priority and a ticket flag from each logged score.

    Returns one row per distinct score. Scores with a missing or invalid probability are dropped and counted in
    the report.

    Writes the decisions as nested JSON records to ``decision_records``.
    """
    workspace = Workspace.at(spark, output_dir)
    id_cols = ["score_id", "family", "model_version", "device_id"]
    scores = (
        scoring.flatten_scores(read_table(spark, data_dir, "model_scores"))
        .select(*id_cols, *PROBABILITY_COLUMNS)
        .distinct()
    )
    is_valid = scoring.has_valid_probabilities()
    observed_df, observation = observe_metrics(
        scores, written=count_if(is_valid), left_out=count("*") - count_if(is_valid)
    )
    decisions = scoring.with_decisions(materialize(observed_df.filter(is_valid)))
    write_records(
        decisions.select(*id_cols, *scoring.decision_sections()),
        workspace.path("decision_records"),
    )
    workspace.report("decision_records", **observation.get)
    return decisions.select(*id_cols, *scoring.DECISION_COLUMNS)


def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each scoring request against its model's features and report any rejection reason.

    Returns one row per distinct request with its status and, where applicable, the instance number and name of the
    first missing or unparseable feature.

    Writes ``requests``, quarantining rejected requests with their payloads.
    """
    validated_df = _validate_and_write_requests(
        Workspace.at(spark, output_dir), data_dir
    )
    return validated_df.select(
        "request_id", "family", "status", "instances", "instance_no", "feature"
    )


def request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None
) -> DataFrame:
    """Score the logged requests with each family's champion model, returning one decision per accepted instance.

    Champions are loaded from ``model_dir`` if given. Otherwise they come from ``output_dir``, where an initial model
    is trained on the readings for any family without one. Writes one nested JSON response per request to
    ``responses`` and quarantines rejected requests.
    """
    workspace = Workspace.at(spark, output_dir)
    validated_df = _validate_and_write_requests(workspace, data_dir)

    def score_family(family: Family) -> DataFrame:
        model, version = get_or_train_serving_model(
            workspace, data_dir, family, model_dir
        )
        scored_df = predict(
            model, requests.explode_accepted_instances(validated_df, family), family
        )
        model_cols = [
            lit(family.name).alias("family"),
            lit(version).alias("model_version"),
        ]
        return scored_df.select(
            "request_id", "instance_no", *model_cols, *PROBABILITY_COLUMNS
        )

    decisions = scoring.with_decisions(
        materialize(union_all(map_concurrently(spark, score_family, FAMILIES)))
    )
    write_records(requests.responses(decisions), workspace.path("responses"))
    return decisions.select(
        "request_id", "instance_no", "family", *scoring.DECISION_COLUMNS
    )


def _validate_and_write_requests(workspace: Workspace, data_dir: str) -> DataFrame:
    validated_df = requests.validate_requests(
        read_table(workspace.spark, data_dir, "score_requests")
    )
    return write_with_quarantine(
        validated_df, workspace.path("requests"), col("status") != requests.ACCEPTED
    )
