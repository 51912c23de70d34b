"""Jobs and reports on the traffic and Wi-Fi counters of fibre gateways."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.families import FIBRE
from linepulse.models import anomalies, reboots
from linepulse.models.fitting import (
    get_test_split,
    load_model,
    require_rows,
    save_model,
    get_train_split,
)
from linepulse.operators import gateways
from linepulse.operators.splitting import split_train_test
from linepulse.sources.tables import read_table
from linepulse.sources.workspace import Workspace
from linepulse.toolkit.scratch import materialize

COUNTERS = "gateway_counters"


def reboot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reboots from the uptime counter, and label every sample by whether one follows within twelve hours.

    Returns one row per distinct sample. The label is null if the gateway's samples end before the outcome is known.
    """
    return gateways.label_reboots(read_table(spark, data_dir, COUNTERS))


def reboot_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict reboots from errors and optical power, and save it to ``reboot_model``.

    The train/test split is by device to avoid leakage, since samples from the same device are correlated.
    """
    workspace = Workspace.at(spark, output_dir)
    examples = split_train_test(
        reboots.build_reboot_examples(read_table(spark, data_dir, COUNTERS)), FIBRE
    )
    model = reboots.fit_reboot_model(
        require_rows(get_train_split(examples), "samples with a known outcome")
    )
    save_model(spark, model, workspace.path("reboot_model"))
    # Reload the model: a newly fitted binary forest references the session in its training summary,
    # so it cannot be serialized to tasks.
    scored = reboots.with_reboot_predictions(
        load_model(spark, workspace.path("reboot_model")), examples
    )
    workspace.report(
        "reboot_prediction",
        **reboots.evaluate_reboot_predictions(get_test_split(scored)).first().asDict()
    )
    return scored.select(
        "sample_id",
        "device_id",
        "data_split",
        "will_reboot",
        "probability",
        "predicted",
    )


def fleet_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score from each gateway's uptime, traffic and firmware relative to the fleet.

    This surfaces previously unknown failure modes. Returns one row per gateway, based on its latest complete sample,
    with a score from 0 to 1.
    """
    return anomalies.anomaly_scores(
        materialize(anomalies.latest_behaviour(read_table(spark, data_dir, COUNTERS)))
    )


def wifi_channel_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the Wi-Fi channel with the fewest errors per connected station for each gateway.

    Only channels that the gateway has used are considered. Ties keep the current channel, since switching interrupts
    connected stations.
    """
    return gateways.find_best_channels(read_table(spark, data_dir, COUNTERS))


def wifi_switch_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Wi-Fi error rates before and after a channel switch, for every pair of channels.

    This shows whether switching channels helps. ``improved`` counts the switches after which a gateway had fewer
    errors per station.
    """
    return gateways.compute_channel_switch_effects(
        read_table(spark, data_dir, COUNTERS)
    )
