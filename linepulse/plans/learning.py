"""Jobs that train models for root cause classification, attainable rate regression and signal forecasting."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from linepulse.families import COPPER, FAMILIES, Family
from linepulse.models import line_rate, root_causes, signal_forecast
from linepulse.models.fitting import (
    EmptyTrainingSetError,
    get_test_split,
    require_rows,
    save_model,
    get_train_split,
)
from linepulse.operators.causes import get_cause_labels
from linepulse.operators.splitting import split_train_test
from linepulse.session import log, map_concurrently
from linepulse.sources.tables import read_table
from linepulse.sources.workspace import Workspace, collect_summary
from linepulse.toolkit.frames import union_all


def root_cause_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on technicians' labels and predict the probability of every known root cause for each unhealthy device.

    Saves the model to ``<family>/cause_model``.
    """
    workspace = Workspace.at(spark, output_dir)

    def train_and_classify(family: Family) -> DataFrame:
        labels = get_cause_labels(read_table(spark, data_dir, "cause_catalog"), family)
        readings = read_table(spark, data_dir, family.table)
        devices = split_train_test(
            root_causes.labelled_faults(readings, family, labels), family
        )
        train = require_rows(
            get_train_split(devices), f"{family.name} devices with a known cause"
        )
        model = root_causes.fit_cause_model(train, family, labels)
        save_model(spark, model, workspace.path(family.name, "cause_model"))
        scored = root_causes.with_candidates(model, devices, labels)
        accuracies = root_causes.accuracy_per_cause(get_test_split(scored))
        workspace.report(
            f"{family.name}_cause_model", causes=collect_summary(accuracies)
        )
        exploded = scored.select("*", inline("candidates"))
        return exploded.select(
            "family",
            "device_id",
            "candidate",
            "true_cause",
            "data_split",
            "probability",
        )

    return _for_each_family(workspace, "root_cause_classifier", train_and_classify)


def line_rate_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a regression model for the expected rate of a copper line, and save it to ``copper/rate_model``.

    Returns one row per line with complete measurements, including the gap between its expected and actual rates. A
    large gap indicates a subscriber with a lower rate than others on comparable lines.
    """
    workspace = Workspace.at(spark, output_dir)
    lines = split_train_test(
        line_rate.get_latest_line_readings(read_table(spark, data_dir, COPPER.table)),
        COPPER,
    )
    model = line_rate.fit_rate_model(
        require_rows(get_train_split(lines), "fully measured lines")
    )
    save_model(spark, model, workspace.path(COPPER.name, "rate_model"))
    rate_gaps = line_rate.compute_rate_gaps(model, lines)
    workspace.report(
        "line_rate_regression",
        **get_test_split(rate_gaps)
        .selectExpr("avg(abs(gap_kbps)) AS mae_kbps")
        .first()
        .asDict(),
    )
    return rate_gaps


def signal_sequence_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to forecast each device's signal three readings ahead, and save it to ``<family>/signal_model``.

    The first seven of a device's ten latest readings are used to predict the tenth. Returns one row per device, with
    the actual and forecast values.
    """
    workspace = Workspace.at(spark, output_dir)

    def train_and_forecast(family: Family) -> DataFrame:
        devices = split_train_test(
            signal_forecast.get_recent_signals(
                read_table(spark, data_dir, family.table), family
            ),
            family,
        )
        model = signal_forecast.fit_forecaster(
            require_rows(
                get_train_split(devices), f"{family.name} devices with ten readings"
            )
        )
        save_model(spark, model, workspace.path(family.name, "signal_model"))
        forecasts = signal_forecast.predict_signals(model, devices)
        error_metrics = get_test_split(forecasts).selectExpr(
            "avg(abs(forecast - actual)) AS mae",
            "avg(abs(last_known - actual)) AS naive_mae",
        )
        workspace.report(
            f"{family.name}_signal_model", **error_metrics.first().asDict()
        )
        return forecasts

    return _for_each_family(workspace, "signal_sequence_forecast", train_and_forecast)


def _for_each_family(
    workspace: Workspace, job: str, train_fn: Callable[[Family], DataFrame]
) -> DataFrame:
    """Run ``train_fn`` for each family and union the results.

    Families without training data are skipped and reported. Raises ``EmptyTrainingSetError`` if all are skipped.
    """
    skipped_families = {}

    def try_train(family: Family) -> DataFrame | None:
        try:
            return train_fn(family)
        except EmptyTrainingSetError as error:
            log.warning("%s", error)
            skipped_families[family.name] = str(error)
            return None

    results = [
        result
        for result in map_concurrently(workspace.spark, try_train, FAMILIES)
        if result is not None
    ]
    workspace.report(job, families_left_out=skipped_families)
    if not results:
        raise EmptyTrainingSetError("no family has devices to train on")
    return union_all(results)
