"""Batch LLM inference for diagnoses, with a knowledge base fallback for missing responses."""

import pkgutil
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    map_from_entries,
    pandas_udf,
    struct,
    to_json,
    transform,
    when,
)

PROMPTS_PER_CALL = 16
RETRY_DELAYS_SECONDS = (1, 4)


def query_llm(prompt: Column, client_factory: str) -> Column:
    """Return a column with the LLM's response to each prompt.

    ``client_factory`` is the ``package.module:function`` path of a function importable on the executors. Each task
    calls it once to create the client: a callable that takes a list of prompts and returns one response per prompt.
    Calls that raise ``OSError`` are retried with backoff; once retries are exhausted, the task fails and Spark
    retries it.
    """

    def generate_responses(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        client = pkgutil.resolve_name(client_factory)()

        def call_with_retries(prompts: list[str]) -> list[str]:
            for delay in RETRY_DELAYS_SECONDS:
                try:
                    return client(prompts)
                except OSError:
                    time.sleep(delay)
            return client(prompts)

        for batch in batches:
            chunks = (
                batch.iloc[start : start + PROMPTS_PER_CALL].tolist()
                for start in range(0, len(batch), PROMPTS_PER_CALL)
            )
            yield pd.Series(
                [response for chunk in chunks for response in call_with_retries(chunk)],
                dtype=object,
            )

    return pandas_udf(generate_responses, "string").asNondeterministic()(prompt)


def knowledge_base_reply() -> Column:
    """Build a fallback response in the LLM's JSON format from a device's ``ranking`` and ``sentence``.

    The result is null if no check matches.
    """
    ranking = col("ranking")
    top_cause = get(ranking, 0)

    def to_map_entry(entry: Column) -> Column:
        formatted_probability = format_string("%.2f%%", entry["probability"])
        return struct(
            format_string("cause_%d", entry["cause_rank"]),
            struct(
                entry["cause"].alias("nom"), formatted_probability.alias("probabilite")
            ),
        )

    diagnostic = struct(
        top_cause["cause"].alias("cause_principale"),
        map_from_entries(transform(ranking, to_map_entry)).alias("probabilites"),
        format_string(
            "%s Ces mesures vérifient %.0f%% des indicateurs de cette cause.",
            "sentence",
            100 * top_cause["score"],
        ).alias("explication"),
        format_string("Contrôler en premier : %s", top_cause["cause"]).alias(
            "action_recommandee"
        ),
    )
    return when(
        top_cause["score"] > 0,
        to_json(struct("device_id", diagnostic.alias("diagnostic"))),
    )
