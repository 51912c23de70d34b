"""Shared training utilities for document classifiers: bounded sampling of labelled texts and an Adam optimiser."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from linepulse.llm.columns import document_id, document_text
from linepulse.llm.workers import encode_utf8
from linepulse.toolkit.scratch import working_tables
from linepulse.toolkit.small_tables import create_local_dataframe

MAX_SAMPLE_DOCUMENTS = 10_000
MAX_SAMPLE_BYTES = 48 << 20

Parameters = dict[str, np.ndarray]


class TrainingExamples(NamedTuple):
    """Untruncated UTF-8 texts and the fraction of positive labels for each."""

    texts: list[bytes]
    labels: np.ndarray


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    most_documents: int = MAX_SAMPLE_DOCUMENTS,
    most_bytes: int = MAX_SAMPLE_BYTES,
) -> TrainingExamples:
    """Sample up to ``most_documents`` labelled documents by id hash, totalling at most ``most_bytes``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, and labels for null or unknown ids, are ignored;
    multiple labels for one id are averaged. If an id has multiple texts, the first in sort order is used. Texts that
    exceed the remaining byte budget are skipped, never truncated.
    """
    spark = documents.sparkSession
    texts = documents.select(document_id(), document_text().alias("text"))
    valid = labels.select(document_id(), col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    matched = (
        valid.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = (
        matched.withColumn("lot", xxhash64("doc_id"))
        .orderBy("lot")
        .limit(most_documents)
    )
    with working_tables(spark) as checkpoint:
        sample = (
            texts.join(broadcast(sampled_labels), "doc_id")
            .groupBy("lot", "label")
            .agg(F.min("text").alias("text"))
        )
        sample, selected_hashes = checkpoint(sample), []
        for id_hash, size in sorted(
            sample.select("lot", octet_length("text")).collect()
        ):
            if size <= most_bytes:
                selected_hashes.append([id_hash])
                most_bytes -= size
        examples = (
            sample.join(
                broadcast(create_local_dataframe(spark, "lot long", selected_hashes)),
                "lot",
            )
            .toArrow()
            .sort_by("lot")
        )
    return TrainingExamples(encode_utf8(examples["text"]), examples["label"].to_numpy())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize_with_adam(
    parameters: Parameters,
    gradient_fn: Callable[[Parameters, int], Parameters],
    steps: int,
    learning_rate: float,
) -> Parameters:
    """Run Adam (Kingma and Ba, 2015) on ``gradient_fn(parameters, step)``, with linear learning rate decay to zero."""
    parameters = {name: value.copy() for name, value in parameters.items()}
    first_moments = dict.fromkeys(parameters, 0.0)
    second_moments = dict.fromkeys(parameters, 0.0)
    for step in range(1, steps + 1):
        for name, gradient in gradient_fn(parameters, step).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            parameters[name] -= learning_rate * (1 - step / steps) * update
    return parameters
