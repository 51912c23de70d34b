"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages that together cover all its words. Language-independent features are extracted from
each passage and encoded by a learned layer. Gated attention pools the passage encodings into a weighted mean, which
is then scored. Labels are document-level only; the model learns which passages matter.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from linepulse.llm.columns import document_id, document_text
from linepulse.llm.learning import (
    TrainingExamples,
    Parameters,
    minimize_with_adam,
    sigmoid,
)
from linepulse.llm.words import Words, mix, sizes_to_offsets, run_starts
from linepulse.llm.workers import make_text_udf
from linepulse.toolkit import files

PASSAGE_WORDS = 48
ENCODING_SIZE, ATTENTION_SIZE = 16, 8
STEPS = 800
BATCH_DOCUMENTS = 256
LEARNING_RATE = 0.02
WEIGHT_PRIOR = 2.0
# Clip features to this many standard deviations so that outlier passages do not saturate the encoder.
MAX_DEVIATION = 6
PREDICTION_SCHEMA = "struct<score: double, passages: array<struct<start: bigint, stop: bigint, attention: double>>>"

LOWER, UPPER, DIGIT, SPACE, BREAK, STOP, PAUSE, SYMBOL = KINDS = range(8)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    conditions = {
        LOWER: byte >= 0x80 or character.islower(),
        UPPER: character.isupper(),
        DIGIT: character.isdigit(),
        BREAK: character == b"\n",
        SPACE: character.isspace(),
        STOP: character in b".!?",
        PAUSE: character in b",;:'\"()-",
    }
    return next(
        (byte_class for byte_class, is_match in conditions.items() if is_match), SYMBOL
    )


BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class PassageBags(NamedTuple):
    """Passage features (``measures``) and byte ranges. Text ``t`` spans rows ``bounds[t]:bounds[t + 1]``."""

    measures: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the passages' values per text."""
        return np.add.reduceat(values, self.bounds[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for its passages."""
        return np.repeat(values, np.diff(self.bounds), axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier with a few hundred weights, including ``centre`` and ``scale`` for feature standardisation."""

    weights: Parameters

    @classmethod
    def fit(cls, examples: TrainingExamples, seed: int = 0) -> "QualityModel":
        """Train on texts labelled 1 (good) or 0. With no training examples, every text scores 0.5."""
        n_examples = len(examples.texts)
        batch_slices = [
            slice(start, start + BATCH_DOCUMENTS)
            for start in range(0, n_examples, BATCH_DOCUMENTS)
        ]
        batches = [
            (extract_passage_features(examples.texts[batch]), examples.labels[batch])
            for batch in batch_slices
        ]
        features = np.concatenate(
            [bags.measures for bags, _ in batches]
            or [extract_passage_features([b""]).measures]
        )
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (features.shape[1], ENCODING_SIZE),
            "content": (ENCODING_SIZE, ATTENTION_SIZE),
            "gate": (ENCODING_SIZE, ATTENTION_SIZE),
            "attention": (ATTENTION_SIZE,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "encoder_bias": np.zeros(ENCODING_SIZE),
            "output": np.zeros(ENCODING_SIZE),
            "bias": np.zeros(1),
        }
        weights |= {
            "centre": features.mean(axis=0),
            "scale": features.std(axis=0) + 0.01,
        }

        def compute_regularised_gradients(params: Parameters, step: int) -> Parameters:
            gradients = loss_gradients(params, *batches[step % len(batches)])
            return {
                name: grad + WEIGHT_PRIOR / len(batches) * params[name]
                for name, grad in gradients.items()
            }

        return cls(
            minimize_with_adam(
                weights,
                compute_regularised_gradients,
                STEPS if batches else 0,
                LEARNING_RATE,
            )
        )

    def judge(self, texts: Sequence[bytes]) -> pa.Array:
        """Return the quality score of each UTF-8 text, along with its passages and their attention weights."""
        bags = extract_passage_features(texts)
        state = _forward(self.weights, bags)
        spans = pa.StructArray.from_arrays(
            [bags.starts, bags.stops, state.attention], ["start", "stop", "attention"]
        )
        passages = pa.ListArray.from_arrays(bags.bounds.astype(np.int32), spans)
        return pa.StructArray.from_arrays(
            [state.scores, passages], ["score", "passages"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        files.write_json(
            spark, path, {name: value.tolist() for name, value in self.weights.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        return cls(
            {
                name: np.array(value)
                for name, value in files.read_json(spark, path).items()
            }
        )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``passages`` (UTF-8 byte ranges with attention) for each input row.

    The score depends only on the full text, so duplicate rows and null ids need no special handling. A null or empty
    text is treated as one empty passage. Other columns are ignored, empty input produces an empty result, and no
    shuffle is needed.
    """
    predictions = documents.select(
        document_id(), _predict_quality(documents.sparkSession, model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, leaving all columns unchanged."""
    return documents.filter(
        _predict_quality(documents.sparkSession, model)["score"] >= lit(threshold)
    )


def _predict_quality(spark: SparkSession, model: QualityModel) -> Column:
    return make_text_udf(spark, model.judge, PREDICTION_SCHEMA)(document_text())


def extract_passage_features(texts: Sequence[bytes]) -> PassageBags:
    """Split each text into evenly sized passages of at most :data:`PASSAGE_WORDS` words and compute their features."""
    words = Words(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    bounds = sizes_to_offsets(bag_sizes)
    text_idx = np.repeat(np.arange(len(texts)), bag_sizes)
    n_passages = len(text_idx)
    position = np.arange(len(text_idx)) - bounds[text_idx]
    first_word_idx = (
        words.bounds[text_idx]
        + position * words.counts[text_idx] // bag_sizes[text_idx]
    )
    starts = np.where(
        position == 0,
        words.origins[text_idx],
        np.append(words.starts, 0)[first_word_idx],
    )
    n_words = np.diff(first_word_idx, append=len(words))
    n_bytes = np.diff(starts, append=words.origins[-1])

    byte_classes = np.frombuffer(words.data.translate(BYTE_CLASSES), np.uint8)
    bin_idx = (
        np.repeat(np.arange(n_passages) * len(KINDS), n_bytes)
        + byte_classes[1 : words.origins[-1]]
    )
    byte_ratios = (
        np.bincount(bin_idx, minlength=n_passages * len(KINDS)).reshape(
            n_passages, len(KINDS)
        )
        / n_bytes[:, None]
    )

    passage_idx = np.repeat(np.arange(n_passages), n_words)

    def mean_per_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_idx, values, n_passages) / np.maximum(n_words, 1)

    def duplicate_ratio(hashes: np.ndarray) -> np.ndarray:
        return mean_per_passage(
            ~run_starts(np.sort(passage_idx.astype(np.uint64) << 32 | hashes >> 32))
        )

    word_lengths = words.stops - words.starts
    first_class = byte_classes[words.starts]
    last_class = byte_classes[words.stops - 1]
    prev_hashes = np.where(run_starts(passage_idx), 0, np.roll(words.hashes, 1))
    word_ratios = [
        *(mean_per_passage(word_lengths <= max_length) for max_length in (1, 3, 6, 12)),
        *(
            mean_per_passage(first_class == byte_class)
            for byte_class in (UPPER, DIGIT, SYMBOL)
        ),
        *(
            mean_per_passage(last_class == byte_class)
            for byte_class in (STOP, PAUSE, SYMBOL)
        ),
        mean_per_passage(words.hashes == prev_hashes),
        duplicate_ratio(words.hashes),
        duplicate_ratio(mix(prev_hashes) + words.hashes),
    ]
    features = np.column_stack(
        [
            byte_ratios,
            *word_ratios,
            mean_per_passage(np.log(word_lengths)),
            np.log1p(n_words),
        ]
    )
    starts = starts - words.origins[text_idx]
    is_last = position == bag_sizes[text_idx] - 1
    return PassageBags(features, starts, starts + n_bytes - is_last, bounds)


class _ForwardState(NamedTuple):
    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _forward(weights: Parameters, bags: PassageBags) -> _ForwardState:
    inputs = np.clip(
        (bags.measures - weights["centre"]) / weights["scale"],
        -MAX_DEVIATION,
        MAX_DEVIATION,
    )
    encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encodings @ weights["content"])
    gate = sigmoid(encodings @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits
        - bags.spread(np.maximum.reduceat(attention_logits, bags.bounds[:-1]))
    )
    attention /= bags.spread(bags.total(attention))
    pooled = bags.total(attention[:, None] * encodings)
    scores = sigmoid(pooled @ weights["output"] + weights["bias"])
    return _ForwardState(inputs, encodings, content, gate, attention, pooled, scores)


def loss_gradients(
    weights: Parameters, bags: PassageBags, labels: np.ndarray
) -> Parameters:
    """Compute the gradient of a batch's summed cross-entropy loss with respect to each trainable weight."""
    inputs, encodings, content, gate, attention, pooled, scores = _forward(
        weights, bags
    )
    errors = scores - labels
    weighted_errors = attention * bags.spread(errors)
    d_attention_logits = weighted_errors * (
        (encodings - bags.spread(pooled)) @ weights["output"]
    )
    d_product = np.outer(d_attention_logits, weights["attention"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encodings = (
        np.outer(weighted_errors, weights["output"])
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_preactivation = d_encodings * (1 - encodings**2)
    return {
        "encoder": inputs.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encodings.T @ d_content,
        "gate": encodings.T @ d_gate,
        "attention": d_attention_logits @ (content * gate),
        "output": errors @ pooled,
        "bias": errors.sum(keepdims=True),
    }
