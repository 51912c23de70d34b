"""A toxicity classifier trained by multiple-instance learning with noisy-or pooling.

A logistic model scores each sentence from its terms: words, plus stems to generalise across word forms. A document is
toxic if any sentence is toxic, so its score is ``1 - (1 - leak) * product(1 - sentence score)``, where the leak
probability accounts for labels that no sentence explains. Training uses only document-level labels; the sentence
scores then locate the toxic spans within a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linepulse.llm.columns import document_id, document_text
from linepulse.llm.learning import (
    TrainingExamples,
    Parameters,
    minimize_with_adam,
    sigmoid,
)
from linepulse.llm.words import (
    LOW_BYTES,
    NOT_PUNCTUATION,
    HashSet,
    Words,
    mix,
    run_starts,
)
from linepulse.llm.workers import iter_chunk_slices, make_text_udf
from linepulse.toolkit import files

STEM_BYTES = (4, 5, 6, 7, 8)
SENTENCE_ENDS = bytes(byte in b".!?\n" for byte in range(256))
MAX_SENTENCE_WORDS = 128
# Feature selection: minimum toxic document frequency, minimum log-likelihood ratio, and maximum vocabulary size.
FEWEST_DOCUMENTS = 2
LEAST_EVIDENCE = 4.0
MOST_TERMS = 20_000
STEPS, LEARNING_RATE, SPARSITY = 400, 0.2, 0.2
# One of several co-occurring words could absorb all the weight. To counter this, the prior gives each word CREDIT
# pseudo-counts (single-word toxic sentences) per toxic document containing it, in excess of its clean document count
# plus a noise margin of CHANCE_SURPLUS. Stems get no pseudo-counts because non-toxic words may share them.
CREDIT, CHANCE_SURPLUS = 0.02, 10
# Logit of a sentence with no known terms: low enough that length alone does not make a document toxic.
NON_TOXIC_LOGIT = -14.0
TOXIC_SENTENCE_THRESHOLD = 0.25
PREDICTION_SCHEMA = "struct<score: double, sentences: array<struct<start: bigint, stop: bigint, score: double>>>"


class Sentences:
    """Sentence segmentation of a batch of texts. Splits at ``.``, ``!``, ``?``, a newline, or after 128 words."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = words = Words([text.lower() for text in texts], NOT_PUNCTUATION)
        ends = np.flatnonzero(np.frombuffer(words.data.translate(SENTENCE_ENDS), bool))
        is_start = np.zeros(len(words) + 1, bool)
        is_start[np.searchsorted(words.starts, ends)] = is_start[words.bounds] = True
        word_idx = np.arange(len(words))
        is_start = (
            word_idx - np.maximum.accumulate(word_idx * is_start[:-1])
        ) % MAX_SENTENCE_WORDS == 0
        self.firsts = np.flatnonzero(is_start)
        self.of_word = np.cumsum(is_start) - 1
        self.owners = words.owners[self.firsts]

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every word and stem. Word hashes are odd; stem hashes are even."""
        words = self.words
        sizes = words.stops - words.starts
        prefixes = words.eight_bytes(words.starts)
        sentence_idx = [self.of_word]
        hashes = [words.hashes | 1]
        for size in STEM_BYTES:
            word_idx = np.flatnonzero(sizes >= size)
            sentence_idx.append(self.of_word[word_idx])
            hashes.append(mix(prefixes[word_idx] & LOW_BYTES[size]) << 1)
        return np.concatenate(sentence_idx), np.concatenate(hashes)

    def mentions(self, vocabulary: HashSet) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, term index) pairs for terms in ``vocabulary``."""
        sentence_idx, hashes = self.terms()
        matches, term_idx = vocabulary.find(hashes)
        return _distinct_pairs(sentence_idx[matches], term_idx)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: up to :data:`MOST_TERMS` sorted term hashes, their weights, and the leak logit."""

    terms: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def fit(cls, examples: TrainingExamples) -> "ToxicityModel":
        """Train on texts labelled 1 (toxic) or 0. With no toxic examples, every text scores near 0."""
        terms, n_toxic, n_clean = _candidate_terms(examples)
        vocabulary = HashSet(terms)
        offset = 0
        matches = []
        for chunk in iter_chunk_slices(examples.texts):
            sentences = Sentences(examples.texts[chunk])
            matched_sentences, matched_terms = sentences.mentions(vocabulary)
            matches.append(
                (
                    offset + matched_sentences,
                    matched_terms,
                    chunk.start + sentences.owners[matched_sentences],
                )
            )
            offset += len(sentences.firsts)
        # Sentences with no candidate terms are non-toxic regardless of the weights, so they are excluded from training.
        sentence_idx, term_idx, doc_idx = map(
            np.concatenate, zip(*matches, strict=True)
        )
        _, first_idx, sentence_idx = np.unique(
            sentence_idx, return_index=True, return_inverse=True
        )
        sentence_to_doc = doc_idx[first_idx]
        labels = examples.labels
        pseudo_counts = (
            CREDIT * (terms & 1) * np.maximum(n_toxic - n_clean - CHANCE_SURPLUS, 0)
        )

        def compute_gradients(params: Parameters, _: int) -> Parameters:
            logits = NON_TOXIC_LOGIT + np.bincount(
                sentence_idx,
                np.maximum(params["weights"], 0)[term_idx],
                len(sentence_to_doc),
            )
            hazard_grad = 1 - labels / _noisy_or(
                logits, sentence_to_doc, len(labels), params["leak"]
            )
            weight_grad = np.bincount(
                term_idx,
                (hazard_grad[sentence_to_doc] * sigmoid(logits))[sentence_idx],
                len(terms),
            )
            # Laplace smoothing: one pseudo-document per class keeps the leak away from 0 and 1.
            leak_grad = (hazard_grad.sum() + 2) * sigmoid(params["leak"]) - labels.any()
            prior_grad = pseudo_counts * sigmoid(-NON_TOXIC_LOGIT - params["weights"])
            return {
                "weights": (weight_grad + SPARSITY) * (params["weights"] > 0)
                - prior_grad,
                "leak": leak_grad,
            }

        initial_params = {
            "weights": -NON_TOXIC_LOGIT * n_toxic / (n_toxic + n_clean + 2),
            "leak": np.full(1, -4.0),
        }
        fitted_params = minimize_with_adam(
            initial_params, compute_gradients, STEPS, LEARNING_RATE
        )
        is_positive = fitted_params["weights"] > 0
        return cls(
            terms[is_positive],
            fitted_params["weights"][is_positive],
            fitted_params["leak"].item(),
        )

    def judge(
        self, texts: Sequence[bytes], offending: float = TOXIC_SENTENCE_THRESHOLD
    ) -> pa.Array:
        """Return each UTF-8 text's toxicity score and the spans of its sentences scoring at least ``offending``."""
        sentences = Sentences(texts)
        words, (sentence_idx, term_idx) = sentences.words, sentences.mentions(
            HashSet(self.terms)
        )
        logits = NON_TOXIC_LOGIT + np.bincount(
            sentence_idx, self.weights[term_idx], len(sentences.firsts)
        )
        flagged = np.flatnonzero(sigmoid(logits) >= offending)
        last_words = np.append(sentences.firsts[1:], len(words))[flagged] - 1
        doc_idx = sentences.owners[flagged]
        offsets = [
            pos - words.origins[doc_idx]
            for pos in (
                words.starts[sentences.firsts[flagged]],
                words.stops[last_words],
            )
        ]
        spans = pa.StructArray.from_arrays(
            [*offsets, sigmoid(logits[flagged])], ["start", "stop", "score"]
        )
        doc_spans = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(texts) + 1)).astype(np.int32), spans
        )
        scores = _noisy_or(logits, sentences.owners, len(texts), self.leak)
        return pa.StructArray.from_arrays([scores, doc_spans], ["score", "sentences"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        payload = {
            "terms": self.terms.tolist(),
            "weights": self.weights.tolist(),
            "leak": self.leak,
        }
        files.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        payload = files.read_json(spark, path)
        return cls(
            np.array(payload["terms"], np.uint64),
            np.array(payload["weights"], float),
            payload["leak"],
        )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    offending: float = TOXIC_SENTENCE_THRESHOLD,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``score`` in [0, 1], and ``sentences`` scoring at least ``offending``.

    Sentences are UTF-8 byte ranges. The score depends only on the full text, so duplicate rows and null ids need no
    special handling. A null or empty text has no sentences and its score is the leak probability. Other columns are
    ignored, empty input produces an empty result, and no shuffle is required.
    """
    score_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: model.judge(texts, offending),
        PREDICTION_SCHEMA,
    )
    return documents.select(
        document_id(), score_udf(document_text()).alias("verdict")
    ).select("doc_id", "verdict.*")


def _noisy_or(
    logits: np.ndarray, doc_idx: np.ndarray, count: int, leak: float | np.ndarray
) -> np.ndarray:
    return -np.expm1(
        -np.logaddexp(0, leak) - np.bincount(doc_idx, np.logaddexp(0, logits), count)
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    return np.divmod(pairs[run_starts(pairs)], 1 << 32)


def _candidate_terms(
    examples: TrainingExamples,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes of terms associated with toxicity, with their toxic and clean document frequencies."""
    toxic_texts = [text for text, label in zip(*examples, strict=True) if label > 0.5]
    hashes = np.zeros(0, np.uint64)
    for chunk in iter_chunk_slices(toxic_texts):
        hashes = np.sort(
            np.concatenate([hashes, Sentences(toxic_texts[chunk]).terms()[1]])
        )
        hashes = hashes[run_starts(hashes)]
    vocabulary = HashSet(hashes)
    n_toxic = np.zeros(len(hashes))
    n_total = np.zeros(len(hashes))
    doc_sizes = np.array([len(text) + 1 for text in examples.texts])
    for chunk in iter_chunk_slices(examples.texts):
        sentences = Sentences(examples.texts[chunk])
        sentence_idx, term_idx = sentences.mentions(vocabulary)
        doc_idx, term_idx = _distinct_pairs(sentences.owners[sentence_idx], term_idx)
        n_toxic += np.bincount(term_idx, examples.labels[chunk][doc_idx], len(hashes))
        n_total += np.bincount(term_idx, minlength=len(hashes))
    # A neutral term's base rate is the toxic fraction of documents if it is common, or of bytes if it is rare.
    base_rate = max(
        (examples.labels @ weights + 1) / (weights.sum() + 2)
        for weights in (doc_sizes, np.sign(doc_sizes))
    )
    rates = np.clip(n_toxic / n_total, 1e-9, 1 - 1e-9)
    llr = n_toxic * np.log(rates / base_rate) + (n_total - n_toxic) * np.log(
        (1 - rates) / (1 - base_rate)
    )
    candidates = np.flatnonzero(
        (n_toxic >= FEWEST_DOCUMENTS) & (rates > base_rate) & (llr >= LEAST_EVIDENCE)
    )
    selected = np.sort(
        candidates[np.argsort(-llr[candidates], kind="stable")[:MOST_TERMS]]
    )
    return hashes[selected], n_toxic[selected], (n_total - n_toxic)[selected]
