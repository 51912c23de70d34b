from functools import cache

import numpy as np
import pytest

from linepulse.llm import quality
from linepulse.llm.learning import TrainingExamples, sample_examples
from linepulse.llm.quality import QualityModel, filter_by_quality, score_quality
from linepulse.llm.toxicity import ToxicityModel, score_toxicity
from linepulse.toolkit.small_tables import create_local_dataframe
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_prose,
)

# The junk text and insults are synthetic test data.
JUNK = "$$$ win ### now " * 25
INSULTS = ["snarfwit", "blorghead", "grumblort"]


def generate_flawed_prose(seed, injected_text):
    """Generate prose with `injected_text` inserted on its own line."""
    return f"{generate_prose(seed, 20 + seed % 7 * 40)}\n{injected_text}\n{generate_prose(-seed, 20 + seed % 5 * 50)}"


@cache
def quality_model():
    texts = [
        generate_prose(n, 50 + n) if n % 3 else generate_flawed_prose(n, JUNK)
        for n in range(150)
    ]
    return QualityModel.fit(
        TrainingExamples(
            [text.encode() for text in texts], np.sign(np.arange(150.0) % 3)
        )
    )


@cache
def toxicity_model():
    texts = [
        (
            generate_prose(n, 50 + n)
            if n % 5
            else generate_flawed_prose(
                n, f"{generate_prose(n + 999, 1)} {INSULTS[n % 3]}"
            )
        )
        for n in range(200)
    ]
    return ToxicityModel.fit(
        TrainingExamples(
            [text.encode() for text in texts], 1 - np.sign(np.arange(200.0) % 5)
        )
    )


def test_attention_peaks_on_low_quality_passage_in_unseen_documents(spark):
    rows = [
        (n, generate_prose(n, 300) if n % 2 else generate_flawed_prose(n, JUNK))
        for n in range(1000, 1040)
    ]
    for row in score_quality(documents(spark, rows), quality_model()).collect():
        text = dict(rows)[row.doc_id].encode()
        assert round(row.score) == row.doc_id % 2
        assert sum(passage.attention for passage in row.passages) == pytest.approx(1)
        assert (
            b"".join(text[passage.start : passage.stop] for passage in row.passages)
            == text
        )
        top_passage = max(row.passages, key=lambda passage: passage.attention)
        assert (b"$$$" in text[top_passage.start : top_passage.stop]) == (
            row.doc_id % 2 == 0
        )


def test_gradients_match_finite_differences():
    features = quality.extract_passage_features(
        [generate_flawed_prose(1, JUNK).encode(), generate_prose(2, 120).encode(), b""]
    )
    labels = np.array([1, 0, 1])
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.uniform(0, 0.3, value.shape)
        for name, value in quality_model().weights.items()
    }

    def compute_loss(overrides):
        scores = quality._forward(weights | overrides, features).scores
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for name, gradient in quality.loss_gradients(weights, features, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        difference = compute_loss({name: weights[name] + delta}) - compute_loss(
            {name: weights[name] - delta}
        )
        assert difference == pytest.approx(2 * (gradient * delta).sum(), rel=1e-3)


def test_locates_toxic_sentence_at_end_of_long_text(spark):
    rows = [
        (1, f"{generate_prose(1, 40_000)}. You Snarfwit, you! Bye"),
        (2, generate_prose(1, 40_000)),
        (3, "blorghead. ka. grumblort"),
    ]
    results = {
        row.doc_id: row
        for row in score_toxicity(documents(spark, rows), toxicity_model()).collect()
    }
    assert [rows[0][1].encode()[s.start : s.stop] for s in results[1].sentences] == [
        b"You Snarfwit, you"
    ]
    assert (
        results[1].score > 0.7 and results[2].score < 0.1 and results[2].sentences == []
    )
    first, second = results[3].sentences
    assert 1 - results[3].score == pytest.approx(
        (1 - first.score) * (1 - second.score), rel=0.05
    )


def test_detects_single_insults_after_training_only_on_pairs():
    pairs = [f"{INSULTS[n % 3]} {INSULTS[n % 3 - 1]}" for n in range(600)]
    texts = [
        generate_prose(n, 200) if n % 4 else generate_flawed_prose(n, pair)
        for n, pair in enumerate(pairs)
    ]
    model = ToxicityModel.fit(
        TrainingExamples(
            [text.encode() for text in texts], 1 - np.sign(np.arange(600.0) % 4)
        )
    )
    unseen_texts = [
        *(generate_flawed_prose(1000, insult) for insult in INSULTS),
        generate_prose(1001, 100_000),
    ]
    *toxic_scores, clean_score = (
        model.judge([text.encode() for text in unseen_texts]).field("score").to_pylist()
    )
    assert min(toxic_scores) > 0.7 and clean_score < 0.1


@pytest.mark.parametrize(
    ("model", "score"),
    [(quality_model, score_quality), (toxicity_model, score_toxicity)],
)
def test_reloaded_model_matches_single_document_scores_on_edge_cases(
    spark, output, model, score
):
    model().save(spark, output)
    scored_rows = score(
        documents(spark, make_edge_case_rows()), type(model()).load(spark, output)
    ).collect()
    expected = [
        model().judge([(text or "").encode()])[0]["score"].as_py()
        for _, text in make_edge_case_rows()
    ]
    assert [row.doc_id for row in scored_rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert [row.score for row in scored_rows] == pytest.approx(expected) and 0 <= min(
        expected
    ) <= max(expected) <= 1


def test_quality_filter_returns_passing_rows_unchanged(spark):
    input_df = documents(
        spark, [(1, generate_prose(1, 200)), (2, JUNK), (None, generate_prose(3, 200))]
    )
    assert to_multiset(
        filter_by_quality(input_df, quality_model(), 0.5)
    ) == to_multiset(input_df.filter("doc_id IS DISTINCT FROM 2"))


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
@pytest.mark.parametrize("label", [0.0, 1.0])
def test_model_trained_on_single_class_predicts_that_class(kind, label):
    model = kind.fit(
        TrainingExamples(
            [generate_prose(n, 30).encode() for n in range(30)], np.full(30, label)
        )
    )
    assert (
        round(model.judge([generate_prose(99, 30).encode()])[0]["score"].as_py())
        == label
    )


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    input_df = documents(
        spark,
        [
            (1, "b"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (4, "d"),
            (None, "e"),
            (6, "f" * 100),
        ],
    )
    label_rows = [(1, 1), (1, 0), (2, 1), (3, None), (4, 9), (None, 1), (5, 1), (6, 0)]
    labels_df = create_local_dataframe(spark, "doc_id long, label int", label_rows)
    assert sorted(zip(*sample_examples(input_df, labels_df, most_bytes=50))) == [
        (b"", 1),
        (b"a", 0.5),
    ]
    assert len(sample_examples(input_df, labels_df, most_documents=2).texts) == 2
