"""Tests for the window network and pseudo-likelihood scoring, using synthetic training text."""

from math import exp, isfinite
from random import Random

import numpy as np
import pytest

from shelfmark.llm import pseudo_likelihood
from shelfmark.llm.pseudo_likelihood import MaskedModel
from shelfmark.llm.queries import pseudo_likelihood_scores
from shelfmark.llm.window_network import CLASSES, Trainer, WindowNetwork, ContextWindows
from tests.llm import plain
from tests.llm.samples import as_multiset, create_documents_df, make_documents


def random_network():
    size = len(WindowNetwork.untrained(np.ones(CLASSES), 0).weights)
    return WindowNetwork(np.random.default_rng(0).normal(scale=0.3, size=size))


def make_windows(sequences):
    sequences = np.array(sequences, np.int16)
    return ContextWindows(
        sequences.ravel(), np.repeat(np.arange(len(sequences)), sequences.shape[1])
    )


def score_texts(model, spark, texts):
    rows = (
        model.score(create_documents_df(spark, make_documents(texts)))
        .sort("doc_id")
        .collect()
    )
    return np.array([row.pseudo_log_likelihood for row in rows])


def test_masked_token_probabilities_sum_to_one():
    sequences = [[5, 900, masked, 7, 40] for masked in range(CLASSES)]
    masked_log_probs = random_network().log_probabilities(make_windows(sequences))[2::5]
    assert np.exp(masked_log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    windows = make_windows(rng.integers(CLASSES, size=(20, 6)))
    ((batch, neighbours),) = windows.batches(np.arange(120))
    step = 1e-6 * rng.normal(size=len(network.weights))
    log_probs_plus = WindowNetwork(network.weights + step).log_probabilities(windows)
    log_probs_minus = WindowNetwork(network.weights - step).log_probabilities(windows)
    gradient = network.gradient(neighbours, windows.classes[batch])
    assert gradient @ step == pytest.approx(
        (log_probs_minus - log_probs_plus).mean() / 2, rel=1e-4
    )


def test_predicts_token_from_left_or_right_context():
    first_tokens = np.random.default_rng(0).integers(8, size=200_000)
    windows = make_windows(np.stack([first_tokens, first_tokens + 100], axis=1))
    counts = np.bincount(windows.classes, minlength=CLASSES)
    trainer = Trainer(WindowNetwork.untrained(counts, 0).weights, rate=0.01, seed=0)
    trainer.learn(windows)
    assert (
        np.exp(trainer.network.log_probabilities(make_windows([[3, 103]]))) > 0.9
    ).all()


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = Random(0)
    phrases = [f"w{n} x{n} y{n} z{n}" for n in range(30)]
    texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(1520)]
    model = MaskedModel.fit(
        create_documents_df(spark, make_documents(texts[20:]), partitions=2)
    )
    shuffled = [" ".join(rng.sample(text.split(), 240)) for text in texts[:20]]
    scores = score_texts(model, spark, texts[:20] + shuffled + [" ".join(texts)])
    assert scores[:20].min() > 240 * np.log(1 / 120) / 2 > scores[20:40].max()
    assert scores[40] / 1520 == pytest.approx(scores[:20].mean(), rel=0.2)


def test_rare_token_scores_use_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "FREQUENT_TOKENS", 4)
    counts = {"common": 3000, "rare": 300, "rarer": 30, "once": 1}
    corpus = make_documents(f"{word} " * count for word, count in counts.items())
    scores = score_texts(
        MaskedModel.fit(create_documents_df(spark, corpus), epochs=0),
        spark,
        [*counts, "unseen"],
    )
    assert np.exp(scores - scores[0]) * 3000 == pytest.approx(
        [3000, 300, 30, 1, 1], rel=0.02
    )


def test_scores_all_tokens_of_every_document(spark, data_dir, corpus):
    rows = pseudo_likelihood_scores(spark, data_dir).collect()
    assert as_multiset(row[:2] for row in rows) == as_multiset(
        plain.word_counts(corpus)
    )
    for _, token_count, score, perplexity in rows:
        assert isfinite(score) and (score < 0) == (token_count > 0)
        assert perplexity == (
            pytest.approx(exp(-score / token_count)) if token_count else None
        )


def test_empty_input_returns_no_scores(spark):
    docs_df = create_documents_df(spark, [])
    assert MaskedModel.fit(docs_df).score(docs_df).collect() == []
