"""Tests for soft domain classification and mixture sampling rates."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from seealso.llm.domains import NUM_FEATURES, SMOOTHING, train_domain_classifier
from seealso.llm.mixing import Mixture, fit_sampling_rates, resample
from seealso.llm.tables import sample_labelled_examples, read_table
from tests.llm.support import documents, random_sentence, with_extra_columns

EXAMPLES_SCHEMA = "text string, domain string"
ALPHABETS = {"x": "ab", "y": "cd", "z": "ef"}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (random_sentence(0, 3_000, letters), domain)
        for domain, letters in ALPHABETS.items()
    ]
    invalid_rows = [("q", None), (None, "w")]
    return train_domain_classifier(
        spark.createDataFrame(rows + invalid_rows, EXAMPLES_SCHEMA)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed toward one domain, with some texts split evenly between two domains."""
    single_domain = [
        random_sentence(i, 10 + i % 30, ALPHABETS["xxxxyz"[i % 6]])
        for i in range(1_200)
    ]
    mixed_domain = [
        f"{random_sentence(i, 8, 'ab')} {random_sentence(-i, 8, 'cd')}"
        for i in range(200)
    ]
    return documents(spark, single_domain + mixed_domain)


def expected_tokens(rows):
    return np.sum(
        [[r.rate * r.n_tokens * r.posteriors[d] for d in "xyz"] for r in rows], axis=0
    )


def test_expected_and_sampled_token_totals_match_targets(corpus, classifier):
    mixture = Mixture({"x": 1, "y": 2, "z": 1}, total_tokens=30_000, max_rate=4)
    rates = fit_sampling_rates(corpus, classifier, mixture)
    rows = rates.collect()
    assert expected_tokens(rows) == pytest.approx([7_500, 15_000, 7_500], abs=30)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(0.2 < row.posteriors["x"] < 0.8 for row in rows) > 50
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        30_000, rel=0.05
    )
    sampled_counts = Counter(row.doc_id for row in resample(corpus, rates).collect())
    assert sampled_counts == Counter({row.doc.id: row.copies for row in rows})


def test_scarcest_domain_limits_size_without_upsampling(corpus, classifier):
    rows = fit_sampling_rates(
        corpus, classifier, Mixture({"x": 1, "z": 1, "unknown": 5})
    ).collect()
    available_tokens = sum(row.n_tokens * row.posteriors["z"] for row in rows)
    assert expected_tokens(rows) == pytest.approx(
        [available_tokens, 0, available_tokens], abs=0.02 * available_tokens
    )
    assert max(row.copies for row in rows) == 1


def test_logs_infeasible_target(corpus, classifier, caplog):
    infeasible_mixture = Mixture({"z": 1}, total_tokens=20_000, max_steps=6)
    rows = fit_sampling_rates(corpus, classifier, infeasible_mixture).collect()
    assert all(row.rate == 1 for row in rows if row.posteriors["z"] > 0.9)
    assert "misses a target" in caplog.text


def test_predicts_language_of_unlabelled_documents(spark, site):
    docs, labels = (read_table(spark, site, name) for name in ("documents", "labels"))
    examples = sample_labelled_examples(docs, labels, max_examples=150)
    assert examples.count() <= 150
    model = train_domain_classifier(examples.where("domain != 'low_quality'"))
    held_out = docs.join(labels, "doc_id", "left_anti").where("NOT text RLIKE '[!#|]'")
    language_by_id = dict(held_out.select("doc_id", "lang").collect())
    rows = model.posteriors(held_out).collect()
    is_correct = [
        model.domains[np.argmax(row.posteriors)] == language_by_id[row.doc.id]
        for row in rows
    ]
    assert np.mean(is_correct) > 0.95


def test_handles_edge_case_rows_and_extra_columns(spark, classifier):
    long_text = random_sentence(5, 100_000, "ab")
    rows = [(None, None), (1, ""), (None, "cd dc"), (2, long_text), (2, long_text)]
    docs = with_extra_columns(documents(spark, rows), "copies", "doc", "word", "rate")
    rates = fit_sampling_rates(
        docs, classifier, Mixture({"x": 1}, total_tokens=400_000, max_rate=2)
    )
    actual = {(row.doc.id, row.n_tokens): row for row in rates.collect()}
    assert set(actual) == {(None, 0), (1, 0), (None, 2), (2, 100_000)}
    assert actual[1, 0].posteriors == pytest.approx(dict.fromkeys("xyz", 1 / 3))
    resampled_df = resample(docs, rates)
    assert resampled_df.columns == docs.columns
    assert resampled_df.where("doc_id = 2 AND copies = 'extra'").count() == 4
    assert (
        fit_sampling_rates(documents(spark, []), classifier, Mixture({"x": 1})).count()
        == 0
    )


def test_keeps_all_documents_without_training_examples(spark):
    empty_classifier = train_domain_classifier(
        spark.createDataFrame([], EXAMPLES_SCHEMA)
    )
    rates = fit_sampling_rates(
        documents(spark, ["a b", None]), empty_classifier, Mixture({"x": 1})
    )
    assert [(row.posteriors, row.copies) for row in rates.collect()] == [({}, 1)] * 2


def test_posteriors_match_reference_naive_bayes(corpus, classifier):
    def hash_features(text):
        return [
            xxhash.xxh64_intdigest(word.encode(), seed=42) % NUM_FEATURES
            for word in text.split()
        ]

    examples = (
        hash_features(random_sentence(0, 3_000, letters))
        for letters in ALPHABETS.values()
    )
    counts = (
        np.array([np.bincount(example, minlength=NUM_FEATURES) for example in examples])
        + SMOOTHING
    )
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    texts = dict(corpus.collect())
    for row in classifier.posteriors(corpus).collect():
        features = hash_features(texts.pop(row.doc.id))
        scores = np.exp(log_probs[:, features].sum(axis=1) / np.sqrt(len(features)))
        assert row.posteriors == pytest.approx(scores / scores.sum())
    assert not texts


def test_rates_match_least_squares_solution_closest_to_uniform(corpus, classifier):
    mixture = Mixture(
        {"x": 2, "y": 1, "z": 1}, total_tokens=20_000, max_rate=9, tolerance=1e-5
    )
    rows = fit_sampling_rates(corpus, classifier, mixture).collect()
    token_counts = np.array([row.n_tokens for row in rows])
    posteriors = np.array(
        [[row.posteriors[domain] for row in rows] for domain in "xyz"]
    )
    uniform_rate = 20_000 / token_counts.sum()
    residuals = [10_000, 5_000, 5_000] - uniform_rate * posteriors @ token_counts
    deltas = np.linalg.lstsq(posteriors * np.sqrt(token_counts), residuals)[
        0
    ] / np.sqrt(token_counts)
    assert [row.rate for row in rows] == pytest.approx(uniform_rate + deltas, abs=1e-3)
