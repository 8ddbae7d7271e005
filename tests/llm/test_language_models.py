import math
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from feedwright.llm import lm_scoring, queries
from feedwright.llm.language_id import (
    _Bags,
    _select_languages,
    identify_languages,
    train_language_model,
)
from feedwright.llm.lm_scoring import cross_entropy_difference
from tests.llm.brute_force import spaced_words
from tests.llm.made_up import EDGE_CASE_ROWS, generate_prose
from tests.support import in_order, collect_sorted_rows


def reference_losses(
    rows: list[tuple], in_target: list[bool], prior: float = 500.0
) -> list[tuple]:
    word_counts = Counter(
        word
        for (_, text), is_target in zip(rows, in_target)
        if is_target
        for word in spaced_words(text)
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}
    tokens = [
        [word if word in vocabulary else 1 for word in spaced_words(text)] + [0]
        for _, text in rows
    ]
    pairs = [list(zip([0, *doc_tokens], doc_tokens)) for doc_tokens in tokens]

    def compute_loss(held_out_index: int, in_training: list[bool]) -> float:
        other_indices = [i for i in range(len(rows)) if i != held_out_index]
        bigrams = Counter(
            pair for i in other_indices if in_training[i] for pair in pairs[i]
        )
        unigrams = Counter(
            token for i in other_indices if in_training[i] for token in tokens[i]
        )
        n_target_tokens = sum(len(tokens[i]) for i in other_indices if in_target[i])
        scale = n_target_tokens / max(unigrams.total(), 1)
        bits = 0
        for context, token in pairs[held_out_index]:
            unigram_prob = (scale * unigrams[token] + 1) / (
                n_target_tokens + len(vocabulary) + 2
            )
            bits -= math.log2(
                (scale * bigrams[context, token] + prior * unigram_prob)
                / (scale * unigrams[context] + prior)
            )
        return bits / len(pairs[held_out_index])

    return [
        (
            row[0],
            len(tokens[i]),
            compute_loss(i, in_target),
            compute_loss(i, [True] * len(rows)),
        )
        for i, row in enumerate(rows)
    ]


def test_losses_match_reference_implementation(corpus, rng):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_prose(rng, 200)) for doc_id in range(100, 120)),
    ]
    expected = reference_losses(
        rows, [doc_id is not None and doc_id % 2 == 1 for doc_id, _ in rows]
    )
    scored = cross_entropy_difference(
        corpus(rows), "doc_id % 2 != 0", bucket_tokens=5000
    )
    actual = collect_sorted_rows(
        scored, "doc_id", "n_tokens", "target_loss", "background_loss"
    )
    assert actual == [pytest.approx(row) for row in in_order(expected)]


@pytest.mark.parametrize("head_words", [0, 5])
def test_small_head_vocabulary_does_not_change_losses(corpus, rng, head_words):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_prose(rng, 200)) for doc_id in range(100, 120)),
    ]
    expected = reference_losses(
        rows, [doc_id is not None and doc_id % 2 == 1 for doc_id, _ in rows]
    )
    scored = cross_entropy_difference(
        corpus(rows), "doc_id % 2 != 0", head_words, bucket_tokens=5000
    )
    actual = collect_sorted_rows(
        scored, "doc_id", "n_tokens", "target_loss", "background_loss"
    )
    assert actual == [pytest.approx(row) for row in in_order(expected)]


def test_multilevel_aggregation_limits_fan_out_without_changing_losses(
    corpus, rng, monkeypatch
):
    rows = [(doc_id, generate_prose(rng, 200)) for doc_id in range(40)]
    fan_outs = []
    original_total_requests = lm_scoring._total_requests

    def record_fan_out(requests, *args):
        fan_outs.append(
            requests.groupBy("block").count().groupBy().max("count").first()[0]
        )
        return original_total_requests(requests, *args)

    monkeypatch.setattr(lm_scoring, "_total_requests", record_fan_out)
    scored = cross_entropy_difference(
        corpus(rows, 12), "doc_id % 2 != 0", bucket_tokens=400, fan_out=3
    )
    actual = collect_sorted_rows(
        scored, "doc_id", "n_tokens", "target_loss", "background_loss"
    )
    assert actual == [
        pytest.approx(row)
        for row in in_order(
            reference_losses(rows, [doc_id % 2 == 1 for doc_id, _ in rows])
        )
    ]
    assert fan_outs == [3, 3, 3]


def test_vocabulary_larger_than_default_head_is_not_truncated(corpus):
    words = [f"w{i}" for i in range(510_000)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words)),
        (3, " ".join(["unseen", *words[:2000]])),
    ]
    scored = cross_entropy_difference(corpus(rows), "doc_id < 3")
    actual = collect_sorted_rows(
        scored, "doc_id", "n_tokens", "target_loss", "background_loss"
    )
    assert actual == [
        pytest.approx(row) for row in reference_losses(rows, [True, True, False])
    ]


def test_scores_are_zero_when_target_is_empty(corpus):
    assert collect_sorted_rows(
        cross_entropy_difference(corpus(EDGE_CASE_ROWS), "FALSE"), "score"
    ) == [(0.0,)] * len(EDGE_CASE_ROWS)


def test_high_quality_text_scores_closer_to_target_than_low_quality_text(
    spark, sample_dir
):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored = collect_sorted_rows(
        queries.target_likeness(spark, sample_dir).join(labels, "doc_id"),
        "quality",
        "score",
    )
    good_scores, junk_scores = (
        [score for quality, score in scored if quality == label] for label in (1, 0)
    )
    assert (
        sum(a < b for a in good_scores for b in junk_scores)
        / (len(good_scores) * len(junk_scores))
        > 0.7
    )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, sample_dir)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_detects_mixed_languages_and_marks_text_without_letters_undetermined(
    spark, corpus, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    model = train_language_model(docs.filter("doc_id >= 100"))
    held_out_rows = (
        docs.filter("doc_id < 100 AND n_chars > 1500 AND NOT text RLIKE '[!|#]'")
        .orderBy("doc_id")
        .collect()
    )
    english, german = (
        next(row.text for row in held_out_rows if row.lang == lang).split()
        for lang in ("en", "de")
    )
    texts = [
        " ".join(english[:140] + german[:60]),
        " ".join(german),
        None,
        "",
        "12 ... 3!",
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(corpus(enumerate(texts)), model).collect()
    }
    assert dict(predictions[0].languages) == pytest.approx(
        {"en": 0.7, "de": 0.3}, abs=0.08
    )
    assert dict(predictions[1].languages) == {"de": 1.0}
    assert [
        (predictions[doc_id].lang_pred, predictions[doc_id].score)
        for doc_id in (2, 3, 4)
    ] == [("und", 0.0)] * 3


def test_language_is_undetermined_without_training_labels(corpus):
    docs = corpus([(1, "one"), (2, "two"), (3, "three")])
    model = train_language_model(docs.selectExpr("text", "string(NULL) AS lang"))
    assert (
        collect_sorted_rows(identify_languages(docs, model), "lang_pred")
        == [("und",)] * 3
    )


def test_distinguishes_hundreds_of_languages(corpus, rng):
    vocabularies = [
        ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(8)]
        for _ in range(520)
    ]
    docs = corpus(
        (doc_id, " ".join(vocabulary * 5))
        for doc_id, vocabulary in enumerate(vocabularies)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.selectExpr("text", "doc_id AS lang"))
    )
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == in_order(
        [(doc_id, str(doc_id)) for doc_id in range(520)]
    )


def test_unsegmented_script_is_weighted_by_length_and_ties_resolve_to_first_language(
    frame, corpus, rng
):
    def generate_chinese(length: int) -> str:
        return "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(length))

    english = generate_prose(rng, 3000)
    training_docs = frame(
        "lang STRING, text STRING",
        [("zh", generate_chinese(9000)), ("en2", english), ("en", english)],
    )
    texts = [
        f"{generate_chinese(2000)} {generate_prose(rng, 4)}",
        f"{generate_prose(rng, 300)} {generate_chinese(200)}",
    ]
    predictions = collect_sorted_rows(
        identify_languages(
            corpus(enumerate(texts)), train_language_model(training_docs)
        ),
        "lang_pred",
        "score",
    )
    assert predictions == [
        ("en", pytest.approx(0.75, abs=0.01)),
        ("zh", pytest.approx(1, abs=0.01)),
    ]


def test_language_selection_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    mixtures = [
        [1, 0, 0, 0],
        [0, 0.7, 0.3, 0],
        [0.5, 0.3, 0, 0.2],
        [0.01, 0, 0, 0.99],
        [0.4, 0.3, 0.2, 0.1],
    ]
    likelihoods = [
        np.eye(4)[:, rng.choice(4, 150, p=mixture)] + rng.uniform(0.001, 0.05, (4, 150))
        for mixture in mixtures
    ]
    counts = rng.integers(1, 4, (len(likelihoods), 150))

    def fit_penalised_mixture(
        word_likelihoods: np.ndarray, language_mask: tuple
    ) -> tuple[float, np.ndarray]:
        weights = np.array(language_mask) / sum(language_mask)
        for _ in range(300):
            joint = word_likelihoods * weights[:, None]
            weights = (joint / joint.sum(axis=0)).mean(axis=1)
        return (
            np.log(weights @ word_likelihoods).sum()
            - 3 * sum(language_mask) * (1 + math.log(word_likelihoods.shape[1])),
            weights,
        )

    actual = _select_languages(
        _Bags(np.hstack(likelihoods), counts.ravel(), np.full(len(likelihoods), 150)), 3
    )
    for doc_likelihoods, doc_counts, weights in zip(likelihoods, counts, actual.T):
        word_likelihoods = np.repeat(doc_likelihoods, doc_counts, axis=1)
        fits = [
            fit_penalised_mixture(word_likelihoods, language_mask)
            for language_mask in filter(any, product((0, 1), repeat=4))
        ]
        assert weights == pytest.approx(max(fits, key=lambda fit: fit[0])[1], abs=0.005)
