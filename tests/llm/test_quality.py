from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from feedwright.llm import queries
from feedwright.llm.ftrl import BIAS_INDEX, Ftrl, predict_probabilities
from feedwright.llm.quality_classifier import score_quality, train_classifier
from feedwright.llm.quality_rules import Threshold, apply_rules, filter_by_quality
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, generate_prose, words
from tests.support import in_order, get_physical_plan, collect_sorted_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_brute_force(corpus, sample_rows):
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        (20, "a b c d e a b c d e x"),
        (21, "x x x x x x"),
        (22, "a\n \na\n\na \n#<>"),
    ]
    expected = [(doc_id, *brute_force.base_metrics(text)) for doc_id, text in rows]
    assert collect_sorted_rows(
        apply_rules(corpus(rows)), "doc_id", *METRIC_COLUMNS
    ) == in_order(expected)


def test_reports_each_failed_rule_by_name(corpus, rng):
    lines = [generate_prose(rng, 8) for _ in range(10)]
    texts_by_rule = {
        None: generate_prose(rng, 100),
        "too_short": generate_prose(rng, 9),
        "repeated_passages": " ".join([generate_prose(rng, 20)] * 2),
        "word_length": " ".join(word * 5 for word in words(rng, 20)),
        "symbols": generate_prose(rng, 40).replace(" ", "## "),
        "few_stop_words": " ".join(words(rng, 80)),
        "duplicate_lines": "\nMenu\n".join(lines),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    expected = [
        (doc_id, [rule_name] if rule_name else [], not rule_name)
        for doc_id, rule_name in enumerate(texts_by_rule)
    ]
    assert (
        collect_sorted_rows(
            apply_rules(corpus(enumerate(texts_by_rule.values()))),
            "doc_id",
            "failed_rules",
            "kept",
        )
        == expected
    )


def test_stop_word_rule_accepts_title_and_upper_case_and_skips_non_latin_text(
    corpus, rng
):
    cyrillic = generate_prose(rng, 100).translate(
        {ord("a") + i: 0x430 + i for i in range(26)}
    )
    assert (
        filter_by_quality(
            corpus(
                enumerate(
                    [
                        generate_prose(rng, 100).title(),
                        generate_prose(rng, 100).upper(),
                        cyrillic,
                    ]
                )
            )
        ).count()
        == 3
    )


def test_base_rules_reject_only_short_or_repetitive_documents(
    spark, sample_dir, sample_rows
):
    metrics = [
        (doc_id, *brute_force.base_metrics(text)) for doc_id, text in sample_rows
    ]
    rule_results = queries.rule_verdicts(spark, sample_dir)
    expected = [(*row, row[1] < 10 or 100 * row[-1] > 20 * row[1]) for row in metrics]
    assert collect_sorted_rows(
        rule_results, "doc_id", *METRIC_COLUMNS, "base_failed"
    ) == in_order(expected)
    assert rule_results.filter("kept AND base_failed").isEmpty()


def test_keeps_document_with_identical_header_and_footer(corpus, rng):
    assert (
        filter_by_quality(
            corpus([(1, f"Our shop\n{generate_prose(rng, 100)}\nOur shop")])
        ).count()
        == 1
    )


def test_filter_uses_inclusive_threshold_and_preserves_columns(corpus):
    docs = corpus(
        [(1, "a b c d e f g h i j###"), (2, "a b c d e f g h i j####"), (3, None)]
    )
    filtered_docs = filter_by_quality(
        docs, [Threshold("symbols", "n_symbols", per="n_words", most=0.3)]
    )
    assert filtered_docs.columns == docs.columns and collect_sorted_rows(
        filtered_docs, "doc_id"
    ) == [(1,), (3,)]


def test_rules_run_in_single_pass_without_shuffle_or_python_udfs(spark, sample_dir):
    plan = get_physical_plan(queries.rule_verdicts(spark, sample_dir))
    assert (
        not any(node in plan for node in ("Exchange", "Python", "Arrow"))
        and plan.count("array_remove") == 1
    )


def test_rules_keep_high_quality_and_drop_low_quality_documents(spark, sample_dir):
    rule_results = queries.rule_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    all_kept_by_label = dict(
        rule_results.filter("quality = 0 OR NOT base_failed")
        .groupBy("quality")
        .agg({"kept": "bool_and"})
        .collect()
    )
    assert (
        all_kept_by_label[1] and rule_results.filter("quality = 0 AND kept").isEmpty()
    )


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = (
        scored.filter("held_out").groupBy("quality").agg({"predicted": "avg"})
    )
    assert dict(positive_rates.collect()) == pytest.approx({0: 0, 1: 1}, abs=0.1)


def test_training_ignores_partitioning_and_null_labels(corpus, frame, rng):
    rows = [
        (
            doc_id,
            generate_prose(rng, 30).upper() if doc_id % 2 else generate_prose(rng, 30),
        )
        for doc_id in range(60)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)]
    dirty_labels = frame(
        "doc_id BIGINT, label INT", [*labels, *labels[:5], (None, 1), (41, None)]
    )
    weights = train_classifier(
        corpus(rows, 1), frame("doc_id BIGINT, label INT", labels)
    )
    assert train_classifier(corpus(rows, 5), dirty_labels) == pytest.approx(weights)
    assert all(
        (score > 0.5) == (doc_id % 2 == 0)
        for doc_id, score in collect_sorted_rows(
            score_quality(corpus(rows[40:]), weights)
        )
    )


def test_scores_are_one_half_without_training_labels(corpus, frame):
    weights = train_classifier(
        corpus(EDGE_CASE_ROWS), frame("doc_id BIGINT, label INT", [])
    )
    assert collect_sorted_rows(
        score_quality(corpus(EDGE_CASE_ROWS), weights), "score"
    ) == [(0.5,)] * len(EDGE_CASE_ROWS)


def test_ftrl_updates_match_published_algorithm(frame, rng):
    rows = [
        (float(rng.random() < 0.4), rng.sample(range(6), 3), 0.5) for _ in range(60)
    ]
    examples = frame("label DOUBLE, features ARRAY<INT>, scale DOUBLE", rows)
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=0.2, epochs=1, passes=1, batch=1)
    z = Counter()
    n = Counter()

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.1
            else -(z[i] - np.sign(z[i]) * 0.1) / ((1 + n[i] ** 0.5) / 0.5 + 0.2)
        )

    for label, features, scale in examples.orderBy(
        xxhash64("features", "label")
    ).collect():
        values = dict.fromkeys(features, scale) | {BIAS_INDEX: 1}
        error = (
            1
            / (
                1
                + np.exp(-sum(compute_weight(i) * value for i, value in values.items()))
            )
            - label
        )
        for i, value in values.items():
            gradient = error * value
            z[i] += gradient - (
                (n[i] + gradient**2) ** 0.5 - n[i] ** 0.5
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    assert learner.fit(examples, 60)[list(z)] == pytest.approx(
        [compute_weight(i) for i in z]
    )


def test_sharded_training_recovers_probabilities_and_leaves_unused_weights_zero(spark):
    examples = spark.range(6000).selectExpr(
        "double(pmod(hash(id), 10) < IF(id % 2 = 0, 8, 3)) AS label",
        "array(int(id % 2), int(2 + id % 97)) AS features",
    )
    weights = Ftrl(alpha=0.1, beta=1.0, l1=5.0).fit(
        examples.selectExpr("*", "1D AS scale"), 6000
    )
    assert predict_probabilities(
        weights, np.array([0, 1]), np.array([1, 1]), 1.0
    ) == pytest.approx([0.8, 0.3], abs=0.06)
    assert not weights[99:-1].any()
