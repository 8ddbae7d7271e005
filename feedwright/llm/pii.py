"""Personal data by weak supervision: labelers vote on candidate spans, and a classifier learns from the votes.

Expectation-maximisation estimates how reliable each labeler is from how it agrees with the others, over
all candidates of the corpus (Dawid and Skene, 1979; Ratner et al., VLDB 2017). The weighted votes are
soft labels for a span classifier, which also sees a span's shape and neighbouring words and so decides
the candidates on which the labelers are silent or split.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, expr

from feedwright.functions.sql import named_columns
from feedwright.llm.batches import hash_strings, to_list_array, slice_text_batches
from feedwright.llm.corpus import TEXT_EXPR
from feedwright.llm.ftrl import Ftrl, to_feature_ids, predict_probabilities
from feedwright.llm.pii_labelers import KINDS, LABELERS, Candidate, find_candidates
from feedwright.operators.ordering import top_per_group
from feedwright.workspace import materialize

MAX_EXAMPLES = 20_000
SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, certain: BOOLEAN>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "certain": pa.bool_(),
        }
    )
)
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
# Most pairs of capitalised words are not names, so such a pair needs a vote in its favour.
_PRIOR_LOG_ODDS = {"name": -1.0}
_MIN_EXAMPLES = 32
# Averaging over shards would dilute a feature that only one of them sees.
_LEARNER = Ftrl(
    alpha=0.3,
    beta=1.0,
    l1=0.01,
    l2=0.1,
    epochs=1,
    passes=10,
    shard_examples=MAX_EXAMPLES,
)
_WORD_SHAPE_PATTERNS = (
    (regex.compile(r"\p{Ll}+"), "a"),
    (regex.compile(r"\p{Lu}+"), "A"),
    (regex.compile(r"[0-9]+"), "9"),
)


@dataclass(frozen=True)
class PiiModel:
    """The estimated accuracy of each labeler by name, and the weights of the span classifier."""

    accuracies: dict[str, float]
    weights: np.ndarray


def train_pii_model(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiModel:
    """Judge the labelers on all candidates of ``docs``, and fit the classifier on about ``max_examples`` at most.

    The examples are drawn evenly from each kind and pattern of votes, at least one from each. So a rare kind is
    learnt however many harmless candidates the corpus has. Of an empty corpus, nothing is learnt.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            found = [
                candidate
                for candidates in find_candidates(batch["text"])
                for candidate in candidates
            ]
            votes, features, lengths = _featurize_candidates(found)
            kinds = pa.array([each.kind for each in found], pa.string())
            cast = pa.array(votes, pa.list_(pa.int8()))
            yield pa.record_batch(
                {
                    "kind": kinds,
                    "votes": cast,
                    "features": to_list_array(features, lengths),
                }
            )

    texts = docs.selectExpr(f"{TEXT_EXPR} AS text")
    voted = texts.mapInArrow(
        vote, "kind STRING, votes ARRAY<TINYINT>, features ARRAY<INT>"
    )
    candidates = materialize(voted.groupBy("kind", "votes", "features").count())
    # Per kind, there are at most three to the power of the number of labelers of these.
    strata = (
        candidates.groupBy("kind", "votes")
        .agg(*named_columns(uses="sum(count)", examples="count(*)"))
        .collect()
    )
    patterns = np.array([row.votes for row in strata]).reshape(-1, len(LABELERS))
    accuracies = estimate_accuracies(patterns, np.array([row.uses for row in strata]))
    examples = materialize(
        _sample_examples(candidates, strata, _log_odds(accuracies), max_examples)
    )
    names = [labeler.__name__ for labeler in LABELERS]
    return PiiModel(
        dict(zip(names, accuracies.tolist())), _LEARNER.fit(examples, examples.count())
    )


def _sample_examples(
    candidates: DataFrame, strata: list[Row], weights: np.ndarray, max_examples: int
) -> DataFrame:
    """Soft-labelled examples from every stratum with a vote or a prior. Those of a small one are repeated."""
    strata = [row for row in strata if any(row.votes) or row.kind in _PRIOR_LOG_ODDS]
    quota = max(1, max_examples // max(1, len(strata)))
    plans = []
    for row in strata:
        odds = _PRIOR_LOG_ODDS.get(row.kind, 0) + weights @ row.votes
        copies = max(1, min(quota, _MIN_EXAMPLES) // row.examples)
        plans.append((row.kind, row.votes, float(1 / (1 + np.exp(-odds))), copies))
    plan = candidates.sparkSession.createDataFrame(
        plans, "kind STRING, votes ARRAY<TINYINT>, label DOUBLE, copies INT"
    )
    drawn = top_per_group(candidates, ["kind", "votes"], "xxhash64(features)", quota)
    repeated = drawn.join(broadcast(plan), ["kind", "votes"]).selectExpr(
        "*", "explode(sequence(1, copies))"
    )
    return repeated.selectExpr("label", "features", "1D AS scale")


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, steps: int = 100
) -> np.ndarray:
    """How often each labeler (column) is right when it votes, from the ``counts`` of each pattern of votes (row).

    A lone vote agrees with nothing and says nothing about its labeler, so it is left out. A labeler
    without other evidence keeps its prior, and none is taken to be worse than chance.
    """
    contested = np.count_nonzero(votes, axis=1) > 1
    votes = votes[contested]
    counts = counts[contested]
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(steps):
        positive = 1 / (1 + np.exp(-votes @ _log_odds(accuracies)))
        right = (counts * positive) @ (votes > 0) + (counts * (1 - positive)) @ (
            votes < 0
        )
        accuracies = (right + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies = np.clip(accuracies, 0.5, 0.99)
    return accuracies


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Per document: ``doc_id`` and its ``spans`` (``kind``, ``start``, ``end``, ``certain``), by start and then kind.

    Positions are code points, with the end exclusive. E-mail addresses, IPv4 addresses, card numbers that pass
    the Luhn check and international phone numbers are ``certain``: they are always reported, and may overlap
    each other. The classifier adds national phone numbers, social security numbers, IBANs, secrets and names
    where no other span lies: the likeliest first, and of equal scores the one that ``find_candidates`` gives
    first. A text of any length is searched whole.
    """
    return docs.select(
        col("doc_id").cast("bigint"),
        _build_detection_column(docs, model, redact=False).alias("spans"),
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one mark, and a null text stays null.
    """
    return docs.withColumn("text", _build_detection_column(docs, model, redact=True))


def _build_detection_column(docs: DataFrame, model: PiiModel, redact: bool) -> Column:
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def spans_of(texts: pa.Array) -> list[list[tuple]]:
        return [_select_spans(found, weights.value) for found in find_candidates(texts)]

    def detect(texts: pa.Array) -> pa.Array:
        return pa.array(spans_of(texts), _SPANS_ARROW_TYPE)

    def rewrite(texts: pa.Array) -> pa.Array:
        rewritten = [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_of(texts))
        ]
        return pa.array(rewritten, pa.string())

    if redact:
        return coalesce(arrow_udf(rewrite, "STRING")(expr(TEXT_EXPR)), col("text"))
    return arrow_udf(detect, SPANS_TYPE)(expr(TEXT_EXPR))


def _select_spans(
    candidates: list[Candidate], weights: np.ndarray
) -> list[tuple[str, int, int, bool]]:
    chosen = [found for found in candidates if found.certain and found.well_formed]
    if doubtful := [found for found in candidates if not found.certain]:
        scores = predict_probabilities(
            weights, *_featurize_candidates(doubtful)[1:], 1.0
        )
        taken = np.zeros(max(found.end for found in candidates), bool)
        for found in chosen:
            taken[found.start : found.end] = True
        for at in np.argsort(-scores, kind="stable")[: np.count_nonzero(scores > 0.5)]:
            found = doubtful[at]
            if not taken[found.start : found.end].any():
                taken[found.start : found.end] = True
                chosen.append(found)
    chosen.sort(key=lambda found: (found.start, KINDS.index(found.kind)))
    return [(found.kind, found.start, found.end, found.certain) for found in chosen]


def _featurize_candidates(
    candidates: list[Candidate],
) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
    """The votes on each candidate, and the classifier's features end to end with their number per candidate."""
    votes = [[labeler(found) for labeler in LABELERS] for found in candidates]
    named = [_extract_features(found, cast) for found, cast in zip(candidates, votes)]
    hashes = hash_strings(
        pa.array([name for names in named for name in names], pa.string())
    )
    return (
        votes,
        to_feature_ids(hashes),
        np.array([len(names) for names in named], np.int64),
    )


def _extract_features(found: Candidate, votes: list[int]) -> list[str]:
    shape = found.span
    for pattern, mark in _WORD_SHAPE_PATTERNS:
        shape = pattern.sub(mark, shape)
    seen = {
        "shape": shape[:12],
        "length": len(found.span).bit_length(),
        "before": found.before.lower().split()[-1:],
        "after": found.after.lower().split()[:1],
    }
    cast = [
        f"{labeler.__name__} {vote}" for labeler, vote in zip(LABELERS, votes) if vote
    ]
    # Votes are repeated to weigh more than any one neighbouring word.
    return [
        *cast,
        *cast,
        *(f"{found.kind} {name} {value}" for name, value in seen.items()),
    ]


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _log_odds(accuracies: np.ndarray) -> np.ndarray:
    return np.log(accuracies / (1 - accuracies))
