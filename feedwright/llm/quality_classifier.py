"""Document quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

The features are the unigrams and bigrams of both words and word shapes (``Word,`` becomes ``Aa,``).
Each shape also encodes whether the trigram starting at that word is repeated in the text. Shapes help the
model generalize from few labels to unseen words. Feature counts are normalized by the text's word count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from feedwright.functions.sql import named_columns
from feedwright.llm.batches import (
    Words,
    hash_strings,
    to_list_array,
    mix_hashes,
    count_occurrences,
    slice_text_batches,
)
from feedwright.llm.corpus import broadcast_if_small, select_texts
from feedwright.llm.ftrl import Ftrl, to_feature_ids, predict_probabilities
from feedwright.workspace import checkpoint

MAX_EXAMPLES = 20_000
_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "9"),
)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    learner: Ftrl = Ftrl(),
) -> np.ndarray:
    """Fit the weights on at most ``max_examples`` of ``labels`` (``doc_id``, ``label`` 0 or 1), sampled by hash.

    Null labels and ids are ignored. For duplicate ids, labels are averaged and the lexicographically
    largest text is used. If there are no labels, every text scores 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        *named_columns(label="avg(CAST(label AS DOUBLE))")
    )
    sampled_labels = checkpoint(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    train_df = (
        select_texts(docs)
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
    )
    train_df = train_df.agg(*named_columns(text="max(text)"))

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features, lengths, scales = _extract_features(batch["text"])
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "features": to_list_array(features, lengths),
                    "scale": scales,
                }
            )

    return learner.fit(
        train_df.mapInArrow(
            featurize_batches, "label DOUBLE, features ARRAY<INT>, scale DOUBLE"
        ),
        sampled_labels.count(),
    )


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the predicted probability of label 1.

    A text with no words is scored using only the bias term.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            scores = predict_probabilities(
                broadcast_weights.value, *_extract_features(batch["text"])
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_texts(docs).mapInArrow(score_batches, "doc_id BIGINT, score DOUBLE")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_repeated = (
        count_occurrences(mix_hashes(words.ngrams(3) + words.owners.astype(np.uint64)))
        > 1
    )
    shape_hashes = mix_hashes(hash_strings(shapes))[words.ids] + is_repeated
    ngrams = [
        words.ngrams(n, hashes)
        for hashes in (words.hashes, shape_hashes)
        for n in (1, 2)
    ]
    return (
        to_feature_ids(np.stack(ngrams, axis=1).ravel()),
        len(ngrams) * words.lengths,
        1 / np.maximum(words.lengths, 1),
    )
