"""Language identification for texts that may mix languages (based on Lui, Lau and Baldwin, TACL 2014).

Each language is modelled as a distribution over hashed byte n-grams, which assigns a likelihood to every
word. A text is a mixture of languages over its words. Expectation-maximisation (EM) estimates the proportions,
and a language is selected for a text only if it improves the log likelihood by more than a penalty.
Text in scripts written without spaces is split into short chunks that are treated as words.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwright.functions.sql import named_columns
from feedwright.llm.batches import (
    SLICE_BYTES,
    Words,
    to_list_array,
    mix_hashes,
    lengths_to_offsets,
    get_string_buffers,
    slice_text_batches,
)
from feedwright.llm.corpus import TEXT_EXPR, select_texts
from feedwright.workspace import materialize

UNDETERMINED = "und"
LANGUAGE_PENALTY = 3.0
_MAX_NGRAM_ORDER = 4
_FEATURE_BITS = 16
_SMOOTHING = 0.05
# Caps the likelihood ratio between languages at about 1000 for any single word, such as a name or loanword.
_MIN_LIKELIHOOD = 1e-3
_TOLERANCE = 2e-3
_MAX_STEPS = 100
_LANGUAGES_PER_BLOCK = 16
# Matches roughly word-sized chunks of scripts that are written without spaces.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]{1,2}|[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]{1,4}"


@dataclass(frozen=True)
class LanguageModel:
    """A sparse n-gram model for each language.

    ``seen`` holds each language's observed n-gram ids and ``log_probabilities`` their log probabilities.
    ``floors`` holds each language's log probability for an unseen n-gram.
    """

    languages: tuple[str, ...]
    seen: list[np.ndarray]
    log_probabilities: list[np.ndarray]
    floors: list[float]

    def rows(self) -> Iterator[np.ndarray]:
        """Yield a dense vector of n-gram log probabilities, one language at a time."""
        for feature_ids, log_probabilities, floor in zip(
            self.seen, self.log_probabilities, self.floors
        ):
            row = self._known * floor
            row[feature_ids] = log_probabilities
            yield row

    @cached_property
    def _known(self) -> np.ndarray:
        """Boolean mask of the n-grams observed in at least one language.

        Other n-grams are ignored, since they would favour the languages with the least training data.
        """
        return np.bincount(np.concatenate(self.seen), minlength=1 << _FEATURE_BITS) > 0


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of every ``text`` with a non-null ``lang``, for any number of languages.

    The model uses six bytes per hashed n-gram observed in a language, so at most 384 kB per language
    regardless of corpus size.
    """
    rows = labelled_docs.filter("lang IS NOT NULL").selectExpr(
        "CAST(lang AS STRING) AS lang", f"{TEXT_EXPR} AS text"
    )
    counts = rows.mapInArrow(_count_ngrams, "lang STRING, feature BIGINT, n DOUBLE")
    totals = counts.groupBy("lang", "feature").agg(*named_columns(n="sum(n)"))
    counts_by_lang = totals.groupBy("lang").agg(
        *named_columns(cells="sort_array(collect_list(struct(feature, n)))")
    )
    params_by_lang = {}
    for lang, features, n in materialize(
        counts_by_lang.select("lang", "cells.feature", "cells.n")
    ).toLocalIterator():
        log_total = np.log(sum(n) + _SMOOTHING * (1 << _FEATURE_BITS))
        log_probabilities = (np.log(np.array(n) + _SMOOTHING) - log_total).astype(
            np.float32
        )
        params_by_lang[lang] = (
            np.array(features, np.uint16),
            log_probabilities,
            np.log(_SMOOTHING) - log_total,
        )
    languages = tuple(sorted(params_by_lang))
    return LanguageModel(
        languages, *([params_by_lang[lang][i] for lang in languages] for i in range(3))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Identify the languages of each document.

    Returns ``doc_id``, the primary language ``lang_pred``, its share as ``score``, and the selected
    ``languages``, each with its ``share`` of the words, in descending order of share.

    Each additional language must improve the log likelihood by ``penalty * (1 + log(word count))``. Ties go
    to the language that sorts first. If a text has no letters or the model has no languages, the result is
    ``und`` with score 0 and no languages. Texts are scored in full from their distinct words and word counts,
    so a very long text needs little more memory than its vocabulary.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))
    slice_bytes = 1 + _LANGUAGES_PER_BLOCK * SLICE_BYTES // max(
        _LANGUAGES_PER_BLOCK, len(model.languages)
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(*broadcast_model.value)
        language_names = pa.array(local_model.languages, pa.string())
        for batch in slice_text_batches(batches, slice_bytes):
            shares = _estimate_language_shares(
                _tokenize_words(batch["text"]), local_model, penalty
            )
            ranking = np.argsort(-shares, axis=1, kind="stable")
            sorted_shares = np.take_along_axis(shares, ranking, axis=1)
            is_selected = sorted_shares > 0
            languages = pa.StructArray.from_arrays(
                [language_names.take(ranking[is_selected]), sorted_shares[is_selected]],
                ["lang", "share"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "languages": to_list_array(languages, is_selected.sum(axis=1)),
                }
            )

    predictions = select_texts(docs).mapInArrow(
        predict_partition,
        "doc_id BIGINT, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>",
    )
    return predictions.selectExpr(
        "doc_id",
        f"coalesce(get(languages, 0).lang, '{UNDETERMINED}') AS lang_pred",
        "least(coalesce(get(languages, 0).share, 0D), 1D) AS score",
        "languages",
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_counts: dict[str, np.ndarray] = {}

    def flush(lang: str) -> pa.RecordBatch:
        counts = buffered_counts.pop(lang).astype(np.float64)
        feature_ids = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
        )

    for batch in slice_text_batches(batches):
        for lang in batch["lang"].unique().to_pylist():
            words = _tokenize_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            word_indices, features = _extract_ngrams(words.vocabulary)
            word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
            buffered_counts[lang] = buffered_counts.pop(lang, 0) + np.bincount(
                features, word_counts[word_indices], 1 << _FEATURE_BITS
            )
            if len(buffered_counts) > 4 * _LANGUAGES_PER_BLOCK:
                yield flush(next(iter(buffered_counts)))
    yield from map(flush, list(buffered_counts))


def _tokenize_words(strings: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(strings, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _extract_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word index and feature id for the n-grams of each word's lowercased, space-padded letters."""
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", "")
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(" ", letters, " ", "")
    )
    sizes = np.diff(offsets)
    word_indices = np.repeat(np.arange(len(sizes)), sizes)
    remaining_bytes = np.where(sizes > 2, offsets[1:], 0)[word_indices] - np.arange(
        len(data)
    )
    ngrams = np.ones(len(data), np.uint64)
    results = []
    for n in range(1, _MAX_NGRAM_ORDER + 1):
        ngrams = (ngrams << 8) | np.roll(data, 1 - n)
        results.append(
            (
                word_indices[remaining_bytes >= n],
                (
                    mix_hashes(ngrams[remaining_bytes >= n]) >> (64 - _FEATURE_BITS)
                ).astype(np.int64),
            )
        )
    return tuple(np.concatenate(parts) for parts in zip(*results))


@dataclass(frozen=True)
class _Bags:
    """Flattened bags of words for a batch of texts: each distinct word's ``likelihoods`` (one row per language) and ``counts``."""

    likelihoods: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def only(self, text_mask: np.ndarray) -> "_Bags":
        if text_mask.all():
            return self
        word_mask = np.repeat(text_mask, self.lengths)
        return _Bags(
            self.likelihoods[:, word_mask],
            self.counts[word_mask],
            self.lengths[text_mask],
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1], axis=-1)

    def mixed(self, shares: np.ndarray) -> np.ndarray:
        """Return each word's mixture likelihood, given the language ``shares`` of its text."""
        blocks = zip(_split_into_blocks(self.likelihoods), _split_into_blocks(shares))
        return sum(
            (likelihoods * np.repeat(block_shares, self.lengths, axis=1)).sum(axis=0)
            for likelihoods, block_shares in blocks
        )


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_LANGUAGES_PER_BLOCK, len(rows), _LANGUAGES_PER_BLOCK))


def _estimate_language_shares(
    words: Words, model: LanguageModel, penalty: float
) -> np.ndarray:
    shares = np.zeros((len(words.lengths), len(model.languages)))
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.ids]
    text_word_keys, counts = np.unique(
        words.owners[has_letter] << 32 | words.ids[has_letter], return_counts=True
    )
    lengths = np.bincount(text_word_keys >> 32, minlength=len(shares))
    if model.languages and lengths.any():
        word_indices, features = _extract_ngrams(words.vocabulary)
        log_likelihoods = np.empty(
            (len(model.languages), len(text_word_keys)), np.float32
        )
        bag_word_ids = text_word_keys & 0xFFFFFFFF
        for row, log_probabilities in zip(log_likelihoods, model.rows()):
            # Each n-gram order counts the same bytes again, so divide by the number of orders.
            row[:] = (
                np.bincount(
                    word_indices, log_probabilities[features], len(words.vocabulary)
                )
                / _MAX_NGRAM_ORDER
            )[bag_word_ids]
        log_likelihoods -= log_likelihoods.max(axis=0)
        likelihoods = np.add(
            np.exp(log_likelihoods, out=log_likelihoods),
            _MIN_LIKELIHOOD,
            out=log_likelihoods,
        )
        bags = _Bags(likelihoods, counts.astype(np.float32), lengths[lengths > 0])
        shares[lengths > 0] = _select_languages(bags, penalty).T
    return shares


def _select_languages(bags: _Bags, penalty: float) -> np.ndarray:
    """Choose each text's languages by greedy forward selection and return their shares.

    Languages are tried in descending order of their share in the full mixture, and kept if the log likelihood
    gain exceeds the scaled penalty. Selection stops for a text when even the full mixture would not gain enough,
    or when the next language accounts for less than one word.
    """
    n_languages = len(bags.likelihoods)
    text_indices = np.arange(len(bags.lengths))
    full_shares, full_loglik = _fit_mixture(
        bags, np.ones((n_languages, len(text_indices)), bool)
    )
    ranking = np.argsort(-full_shares, axis=0, kind="stable")
    n_words = bags.sums(bags.counts)
    min_gain = penalty * (1 + np.log(n_words))
    best_shares = np.zeros_like(full_shares)
    best_loglik = np.full(len(text_indices), -np.inf)
    active = text_indices
    for rank in range(n_languages):
        if rank:
            active = active[
                full_shares[ranking[rank, active], active] * n_words[active] >= 1
            ]
        if not len(active):
            break
        language_mask = best_shares[:, active] > 0
        language_mask[ranking[rank, active], np.arange(len(active))] = True
        trial_shares, trial_loglik = _fit_mixture(
            bags.only(np.isin(text_indices, active)), language_mask
        )
        accepted = trial_loglik > best_loglik[active] + min_gain[active]
        best_shares[:, active[accepted]], best_loglik[active[accepted]] = (
            trial_shares[:, accepted],
            trial_loglik[accepted],
        )
        active = active[full_loglik[active] > best_loglik[active] + min_gain[active]]
    return best_shares


def _fit_mixture(
    bags: _Bags, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's language shares with EM and return the shares and log likelihoods.

    ``language_mask`` marks the languages (rows) allowed for each text (columns). Convergence is checked per
    text, so a text's result does not depend on the others in the batch.
    """
    shares = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
    active, active_bags = np.arange(len(bags.lengths)), bags
    for _ in range(_MAX_STEPS):
        current = shares[:, active]
        weights = active_bags.counts / active_bags.mixed(current)
        weighted_sums = np.concatenate(
            [
                active_bags.sums(block * weights)
                for block in _split_into_blocks(active_bags.likelihoods)
            ]
        )
        updated = shares[:, active] = (
            current * weighted_sums / active_bags.sums(active_bags.counts)
        )
        # With hundreds of languages every share starts out tiny, so the tolerance is relative to the largest share.
        not_converged = np.abs(updated - current).max(
            axis=0
        ) > _TOLERANCE * updated.max(axis=0)
        if not not_converged.any():
            break
        active, active_bags = active[not_converged], active_bags.only(not_converged)
    return shares, bags.sums(bags.counts * np.log(bags.mixed(shares), dtype=np.float64))
