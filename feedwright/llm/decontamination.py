"""Benchmark decontamination with a positional inverted index, using only built-in Spark expressions.

Every token of the corpus is stored as a posting. To find a test phrase, the postings of its rarest term
are shifted back by that term's offset, which gives the candidate start positions. These are intersected
with the shifted postings of the second rarest term. The longer posting lists of the other terms are
then intersected only for the few remaining documents.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Its term is
its 64-bit hash, which keeps postings compact and fast to sort and look up.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from feedwright.functions.sql import named_columns
from feedwright.llm.corpus import ROW_KEY_EXPR, broadcast_if_small, anti_join_keys
from feedwright.workspace import materialize

WINDOW_WORDS = 10
# Spark's lower() is much faster than translate(), but would also lowercase non-ASCII letters.
_LOWER_CASE_EXPR = (
    "IF(length(text) = octet_length(text), lower(text),"
    f" translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'))"
)
_WORDS_EXPR = (
    rf"array_remove(split({_LOWER_CASE_EXPR}, r'[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), '')"
)
_OCCURRENCE_COLUMNS = ["phrase_id", "length", "doc", "start"]


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index over a corpus.

    Attributes:
        postings: One row per token, with its ``term``, internal document id (``doc``) and ``position``.
        documents: One row per ``doc``, with its ``doc_id``, row ``key`` and ``n_words``.
    """

    postings: DataFrame
    documents: DataFrame


def build_index(docs: DataFrame) -> PositionalIndex:
    """Build and materialize an index of all words in ``docs``. The index can be reused across benchmarks.

    Each task writes an index segment for its own documents, sorted by term. There is no shuffle, so a
    frequent term is spread over all segments. Document metadata goes in an extra entry after the last
    word, so the generated id is assigned and mapped to its document in the same write.
    """
    metadata_expr = (
        f"struct(BIGINT(doc_id) AS doc_id, {ROW_KEY_EXPR} AS key) AS document"
    )
    numbered_docs = docs.selectExpr(
        "monotonically_increasing_id() AS doc", metadata_expr, "text"
    )
    entries = numbered_docs.selectExpr(
        "*", f"posexplode(array_append({_WORDS_EXPR}, NULL)) AS (position, word)"
    ).selectExpr(
        "nvl2(word, xxhash64(word), NULL) AS term",
        "doc",
        "position",
        "nvl2(word, NULL, document) AS document",
    )
    materialized = materialize(entries.sortWithinPartitions("term"))
    documents = materialized.filter("term IS NULL").selectExpr(
        "doc", "document.*", "BIGINT(position) AS n_words"
    )
    return PositionalIndex(
        materialized.filter("term IS NOT NULL").drop("document"), documents
    )


def find_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find where windows of the ``benchmark`` items (``item_id``, ``text``) occur in the indexed documents.

    A window is ``window`` consecutive words of an item. A shorter item is a single window, and an item without
    words has none. Returns the index's ``doc``, ``item_id``, ``start`` and ``length`` in words, and ``distance``:
    the largest displacement of any word from its expected position, relative to the window's rarest word.
    The distance is 0 for an exact match and up to ``slop`` for a proximity match.
    """
    windows = _extract_windows(benchmark, window)
    phrases = _distinct_phrases(windows)
    occurrences = materialize(_find_occurrences(index.postings, phrases, window, slop))
    return _with_item_ids(occurrences, phrases, windows).select(
        "doc", "item_id", "start", "length", "distance"
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Report the benchmark overlap of each document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by exact window matches), ``item_ids``
    (items with an exact match) and ``near_item_ids`` (items with only proximity matches).

    The id arrays are sorted and exclude nulls. Items that share an id count as one. Texts of any length are
    indexed without truncation.
    """
    index = build_index(docs)
    windows = _extract_windows(benchmark, window)
    phrases = _distinct_phrases(windows)
    occurrences = materialize(_find_occurrences(index.postings, phrases, window, slop))
    hits = occurrences.filter("distance = 0").selectExpr(
        "doc", "explode(sequence(start, start + length - 1)) AS position"
    )
    hits = hits.groupBy("doc").agg(*named_columns(n_hit="count(DISTINCT position)"))
    # A phrase can repeat within a document and across many items, so aggregate before the join to limit fan-out.
    matches = _with_item_ids(
        occurrences.groupBy("doc", "phrase_id").agg(
            *named_columns(distance="min(distance)")
        ),
        phrases,
        windows,
    )
    exact_ids_expr, all_ids_expr = (
        f"sort_array(collect_set({expr}))"
        for expr in ("IF(distance = 0, item_id, NULL)", "item_id")
    )
    items = matches.groupBy("doc").agg(
        *named_columns(exact=exact_ids_expr, near=all_ids_expr)
    )
    return (
        index.documents.join(hits, "doc", "left")
        .join(items, "doc", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(exact, array()) AS item_ids",
            "coalesce(array_except(near, exact), array()) AS near_item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window."""
    index = build_index(docs)
    matched = (
        _find_occurrences(
            index.postings,
            _distinct_phrases(_extract_windows(benchmark, window)),
            window,
            slop,
        )
        .select("doc")
        .distinct()
    )
    return anti_join_keys(
        docs, materialize(index.documents.join(matched, "doc").select("key").distinct())
    )


def _extract_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.selectExpr("item_id", f"{_WORDS_EXPR} AS words").filter(
        "size(words) > 0"
    )
    windows_expr = f"transform(sequence(1, greatest(size(words) - {window - 1}, 1)), i -> slice(words, i, {window}))"
    return items.selectExpr("item_id", f"explode({windows_expr}) AS words")


def _distinct_phrases(windows: DataFrame) -> DataFrame:
    """Deduplicate the windows so that a template shared by many items is searched for only once."""
    return materialize(
        windows.select("words")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )


def _with_item_ids(
    matches: DataFrame, phrases: DataFrame, windows: DataFrame
) -> DataFrame:
    """Join each row of ``matches`` to the ``item_id`` of every item that contains its phrase."""
    phrase_items = materialize(
        windows.distinct().join(phrases, "words").select("phrase_id", "item_id")
    )
    return matches.join(broadcast_if_small(phrase_items), "phrase_id")


def _find_occurrences(
    postings: DataFrame, phrases: DataFrame, window: int, slop: int
) -> DataFrame:
    """Return the ``doc``, ``start``, ``length`` and ``distance`` of each phrase occurrence."""
    terms = _rank_terms_by_rarity(postings, phrases)
    rarest, second_rarest, other_terms = (
        terms.filter(f"rank {condition}").drop("rank")
        for condition in ("= 1", "= 2", "> 2")
    )
    candidates = _filter_postings(postings, rarest).join(
        broadcast_if_small(rarest), "term"
    )
    candidates = candidates.selectExpr(
        "phrase_id", "length", "doc", "position - offset AS start", "0 AS distance"
    )
    candidates = materialize(
        _intersect_postings(
            candidates,
            _filter_postings(postings, second_rarest),
            second_rarest,
            range(2, 3),
            slop,
        )
    )
    candidate_docs = broadcast_if_small(
        materialize(candidates.select("doc").distinct())
    )
    other_postings = _filter_postings(postings, other_terms).join(
        candidate_docs, "doc", "left_semi"
    )
    return _intersect_postings(
        candidates, other_postings, other_terms, range(3, window + 1), slop
    )


def _rank_terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    terms = phrases.selectExpr(
        "phrase_id", "size(words) AS length", "posexplode(words) AS (offset, word)"
    )
    terms = terms.selectExpr("* EXCEPT (word)", "xxhash64(word) AS term")
    frequencies = (
        _filter_postings(postings, terms)
        .groupBy("term")
        .agg(*named_columns(frequency="count(*)"))
    )
    rank_expr = "row_number() OVER (PARTITION BY phrase_id ORDER BY frequency NULLS FIRST, offset) AS rank"
    ranked = terms.join(materialize(frequencies), "term", "left").selectExpr(
        *terms.columns, rank_expr
    )
    return materialize(ranked)


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter ``postings`` to the given ``terms`` with a semi join.

    A benchmark has far fewer distinct terms than words, so they can often be broadcast even when its phrases cannot.
    """
    return postings.join(
        broadcast_if_small(materialize(terms.select("term").distinct())),
        "term",
        "left_semi",
    )


def _intersect_postings(
    candidates: DataFrame,
    postings: DataFrame,
    terms: DataFrame,
    ranks: range,
    slop: int,
) -> DataFrame:
    """Keep the ``candidates`` where each of the ``terms`` occurs within ``slop`` of its expected position.

    ``ranks`` is the range of rarity ranks that ``terms`` covers.
    """
    # Join on position buckets to avoid a quadratic blowup when a word repeats throughout a long document.
    bucket_width = 8 * slop + 1
    first_bucket, last_bucket = (
        f"greatest(start + offset {sign} {slop}, 0) DIV {bucket_width}" for sign in "-+"
    )
    buckets_expr = f"sequence({first_bucket}, {last_bucket})"
    probes = candidates.join(broadcast_if_small(terms.drop("length")), "phrase_id")
    probes = probes.selectExpr("*", f"explode({buckets_expr}) AS cell")
    bucketed_postings = postings.selectExpr("*", f"position DIV {bucket_width} AS cell")
    distance_expr = "abs(position - start - offset)"
    matches = probes.join(bucketed_postings, ["doc", "term", "cell"]).filter(
        f"{distance_expr} <= {slop}"
    )
    matches = matches.groupBy(*_OCCURRENCE_COLUMNS, "offset").agg(
        *named_columns(distance=f"min(greatest(distance, {distance_expr}))")
    )
    matches = matches.groupBy(*_OCCURRENCE_COLUMNS).agg(
        *named_columns(distance="max(distance)", n_terms="count(*)")
    )
    full_matches = matches.filter(
        f"n_terms = least(length + 1, {ranks.stop}) - {ranks.start}"
    ).drop("n_terms")
    return full_matches.unionByName(candidates.filter(f"length < {ranks.start}"))
