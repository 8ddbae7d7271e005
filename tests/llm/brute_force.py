"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, compress

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size: int) -> list[tuple]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def base_metrics(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(sliding_windows(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def contamination(
    rows: list[tuple], benchmark_items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in sliding_windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for i, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(i, i + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = spaced_words((text or "").translate(_LOWER))
    return set(sliding_windows(words, min(size, len(words)))) if words else set()


def jaccard_links(sets: list[set], min_percent: int) -> dict[tuple[int, int], float]:
    similarities = {}
    for a, b in combinations(range(len(sets)), 2):
        intersection = len(sets[a] & sets[b])
        if intersection and 100 * intersection >= min_percent * (
            union := len(sets[a]) + len(sets[b]) - intersection
        ):
            similarities[a, b] = intersection / union
    return similarities


def jaccard_groups(
    rows: list[tuple], shingle_size: int, min_percent: int
) -> list[tuple]:
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in jaccard_links(shingle_sets, min_percent):
        merged = clusters[a] | clusters[b]
        for member in merged:
            clusters[member] = merged
    min_doc_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingle_sets[i]), min_doc_ids[i], len(clusters[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


def without_repeats(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + min_bytes])
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        drop_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if counts[hash(text[i : i + min_bytes])] > 1:
                drop_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", drop_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, drop in zip(text, drop_mask) if not drop),
            )
        )
    return results


def find_high_confidence_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(span: str) -> list[int]:
        return [int(char) for char in span if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[-1::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda span: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda span: 12 <= len(extract_digits(span)) <= 19
            and is_luhn_valid(extract_digits(span)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda span: 9 <= len(extract_digits(span)) <= 15,
        ),
    }
    pii_spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(pii_spans, key=lambda span: span[1])


def without_common_lines(
    rows: list[tuple], min_chars: int = 40, min_documents: int = 5
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(_LOWER)

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_line[line].append(doc_id)
    canonical_doc_id_by_line = {
        line: max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_documents
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            canonical_doc_id_by_line.get(normalize_line(line), doc_id) == doc_id
            for line in lines
        ]
        dropped_indices = [i for i, keep in enumerate(keep_mask) if not keep]
        results.append(
            (doc_id, len(lines), dropped_indices, "\n".join(compress(lines, keep_mask)))
        )
    return results


def source_divergences(
    rows: list[tuple], min_documents: int = 10, top_terms: int = 10
) -> tuple[list, list]:
    """Return pairwise source divergences and each source's top overused terms from (language, source, text) rows."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in rows:
        tokens = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )
        term_counts[lang or ""][source or ""].update(tokens)
        doc_frequencies[lang or ""].update(set(tokens))

    def compute_smoothed_distribution(
        counts: Counter, vocabulary: list[str]
    ) -> list[int]:
        total = sum(counts[term] for term in vocabulary)
        return [
            1 + 10**9 * (counts[term] + 2) // (total + 2 * len(vocabulary))
            for term in vocabulary
        ]

    def compute_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    def rank_by_score(scores: dict[str, int]) -> list[tuple]:
        sorted_keys = sorted(scores, key=lambda key: (-scores[key], key.encode()))
        return [(key, scores[key], rank) for rank, key in enumerate(sorted_keys, 1)]

    pair_rows, term_rows = [], []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, n in doc_frequencies[lang].items() if n >= min_documents
        ]
        overall_dist = compute_smoothed_distribution(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        dist_by_source = {
            source: compute_smoothed_distribution(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, dist in dist_by_source.items():
            divergences = {
                other: sum(map(compute_divergence, dist, other_dist))
                for other, other_dist in dist_by_source.items()
                if other != source
            }
            overused = {
                term: compute_divergence(p, q)
                for term, p, q in zip(vocabulary, dist, overall_dist)
                if counts_by_source[source][term] and p > q
            }
            pair_rows += [(lang, source, *row) for row in rank_by_score(divergences)]
            term_rows += [
                (lang, source, *row) for row in rank_by_score(overused)[:top_terms]
            ]
    return pair_rows, term_rows


def ordered_turns(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (id, turn, role, text) rows into each conversation's (role, text) pairs, in turn order."""
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv_id.items()
    }


def prefix_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    terminal_conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        terminal_conv_ids[tuple(turns)].append(str(conv_id))
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, saved_chars = Counter(), Counter()
    for node, ids in conv_ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_chars[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )
    return [
        (
            *(ids[0], len(node), conv_ids_by_node[node[:-1]][0] if node else None),
            *(len(ids), len(children[node]), leaf_counts[node], saved_chars[node]),
            sha256(",".join(terminal_conv_ids[node])),
        )
        for node, ids in conv_ids_by_node.items()
    ]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
