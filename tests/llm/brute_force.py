"""Pure-Python reference implementations of the operators, without hashing, for comparison on small inputs."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import split_words


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def remove_duplicate_spans(rows, ngram_size):
    """Return (id, word count, removed word count, deduplicated text) for each row."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in ngrams(split_words(text), ngram_size):
            min_doc_ids.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(ngrams(words, ngram_size)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


def component_minima(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(ngrams(words, min(5, len(words)))) if words else set()


def find_near_duplicates(rows, threshold_pct):
    """Return (id, shingle count, component id, keep flag) for each row. Ids must be unique."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}

    def is_similar(left, right):
        min_size, max_size = sorted((len(left), len(right)))
        return (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        )

    roots = component_minima(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def compute_mix_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, cap each source at ``max_epochs``, and redistribute the remainder."""
    targets, uncapped_sources = defaultdict(float), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    while uncapped_sources:
        budget_per_weight = budget / sum(weights[source] for source in uncapped_sources)
        capped_sources = {
            source
            for source in uncapped_sources
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        targets.update(
            {
                source: min(
                    budget_per_weight * weights[source], max_epochs * sizes[source]
                )
                for source in uncapped_sources
            }
        )
        if not capped_sources:
            break
        budget, uncapped_sources = (
            budget - sum(targets[source] for source in capped_sources),
            uncapped_sources - capped_sources,
        )
    return targets


def base_statistics(text):
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams(words, 5))
    repeated_starts = (
        start for start, ngram in enumerate(ngrams(words, 5)) if ngram_counts[ngram] > 1
    )
    repeated_positions = {
        position for start in repeated_starts for position in range(start, start + 5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
