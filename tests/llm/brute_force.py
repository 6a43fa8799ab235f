"""Brute-force reference implementations of the corpus operators in plain Python."""

import base64
import os
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from fraudsieve.llm.chunks import SPLIT_PATTERN


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def ngrams(items, n):
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def exact_duplicate_groups(texts):
    """Map each document id to (largest id in its duplicate group, group size)."""
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(lower(text), []).append(doc_id)
    return {
        doc_id: (max(group), len(group))
        for group in groups.values()
        for doc_id in group
    }


def quality_counts(text):
    """Count words, code points in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams(words, 8))
    covered = {
        start + i
        for start, ngram in enumerate(ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


def remove_repeated_spans(texts, ngram_size=20):
    """Map each document id to its text with previously seen n-grams removed, scanning in id order."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, covered = split_words(texts[doc_id]), set()
        for start, ngram in enumerate(ngrams(words, ngram_size)):
            if ngram in seen:
                covered.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduplicated[doc_id] = " ".join(
            word for position, word in enumerate(words) if position not in covered
        )
    return deduplicated


def shingles(text):
    words = split_words(lower(text))
    return set(ngrams(words, min(5, len(words)))) if words else set()


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(texts, threshold_percent=75):
    """Map each document id to (shingle count, smallest id in its component) using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(a, b):
        if (
            not a
            or not b
            or 100 * min(len(a), len(b)) < threshold_percent * max(len(a), len(b))
        ):
            return False
        intersection_size = len(a & b)
        return 100 * intersection_size >= threshold_percent * (
            len(a) + len(b) - intersection_size
        )

    component_ids = connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def mix_targets(sizes, weights, budget, max_epochs=3):
    """Compute each source's target size, redistributing excess budget until no source exceeds its epoch cap."""
    targets, uncapped = {}, set(sizes)
    while uncapped:
        scale = Fraction(budget - sum(targets.values())) / (
            sum(weights[source] for source in uncapped) or 1
        )
        capped = {
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {
                source: float(scale * weights[source]) for source in uncapped
            }
        targets |= {source: max_epochs * sizes[source] for source in capped}
        uncapped -= capped
    return targets


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tiktoken_encoding(name, pattern=SPLIT_PATTERN):
    lines = map(bytes.split, Path(vocabulary_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(name, texts):
    """Return the token ids from encoding each full text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
