"""Brute-force reference implementations of the text operators, over a dict of id to text."""

import re
from fractions import Fraction
from itertools import combinations


def split_words(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def deduplicate_words(texts, ngram_size):
    """Return each document's words after removing every previously seen n-gram."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen:
                removed.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return deduplicated


def deduplicate_bytes(texts, min_length):
    """Return each document's maximal spans duplicated from earlier ones, and its remaining bytes."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                mask[start : start + min_length] = b"\1" * min_length
        seen.update(substrings)
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        deduplicated[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
    return deduplicated


def compute_contamination(texts, benchmark_items, ngram_size):
    """Return each document's word count, contaminated word count and matching item ids.

    A word is contaminated if it is part of an n-gram that also occurs in ``benchmark_items``.
    """

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, text in benchmark_items:
        item_words = tokenize(text)
        size = min(ngram_size, len(item_words))
        for start in range(len(item_words) - size + 1 if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + size]), set()).add(
                str(item_id)
            )
    sizes, results = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        doc_words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(doc_words) - size + 1):
                if item_ids := ngram_index.get(tuple(doc_words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results[doc_id] = len(doc_words), len(matched_positions), sorted(matched_ids)
    return results


def shingle_sets(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    return shingles


def jaccard_similar_pairs(shingles, threshold):
    min_similarity = Fraction(str(threshold))
    return {
        (left, right)
        for left, right in combinations(sorted(shingles), 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and overlap
        >= min_similarity * (len(shingles[left]) + len(shingles[right]) - overlap)
    }


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
