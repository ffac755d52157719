"""Brute-force reference implementations of the corpus operators."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.support import split_words


def remove_repeated_spans(rows: list[tuple], window: int) -> list[tuple]:
    """Return each document's ID, size in bytes, retained bytes and removed spans."""
    encoded = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    earliest_rank = {}
    for rank, data in sorted(encoded):
        for start in range(len(data) - window + 1):
            earliest_rank.setdefault(data[start : start + window], rank)
    results = []
    for (doc_id, _), (rank, data) in zip(rows, encoded, strict=True):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if earliest_rank[data[start : start + window]] < rank:
                removal_mask[start : start + window] = b"\1" * window
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                retained_bytes,
                [(span[0], len(span)) for span in spans],
            )
        )
    return results


def jaccard_groups(rows: list[tuple], shingle_size: int, threshold: str) -> list[tuple]:
    """Return each document's ID, distinct shingle count, minimum ID in its connected component and link count."""
    shingles = []
    for _, text in rows:
        words = split_words(text, lower=True)
        shingles.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts.update((left, right))
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    component_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles[i]), component_ids[i], link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]
