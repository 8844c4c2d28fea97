"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import xxhash


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def simhash(text: str | None, shingle_size: int = 3) -> int:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return components(fingerprints, edges)
