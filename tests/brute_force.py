"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Find connected components using breadth-first search."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    components = set()
    while adjacency:
        component = set()
        frontier = {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(adjacency.pop, frontier)) - component
        components.add(frozenset(component))
    return components


def normalize_party_name(party: Mapping[str, str | None]) -> str:
    """Lowercase a party's name, strip Spanish diacritics and keep only letters and digits."""
    name = "".join(
        party[column] or ""
        for column in ("ent_apellido1", "ent_nombre1", "ent_nombre2")
    )
    name = name.lower().translate(str.maketrans("áéíóúüñ", "aeiouun"))
    return "".join(c for c in name if c.isalpha() or unicodedata.category(c) == "Nd")


def within_one_edit(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most 1."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def find_similar_pairs(
    texts: Mapping[int, str], threshold: Fraction
) -> list[tuple[int, int, float]]:
    """Compare all pairs and return those whose trigram Jaccard similarity meets ``threshold``."""
    trigrams = {
        key: {text[i : i + 3] for i in range(len(text) - 2)}
        for key, text in texts.items()
    }
    scored_pairs = (
        (
            a,
            b,
            Fraction(
                len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]) or 1
            ),
        )
        for a, b in combinations(sorted(texts), 2)
    )
    return [(a, b, float(score)) for a, b, score in scored_pairs if score >= threshold]
