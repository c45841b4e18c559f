"""Synthetic text generators and pure-Python reference implementations for operator tests."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta vü we xi zo".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with up to `num_replacements` randomly chosen words replaced."""
    tokens = text.split(" ")
    for word in words(rng, num_replacements):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_cluster_indices(
    values: Sequence, is_linked: Callable[..., bool]
) -> dict[int, int]:
    """Map each index to the smallest index in its connected component, comparing all pairs."""
    indices = range(len(values))
    pairs = combinations(indices, 2)
    return reference_connected_components(
        indices, ((a, b) for a, b in pairs if is_linked(values[a], values[b]))
    )
