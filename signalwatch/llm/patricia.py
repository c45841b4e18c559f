"""A compressed radix trie of byte strings that stores each string's owner id in its terminal node."""

from collections.abc import Iterator

import numpy as np

Entry = tuple[bytes, int | None, int]


class _Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.copies = 0


class PatriciaTrie:
    """Stores distinct strings, each with its smallest owner id and its occurrence count."""

    NODE_BYTES = 400

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.strings = 0
        self.memory = 0

    def insert(self, string: bytes, owner: int | None, copies: int = 1) -> None:
        """Add ``copies`` occurrences of a string, keeping the smallest non-null owner id."""
        node = self._terminal(string)
        self.strings += node.copies == 0
        node.copies += copies
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner

    def entries(self) -> Iterator[Entry]:
        """Yield each string with its owner id and occurrence count."""
        stack = [(b"", self._root)]
        while stack:
            prefix, node = stack.pop()
            string = prefix + node.label
            if node.copies:
                yield string, node.owner, node.copies
            stack.extend((string, child) for child in node.children.values())

    def _terminal(self, string: bytes) -> _Node:
        """Return the string's terminal node, adding or splitting an edge to create it if needed."""
        node, depth = self._root, 0
        while depth < len(string):
            child = node.children.get(string[depth])
            if child is None:
                child = _Node(string[depth:])
                self.memory += self.NODE_BYTES + len(child.label)
            elif not string.startswith(child.label, depth):
                child = self._split(
                    child, _common_prefix_length(child.label, string, depth)
                )
            node.children[string[depth]] = child
            node, depth = child, depth + len(child.label)
        return node

    def _split(self, node: _Node, prefix_length: int) -> _Node:
        parent = _Node(node.label[:prefix_length])
        node.label = node.label[prefix_length:]
        parent.children[node.label[0]] = node
        self.memory += self.NODE_BYTES
        return parent


def _common_prefix_length(label: bytes, string: bytes, start: int) -> int:
    length = min(len(label), len(string) - start)
    segment = np.frombuffer(string, np.uint8, length, start)
    mismatches = np.frombuffer(label, np.uint8, length) != segment
    return int(mismatches.argmax()) if mismatches.any() else length
