"""Signature trees for set similarity joins within a single task.

A leaf represents one set as a bitmap of the tokens it shares with any other input set. An internal
node stores the bitwise OR of its descendants' bitmaps and the range of their set sizes, which bound
the overlap of any two sets under two nodes. Two trees are traversed together, and a node pair is
pruned as soon as that bound rules out a match or all its sets are known to be connected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from starclean.llm.arrays import run_offsets


@dataclass(slots=True)
class Node:
    """The signature of one or more sets. ``member`` is the index of the first set."""

    member: int
    bitmap: int
    min_size: int
    max_size: int
    min_private: int
    count: int = 1
    children: tuple[Self, ...] = ()
    connected: bool = True


def build_leaves(tokens: np.ndarray, sizes: np.ndarray) -> list[Node]:
    """Build one leaf per run of distinct tokens. Tokens unique to one set need no bit."""
    _, inverse, set_counts = np.unique(tokens, return_inverse=True, return_counts=True)
    bits = np.where(set_counts > 1, np.cumsum(set_counts > 1) - 1, -1)[inverse]
    leaves = []
    for member, (start, end) in enumerate(pairwise(run_offsets(sizes).tolist())):
        shared = bits[start:end][bits[start:end] >= 0]
        flags = np.zeros(shared.max(initial=0) + 1, bool)
        flags[shared] = True
        bitmap = int.from_bytes(np.packbits(flags, bitorder="little"), "little")
        leaves.append(
            Node(member, bitmap, end - start, end - start, end - start - len(shared))
        )
    return leaves


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced tree in which leaves of similar size and content are adjacent."""
    level = sorted(
        leaves,
        key=lambda leaf: (leaf.min_size.bit_length(), leaf.min_private, leaf.bitmap),
    )
    while len(level) > 1:
        paired = len(level) // 2 * 2
        level = [
            *map(_merge_nodes, level[:paired:2], level[1:paired:2]),
            *level[paired:],
        ]
    return level[0]


def best_case(one: Node, other: Node) -> tuple[int, int]:
    """Return the overlap and union sizes of the most similar pair possible under two nodes.

    The result is exact for leaves.
    """
    overlap = min(
        (one.bitmap & other.bitmap).bit_count(),
        one.max_size - one.min_private,
        other.max_size - other.min_private,
    )
    left_only = max(one.min_size - overlap, one.min_private)
    right_only = max(other.min_size - overlap, other.min_private)
    return overlap, overlap + left_only + right_only


class Linker:
    """Finds pairs of not yet connected sets with at least ``percent`` Jaccard similarity.

    Connectivity is tracked with union-find, and sets with the same label start in one component.
    With ``every_link``, components are never merged, so all similar pairs across labels are found.
    """

    def __init__(
        self, labels: Sequence[int], percent: int, every_link: bool = False
    ) -> None:
        roots = {}
        self._parents = [
            roots.setdefault(label, member) for member, label in enumerate(labels)
        ]
        self._percent = percent
        self._every_link = every_link

    def links(self, left: Node, right: Node) -> Iterator[tuple[int, int, float]]:
        """Yield (member, member, similarity) across two trees. Pass one tree twice to self-join."""
        stack = [(left, right)]
        while stack:
            one, other = stack.pop()
            if one is other:
                if not self._is_connected(one):
                    first, second = one.children
                    stack += [(first, second), (second, second), (first, first)]
                continue
            overlap, union = best_case(one, other)
            if 100 * overlap < self._percent * union or self._are_connected(one, other):
                continue
            if one.count < other.count:
                one, other = other, one
            if one.children:
                stack += [(child, other) for child in reversed(one.children)]
            else:
                if not self._every_link:
                    self._parents[self._root(other.member)] = self._root(one.member)
                yield one.member, other.member, overlap / union

    def _root(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = member = parents[parents[member]]
        return member

    def _is_connected(self, node: Node) -> bool:
        node.connected = node.connected or self._are_connected(*node.children)
        return node.connected

    def _are_connected(self, one: Node, other: Node) -> bool:
        same_root = self._root(one.member) == self._root(other.member)
        return same_root and self._is_connected(one) and self._is_connected(other)


def _merge_nodes(one: Node, other: Node) -> Node:
    return Node(
        member=one.member,
        bitmap=one.bitmap | other.bitmap,
        min_size=min(one.min_size, other.min_size),
        max_size=max(one.max_size, other.max_size),
        min_private=min(one.min_private, other.min_private),
        count=one.count + other.count,
        children=(one, other),
        connected=False,
    )
