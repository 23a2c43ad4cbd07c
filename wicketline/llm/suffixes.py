"""Deep-shallow sorting of suffixes, and the longest matches that the sorted order gives.

Strings are ordered by multikey quicksort up to a shallow depth. Groups that still agree there have
long common prefixes; a blind trie orders each of them, comparing every string in full only once.
The result is a tree of common prefixes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

from wicketline.functions.shipping import by_value

by_value(__name__)

SHALLOW = 12


@dataclass
class Node:
    """Strings that agree in their first ``depth`` bytes; ``children`` by the next byte, -1 at a string's end."""

    depth: int
    children: dict[int, Node] = field(default_factory=dict)
    rows: list[int] = field(default_factory=list)


def common_prefix(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def byte_at(string: bytes, depth: int) -> int:
    return string[depth] if depth < len(string) else -1


def quicksort(strings: list[bytes], rows: list[int], depth: int = 0) -> Node:
    """Splits rows by the byte at ``depth`` until few are left or the shallow depth is reached."""
    if len(rows) == 1:
        return Node(len(strings[rows[0]]), rows=rows)
    if depth >= SHALLOW:
        return blind_trie(strings, rows)
    parts: dict[int, list[int]] = {}
    for row in rows:
        parts.setdefault(byte_at(strings[row], depth), []).append(row)
    if len(parts) == 1 and -1 not in parts:
        return quicksort(strings, rows, depth + 1)
    if len(parts) == 1:
        return Node(depth, rows=rows)
    return Node(depth, {byte: quicksort(strings, parts[byte], depth + 1) if byte >= 0 else Node(depth, rows=parts[byte])
                        for byte in sorted(parts)})


def blind_trie(strings: list[bytes], rows: list[int]) -> Node:
    """A trie that keeps only where strings part; a search skips the bytes between."""
    root = Node(len(strings[rows[0]]), rows=[rows[0]])
    for row in rows[1:]:
        string, path = strings[row], [root]
        while path[-1].children:
            node = path[-1]
            path.append(node.children.get(byte_at(string, node.depth)) or next(iter(node.children.values())))
        other = strings[path[-1].rows[0]]
        depth = common_prefix(string, other)
        if depth == len(string) == len(other):
            path[-1].rows.append(row)
            continue
        at = next(i for i, node in enumerate(path) if node.depth >= depth and (node.children or i == len(path) - 1))
        node, leaf = path[at], Node(len(string), rows=[row])
        if node.depth == depth and node.children:
            node.children[byte_at(string, depth)] = leaf
        else:
            inner = Node(node.depth, node.children, node.rows)
            node.depth, node.rows = depth, []
            node.children = {byte_at(other, depth): inner, byte_at(string, depth): leaf}
    return root


def matches(backs: list[bytes], forths: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
    """Pairs of rows with what they share in ``backs`` and in ``forths``, enough to find each row's best.

    If two rows share ``l`` bytes of the one and ``r`` of the other, then each of them is in a pair that
    shares at least as much of both. Going up the tree, the rows below a node are kept in order of
    ``backs``, the smaller parts put into the largest, and only new neighbours are reported: about
    n log n pairs.
    """

    def insert(held: list[tuple[bytes, int]], more: list[tuple[bytes, int]], depth: int) -> Iterator[tuple]:
        for entry in more:
            at = bisect_left(held, entry)
            for near in held[max(at - 1, 0) : at + 1]:
                yield entry[1], near[1], common_prefix(entry[0], near[0]), depth
            held.insert(at, entry)

    def climb(node: Node) -> Iterator[tuple]:
        held: list[tuple[bytes, int]] = []
        yield from insert(held, [(backs[row], row) for row in node.rows], node.depth)
        for child in node.children.values():
            below = yield from climb(child)
            if len(below) > len(held):
                held, below = below, held
            yield from insert(held, below, node.depth)
        return held

    if forths:
        yield from climb(quicksort(forths, list(range(len(forths)))))
