"""A compressed radix trie of byte strings that counts its strings."""

from __future__ import annotations

from collections.abc import Iterator

#: About what a node takes besides its bytes.
NODE_BYTES = 400


def _shared(a: bytes, b: bytes, at: int) -> int:
    """How many bytes ``a`` has in common with ``b`` read from ``at``."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Each distinct string ends at a node holding its smallest identifier and its count."""

    def __init__(self) -> None:
        self.root = [b"", {}, None, 0]
        self.n_bytes = 0

    def add(self, text: bytes, owner: int | None, count: int = 1) -> None:
        """Insert ``count`` copies, the smallest identifier among them being ``owner``."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None, 0]
                self.n_bytes += len(text) - at + NODE_BYTES
                node, at = child, len(text)
                break
            label = child[0]
            if not text.startswith(label, at):
                same = _shared(label, text, at)
                fork = [label[:same], {label[same]: child}, None, 0]
                child[0] = label[same:]
                node[1][text[at]] = child = fork
                self.n_bytes += NODE_BYTES
            node, at = child, at + len(child[0])
        if node[2] is None or (owner is not None and owner < node[2]):
            node[2] = owner
        node[3] += count

    def strings(self) -> Iterator[tuple[bytes, int | None, int]]:
        """(string, smallest identifier, count) of each distinct string."""
        stack = [(b"", self.root)]
        while stack:
            before, (label, children, owner, count) = stack.pop()
            text = before + label if before else label
            if count:
                yield text, owner, count
            stack.extend((text, child) for child in children.values())
