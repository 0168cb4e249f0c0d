"""Deep-shallow sorting of suffixes, and the repeats that their order shows.

Suffixes are sorted by multikey quicksort, byte by byte, to a shallow depth.
Groups that still agree there usually agree for long, so a blind trie orders
them: it stores only the bytes at which strings part, and compares each new
string in full with a single other one.
"""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes that quicksort looks at before the blind trie takes over.
SHALLOW = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    differs = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differs.bit_length() + 7) // 8


class BlindTrie:
    """Strings with an item each.  A leaf is ``(string, items)``; an inner node ``(depth, children)``
    has its children by the byte at that depth, -1 for strings that end there."""

    def __init__(self) -> None:
        self.root: tuple | None = None

    def add(self, text: bytes, item: int) -> tuple[int, int | None]:
        """Insert a string.  Returns the longest prefix it shares with any earlier one, and the
        item of the string it shares it with if that string had no equally near one before."""
        if self.root is None:
            self.root = (text, [item])
            return 0, None
        node = self.root
        while type(node[0]) is int:
            depth, children = node
            child = children.get(text[depth] if depth < len(text) else -1)
            node = child or next(iter(children.values()))
        shared = common_prefix(text, node[0])
        above, key, node = None, None, self.root
        while type(node[0]) is int and node[0] < shared:
            above, key = node[1], text[node[0]]
            node = above[key]
        mine = text[shared] if shared < len(text) else -1
        if type(node[0]) is int and node[0] == shared:
            if mine in node[1]:
                node[1][mine][1].append(item)  # an equal string that ends here
            else:
                node[1][mine] = (text, [item])
            return shared, None
        alone = node[1][0] if type(node[0]) is bytes and len(node[1]) == 1 else None
        if mine == -1 and type(node[0]) is bytes and len(node[0]) == shared:
            node[1].append(item)
            return shared, alone
        below = node
        while type(below[0]) is int:
            below = next(iter(below[1].values()))
        other = below[0][shared] if shared < len(below[0]) else -1
        inner = (shared, {other: node, mine: (text, [item])})
        if above is None:
            self.root = inner
        else:
            above[key] = inner
        return shared, alone

    def in_order(self, before: int) -> Iterator[tuple[int, int]]:
        """Items in the order of their strings, each with the prefix it shares with the item before."""
        todo = [(self.root, before)]
        while todo:
            node, shared = todo.pop()
            if type(node[0]) is int:
                first, *rest = sorted(node[1])
                todo += [(node[1][k], node[0]) for k in reversed(rest)]
                todo.append((node[1][first], shared))
            else:
                yield node[1][0], shared
                yield from ((item, len(node[0])) for item in node[1][1:])


def sort_suffixes(texts: list[bytes], start: int = 0, shallow: int = SHALLOW) -> Iterator[tuple[int, int]]:
    """Numbers of the texts in sorted order, each with the prefix shared with the one before.

    All texts agree in their first ``start`` bytes.
    """
    todo = [(list(range(len(texts))), start, 0)]
    while todo:
        group, depth, shared = todo.pop()
        if len(group) == 1:
            yield group[0], shared
        elif depth >= start + shallow:
            trie = BlindTrie()
            for i in group:
                trie.add(texts[i], i)
            yield from trie.in_order(shared)
        else:
            at = [texts[i][depth] if depth < len(texts[i]) else -1 for i in group]
            pivot = at[len(at) // 2]
            parts = [([i for i, c in zip(group, at) if c < pivot], depth),
                     ([i for i, c in zip(group, at) if c == pivot], depth + 1),
                     ([i for i, c in zip(group, at) if c > pivot], depth)]
            parts = [p for p in parts if p[0]]
            if pivot == -1:  # equal strings, all at their end
                ended = parts.pop(0)[0]
                yield ended[0], shared
                yield from ((i, depth) for i in ended[1:])
                shared = depth
            for n, (part, deep) in reversed(list(enumerate(parts))):
                todo.append((part, deep, depth if n else shared))


def repeats(pieces: list[tuple[bytes, int]], length: int, agree: int = 0) -> Iterator[tuple[int, int, int]]:
    """Parts of the pieces that lie in a string of ``length`` bytes found in another piece too.

    A piece is a text and a place in it; only strings around that place, at
    equal distance from it in both pieces, count.  Behind the place all pieces
    agree in ``agree`` bytes.  Yields piece, start and end; parts may overlap.

    The texts behind the places are sorted.  Neighbours are then joined in
    order of the prefix they share, longest first; each group of joined pieces
    keeps a blind trie of the texts before the places, read backwards, which
    tells how far a match reaches to the left.
    """
    left = [text[:at][::-1] for text, at in pieces]
    order = list(sort_suffixes([text[at:] for text, at in pieces], agree))
    group = list(range(len(pieces)))
    members = [[i] for i in group]
    tries: list[BlindTrie | None] = [None] * len(pieces)
    nearest = sorted(((shared, k) for k, (_, shared) in enumerate(order) if k), reverse=True)
    widest = max(map(len, left), default=0)
    for right, k in nearest:
        if right + widest < length:
            break
        big, small = group[order[k - 1][0]], group[order[k][0]]
        if len(members[big]) < len(members[small]):
            big, small = small, big
        trie = tries[big]
        if trie is None:
            trie = tries[big] = BlindTrie()
            trie.add(left[members[big][0]], members[big][0])
        for i in members[small]:
            reach, other = trie.add(left[i], i)
            if reach + right >= length:
                for j in (i, other):
                    if j is not None:
                        at = pieces[j][1]
                        yield j, at - reach, at + right
            group[i] = big
        members[big] += members[small]
        members[small], tries[small] = [], None
