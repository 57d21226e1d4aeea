"""Deep-shallow sorting of many fixed-length strings, for finding equal ones.

Shallow: the strings are split like in a multikey quicksort, eight bytes at a
time and all groups at once, down to a set depth. Deep: strings that still share
a group have a long common prefix; a blind trie, which looks only at the places
where its strings branch and then compares once, puts them in order.
"""

from __future__ import annotations

from bisect import insort

import numpy as np

SHALLOW_WORDS = 5


def as_words(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """(string, word): data[start:start + length] as big-endian words, whose
    order is that of the bytes; the last word is filled up with zeros."""
    words = -(-length // 8)
    padded = np.zeros((len(starts), words * 8), np.uint8)
    padded[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[starts] if len(starts) else 0
    return padded.view(">u8").astype(np.uint64)


class BlindTrie:
    """Strings that differ late, in order. A node is the place of a branch and
    its children by byte; a leaf is the list of the equal strings there."""

    def __init__(self, texts: list[bytes]):
        self._texts, self._root = texts, None
        for i in range(len(texts)):
            self._insert(i)

    def _insert(self, i: int) -> None:
        text = self._texts[i]
        if self._root is None:
            self._root = [i]
            return
        node = self._root
        while isinstance(node, tuple):  # go down blindly
            place, bytes_, children = node
            node = children.get(text[place]) or children[bytes_[0]]
        other = self._texts[node[0]]
        if other == text:
            node.append(i)
            return
        differ = next(k for k, (a, b) in enumerate(zip(text, other)) if a != b)
        above, node = None, self._root
        while isinstance(node, tuple) and node[0] < differ:
            above, node = node, node[2][text[node[0]]]
        if isinstance(node, tuple) and node[0] == differ:
            insort(node[1], text[differ])
            node[2][text[differ]] = [i]
            return
        branch = (differ, sorted((text[differ], other[differ])), {text[differ]: [i], other[differ]: node})
        if above is None:
            self._root = branch
        else:
            above[2][text[above[0]]] = branch

    def groups(self) -> list[list[int]]:
        """Equal strings together, in the order of the strings."""
        found, waiting = [], [self._root] if self._root is not None else []
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                waiting.extend(node[2][byte] for byte in reversed(node[1]))
            else:
                found.append(node)
        return found


def _borders(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    return first, np.append(first[1:], len(group))


def sort_strings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): the strings in ascending order, and for each place in
    that order the number of its group of equal strings."""
    order = np.arange(len(words))
    group = np.zeros(len(words), np.int64)
    for word in range(min(SHALLOW_WORDS, words.shape[1])):
        first, end = _borders(group)
        open_ = np.repeat(end - first > 1, end - first)
        places = np.flatnonzero(open_)
        here = order[places]
        by = np.lexsort((words[here, word], group[places]))
        order[places] = here[by]
        value = np.zeros(len(words), np.uint64)
        value[places] = words[order[places], word]
        new = np.ones(len(words), bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        group = np.cumsum(new) - 1
    first, end = _borders(group)
    # Groups whose strings are all equal need no trie.
    same = (words[order] == words[order[np.repeat(first, end - first)]]).all(axis=1)
    split = np.zeros(len(words), bool)
    split[first] = True
    for a, b in zip(first[(mixed := np.logical_and.reduceat(same, first) == 0)], end[mixed]) if len(first) else ():
        raw = words[order[a:b]].astype(">u8")
        members, at = order[a:b].copy(), a
        for equal in BlindTrie([row.tobytes() for row in raw]).groups():
            order[at:at + len(equal)] = members[equal]
            split[at] = True
            at += len(equal)
    return order, np.cumsum(split) - 1
