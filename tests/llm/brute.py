"""Plain Python versions of what the operators compute, for small tables."""

import hashlib
import math
import re
import string
from collections import defaultdict

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, pattern):
    return re.findall(pattern, (text or "").translate(_LOWER))


def shingles(text, size):
    found = words(text, r"[^\x20\x09-\x0D]+")
    if len(found) < size:
        return frozenset([tuple(found)]) if found else frozenset()
    return frozenset(tuple(found[i:i + size]) for i in range(len(found) - size + 1))


def components(rows, size, percent):
    """Smallest reachable doc_id of each (doc_id, text) with distinct ids."""
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    parent = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc_id: root(doc_id) for doc_id in sets}


def benchmark_hits(rows, items, length):
    """(words, words hit, items) of each text."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item_id, text in items:
        found = words(text, pattern)
        for i in range(max(len(found) - length + 1, 1) if found else 0):
            windows[tuple(found[i:i + length])].add(item_id)
    out = []
    for _, text in rows:
        found, hit, named = words(text, pattern), set(), set()
        for window, ids in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    named |= ids
        out.append((len(found), len(hit), sorted(str(i) for i in named if i is not None)))
    return out


def repeated(rows, length):
    """(bytes removed, runs removed, rest) of each text."""
    last = 1 << 63
    data = [(last if doc_id is None else doc_id, (text or "").encode()) for doc_id, text in rows]
    first = {}
    for doc_id, raw in data:
        for i in range(len(raw) - length + 1):
            piece = raw[i:i + length]
            first[piece] = min(first.get(piece, doc_id), doc_id)
    out = []
    for doc_id, raw in data:
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if first[raw[i:i + length]] < doc_id:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


def merkle_tree(leaves, width):
    """(root, runs of each leaf's proof as (in front, behind)) by the definition."""
    nodes, members = list(leaves), [[i] for i in range(len(leaves))]
    proofs = [[] for _ in leaves]
    while len(nodes) > 1:
        above, joined = [], []
        for start in range(0, len(nodes), width):
            run = nodes[start:start + width]
            for at, below in enumerate(members[start:start + width]):
                for leaf in below:
                    proofs[leaf].append((run[:at], run[at + 1:]))
            above.append(hashlib.sha256("".join(run).encode()).hexdigest())
            joined.append(sum(members[start:start + width], []))
        nodes, members = above, joined
    return nodes[0], proofs


def hard_negatives(rows, anchors, positives=5, negatives=5, percent=80, scale=256):
    """(anchor, positive, rank, negative, scores) over (vec_id, vector, label) rows; vec_ids may repeat."""
    rows = [(vec_id, [math.floor(scale * x) for x in vector], label) for vec_id, vector, label in rows]
    out = []
    for a, (anchor, own, label) in enumerate(rows):
        if not anchors(anchor):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), vec_id is None, vec_id or 0, other != label)
                        for b, (vec_id, v, other) in enumerate(rows) if b != a and len(v) == len(own))
        for score, unnamed, positive, _ in [r for r in ranked if not r[3]][:positives]:
            fit = [r for r in ranked if r[3] and percent * -score <= 100 * -r[0] <= 100 * -score][:negatives]
            out += [(anchor, None if unnamed else positive, k, None if r[1] else r[2], -score, -r[0]) for k, r in enumerate(fit, 1)]
    return out
