"""Burrows-Wheeler transform and common prefixes of a collection of short texts.

The index is built by columns: each round adds one symbol in front of what is
already indexed of every text. The place of a new suffix follows from the
place of the suffix behind it, by counting symbols in the transform, and its
common prefix with a neighbour is one more than the least common prefix between
the two suffixes behind them. A round only reads and writes its arrays from
front to back.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 64


def _range_minimum(a: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The minimum of ``a[low + 1 : high + 1]`` for each pair; no range may be empty."""
    n = len(a)
    blocks = np.concatenate([a, np.full(-n % _BLOCK, 255, a.dtype)]).reshape(-1, _BLOCK)
    first, last = (low + 1) // _BLOCK, high // _BLOCK
    out = np.full(len(low), 255, a.dtype)
    inner = np.flatnonzero(last - first > 1)
    if len(inner):
        begin, end = first[inner] + 1, last[inner]
        table = [blocks.min(axis=1)]
        level = np.log2(end - begin).astype(int)
        for k in range(level.max()):
            table.append(np.minimum(table[-1][: -(1 << k)], table[-1][1 << k:]))
        for k in np.unique(level):
            own = level == k
            out[inner[own]] = np.minimum(table[k][begin[own]], table[k][end[own] - (1 << k)])
    # What a range has of its first and last block.
    within = np.where(first == last, high, (first + 1) * _BLOCK - 1)
    parts = [(low + 1, within, np.arange(len(low)))]
    apart = np.flatnonzero(first < last)
    parts.append((last[apart] * _BLOCK, high[apart], apart))
    for begin, end, own in parts:
        if len(own):
            lengths = np.minimum(end, n - 1) - begin + 1
            at = np.cumsum(lengths) - lengths
            rows = np.arange(lengths.sum()) + np.repeat(begin - at, lengths)
            out[own] = np.minimum(out[own], np.minimum.reduceat(a[rows], at))
    return out


def collection_index(data: np.ndarray, offsets: np.ndarray, cap: int = 100) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of all texts in order: text, start, common prefix with the one before.

    ``data`` has the texts' bytes and ``offsets`` where each begins, and the
    end. Common prefixes are counted up to ``cap``, 250 at most. Equal suffixes
    stand in the order of their texts.
    """
    lengths = np.diff(offsets)
    n, rounds = len(lengths), int(lengths.max(initial=0))
    # Symbols from 1 on, in the order of the bytes; 0 stands for none yet.
    used = np.unique(data)
    wide = len(used) > 254
    code = np.zeros(256, np.uint16 if wide else np.uint8)
    code[used] = np.arange(1, len(used) + 1)
    symbols = code[data]

    place = np.arange(n)
    before = np.zeros(n, symbols.dtype)
    common = np.zeros(n, np.uint8)
    tag = np.arange(n, dtype=np.int64)
    for k in range(1, rounds + 1):
        texts = np.flatnonzero(lengths >= k)
        symbol = symbols[offsets[texts + 1] - k]
        behind = place[texts]
        before[behind] = symbol
        size = len(before)
        order = np.argsort(before, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.arange(size)
        own = rank[behind]
        missing = size - np.count_nonzero(before)
        new = own - missing + n

        up, down = order[np.maximum(own - 1, 0)], order[np.minimum(own + 1, size - 1)]
        after_same = (own > 0) & (before[up] == symbol)
        before_same = (own < size - 1) & (before[down] == symbol)
        with_up, with_down = np.zeros(len(texts), np.uint8), np.zeros(len(texts), np.uint8)
        if after_same.any():
            with_up[after_same] = np.minimum(
                _range_minimum(common, up[after_same], behind[after_same]) + 1, cap
            )
        if before_same.any():
            with_down[before_same] = np.minimum(
                _range_minimum(common, behind[before_same], down[before_same]) + 1, cap
            )

        total = size + len(texts)
        old = np.ones(total, bool)
        old[new] = False
        kept = np.flatnonzero(old)

        def merged(values: np.ndarray, added: np.ndarray | int) -> np.ndarray:
            out = np.empty(total, values.dtype)
            out[kept] = values
            out[new] = added
            return out

        before, common, tag = merged(before, 0), merged(common, with_up), merged(tag, k * n + texts)
        follower = new + 1
        here = np.flatnonzero(follower < total)
        here = here[old[follower[here]]]
        common[follower[here]] = with_down[here]
        place[texts] = new
    text = tag % n if n else tag
    return text, lengths[text] - tag // max(n, 1), common
