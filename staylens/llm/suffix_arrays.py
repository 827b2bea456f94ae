"""Suffix arrays of byte strings and the common prefixes of neighbours, in numpy."""

from __future__ import annotations

import numpy as np


def packed_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number whose order is theirs; zeros follow the end."""
    words = np.r_[data, np.zeros(7, np.uint8)].astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] << np.uint64(8 * step) | words[step:]
    return words


def suffix_array(data: np.ndarray, depth: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``data``, or those in ``starts``, in the order of their suffixes, compared by ``depth`` bytes.

    Suffixes are sorted by their first eight bytes. Then only groups that are still equal are sorted again, by
    their next bytes: as many as fit into one number behind that of the group.
    """
    words = np.r_[packed_bytes(data), np.zeros(depth, np.uint64)]
    order = np.arange(len(data)) if starts is None else starts
    keys = _leading(words[order], min(8, depth))
    place = np.argsort(keys)
    order, keys, done = order[place], keys[place], min(8, depth)
    at = np.arange(len(order))
    while True:
        # ``at`` are the places still in question; those alone in their group are settled
        new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
        equal = ~(new & np.r_[new[1:], True][:len(keys)])
        at, group = at[equal], np.cumsum(new[equal])
        if not len(at) or done > depth:
            return order
        suffixes = order[at]
        if done == depth:  # a suffix that ends comes before one that goes on with zeros
            if suffixes.max() + depth <= len(data):
                return order
            count, following = 1, np.minimum(len(data) - suffixes, depth).astype(np.uint64)
            bits = depth.bit_length()
        else:
            count = min((64 - int(group[-1]).bit_length()) // 8, depth - done)
            following, bits = _leading(words[suffixes + done], count), 8 * count
        keys = group.astype(np.uint64) << np.uint64(bits) | following
        place = np.argsort(keys)
        order[at], keys, done = suffixes[place], keys[place], done + count


def _leading(words: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of eight packed bytes."""
    return words >> np.uint64(64 - 8 * count)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, up to ``most``.

    Neighbours are compared eight bytes at a time; only those that are still equal go on.
    """
    words = np.r_[packed_bytes(data), np.zeros(most + 8, np.uint64)]
    shared = np.zeros(len(order), np.int64)
    live = np.arange(1, len(order))
    for done in range(0, most, 8):
        differ = words[order[live] + done] ^ words[order[live - 1] + done]
        alike = differ == 0
        shared[live[alike]] += 8
        rest, live = live[~alike], live[alike]
        differ = differ[~alike]
        shared[rest] += sum((differ < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8))
    shared[1:] = np.minimum(shared[1:], np.minimum(most, len(data) - np.maximum(order[1:], order[:-1])))
    return shared
