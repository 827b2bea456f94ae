"""Patched frame-of-reference coding of token ids.

Blocks of 128 ids hold their differences from the block's minimum in a bit width that fits nine in ten
of them. The high bits of the others stand in an exception list behind the block. An index of block
starts allows any block to be read alone. All numbers are little-endian:

    ids uint32 | start of each block and end of the last, uint32
    block: minimum uint32 | width uint8 | exceptions uint8 | packed bits, lowest first
           | place of each exception uint8 | its high bits uint32
"""

from __future__ import annotations

import numpy as np

from staylens.llm.word_arrays import concatenated

BLOCK = 128
FITTING = 0.9
HEADER = 6


def _put(out: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    rows = np.ascontiguousarray(rows)
    rows = rows.view(np.uint8).reshape(len(at), rows.shape[1] * rows.itemsize)
    out[at[:, None] + np.arange(rows.shape[1])] = rows


def pack(ids: np.ndarray) -> bytes:
    ids = np.asarray(ids, np.uint32)
    blocks = -(-len(ids) // BLOCK)
    rows = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    rows[:len(ids)] = ids
    rows = rows.reshape(blocks, BLOCK)
    low = rows.min(1) if blocks else np.zeros(0, np.uint32)
    rows = rows - low[:, None]
    bits = np.frexp(rows.astype(np.float64))[1].astype(np.uint8)
    width = np.sort(bits, 1)[:, int(FITTING * BLOCK)] if blocks else np.zeros(0, np.uint8)
    row, place = np.nonzero(bits > width[:, None])
    exceptions = np.bincount(row, minlength=blocks)
    packed = width.astype(np.int64) * (BLOCK // 8)
    start = 4 + 4 * (blocks + 1) + np.r_[0, np.cumsum(HEADER + packed + 5 * exceptions)].astype(np.int64)
    out = np.zeros(start[-1], np.uint8)
    out[:4] = np.array([len(ids)], "<u4").view(np.uint8)
    out[4:4 + 4 * (blocks + 1)] = start.astype("<u4").view(np.uint8)
    at = start[:-1]
    _put(out, at, low.astype("<u4")[:, None])
    out[at + 4], out[at + 5] = width, exceptions
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        low_bytes = rows[same].astype("<u4").view(np.uint8).reshape(len(same), BLOCK, 4)[:, :, :-(-int(w) // 8)]
        planes = np.unpackbits(low_bytes, axis=2, bitorder="little")[:, :, :w]
        _put(out, at[same] + HEADER, np.packbits(planes.reshape(len(same), -1), axis=1, bitorder="little"))
    order = concatenated(np.zeros(blocks, np.int64), exceptions)
    behind = (at + HEADER + packed)[row]
    out[behind + order] = place
    high = (rows[row, place] >> width[row].astype(np.uint32)).astype("<u4")
    _put(out, behind + exceptions[row] + 4 * order, high[:, None])
    return out.tobytes()


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; all by default)."""
    raw = np.frombuffer(data, np.uint8)
    n = int(raw[:4].view("<u4")[0])
    blocks = -(-n // BLOCK)
    last = blocks if last is None else min(last, blocks)
    first = min(first, last)
    at = raw[4:4 + 4 * (blocks + 1)].view("<u4").astype(np.int64)[first:last]
    number = lambda places: raw[places[:, None] + np.arange(4)].copy().view("<u4").ravel().astype(np.uint32)
    low, width, exceptions = number(at), raw[at + 4], raw[at + 5].astype(np.int64)
    rows = np.zeros((len(at), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        packed = raw[(at[same] + HEADER)[:, None] + np.arange(int(w) * BLOCK // 8)]
        planes = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(same), BLOCK, w)
        rows[same] = sum(planes[:, :, k].astype(np.uint32) << np.uint32(k) for k in range(w))
    row, order = np.repeat(np.arange(len(at)), exceptions), concatenated(np.zeros(len(at), np.int64), exceptions)
    behind = (at + HEADER + width.astype(np.int64) * (BLOCK // 8))[row]
    rows[row, raw[behind + order]] |= number(behind + exceptions[row] + 4 * order) << width[row].astype(np.uint32)
    return (rows + low[:, None]).ravel()[:max(0, n - first * BLOCK)]
