"""Removal of repeated byte strings against a dictionary of every window, and suffix arrays against sorting."""

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staylens.llm.repeated_bytes import _packed, _unpacked, deduplicated_bytes, without_repeated_bytes
from staylens.llm.suffix_arrays import common_prefixes, suffix_array


def expected(rows: list[tuple], window: int) -> list[tuple]:
    data = [(d, d if d is not None else float("inf"), (t or "").encode()) for d, t in rows]
    first = {}
    for _, d, b in data:
        for i in range(len(b) - window + 1):
            first[b[i:i + window]] = min(d, first.get(b[i:i + window], d))
    out = []
    for doc, d, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - window + 1):
            if first[b[i:i + window]] < d:
                gone[i:i + window] = b"\1" * window
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        out.append((doc, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return out


def order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


@pytest.mark.parametrize("alphabet,size", [(2, 3000), (4, 500), (1, 200), (200, 1000), (3, 1), (3, 0)])
def test_suffix_arrays(alphabet, size):
    data = np.random.default_rng(size).integers(0, alphabet, size).astype(np.uint8)
    data[size // 2:size // 2 + 100] = data[:len(data[size // 2:size // 2 + 100])]
    raw, depth = data.tobytes(), 50
    found = suffix_array(data, depth)
    assert sorted(found) == list(range(size))
    heads = [raw[i:i + depth] for i in found]
    assert heads == sorted(heads)
    want = [0] * min(size, 1) + [len(os.path.commonprefix([a, b])) for a, b in zip(heads, heads[1:])]
    assert common_prefixes(data, found, depth).tolist() == want
    some = np.arange(0, size, 3)
    assert [raw[i:i + depth] for i in suffix_array(data, depth, some)] == sorted(raw[i:i + depth] for i in some)


def test_texts_wait_compressed():
    texts = [f"Made-up notice {i % 7}: the office stays closed on day {i}." for i in range(2000)] + [None]
    rows = pa.RecordBatch.from_pydict({"shard": [i % 3 for i in range(2001)], "doc_id": [None, *range(2000)], "text": texts})
    packed = pa.Table.from_batches(_packed([rows.slice(0, 900), rows.slice(900)]))
    assert packed.column("shard").to_pylist() == [0, 1, 2] and packed.nbytes < rows.nbytes / 3
    back = [(r["doc_id"], r["text"]) for i in range(3) for r in _unpacked(packed.slice(i, 1)).to_pylist()]
    assert sorted(back, key=str) == sorted(zip(rows.column("doc_id").to_pylist(), texts), key=str)


@pytest.mark.parametrize("shard_bytes,crowd", [(4 << 20, 20_000), (300, 20_000), (300, 2)])
def test_small_cases(spark, shard_bytes, crowd):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdé ") for _ in range(60))
    # made-up texts: copies, overlaps, short patterns, repeated and null ids
    rows = [(1, f"xx{passage}yy"), (2, f"{passage[5:]}zz{passage}"), (3, ""), (4, None), (5, "ab" * 80), (6, "ab" * 70 + "c"),
            (7, f"xx{passage}yy"), (7, f"q{passage}"), (7, f"q{passage}"), (None, passage), (None, passage), (None, "unlike" * 9), (None, "unlike" * 9),
            (9, "a" * 200), (10, "a" * 90 + passage[:30]), (-4, passage[20:55]), (11, "é" * 40), (12, "\0" * 70), (13, "\0" * 60)]
    rows += [(100 + i, "".join(rng.choice("ab") for _ in range(rng.randrange(120)))) for i in range(60)]
    frame = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, shard int")
    for window in (1, 7, 20, 50):
        got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_bytes(frame, window, shard_bytes=shard_bytes, crowd=crowd).collect()]
        assert order(got) == order(expected(rows, window)), window
    assert without_repeated_bytes(frame.where("doc_id > 999")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet"))
    got = [tuple(r) for r in deduplicated_bytes(spark, folder).collect()]
    want = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in expected(list(zip(docs.doc_id.tolist(), docs.text)), 50)]
    assert order(got) == order(want) and sum(r[2] for r in want) > 0
