"""Passage removal against a dictionary of every window."""

import hashlib
import os
import re

import pandas as pd
import pytest

from staylens.llm.passages import deduplicated_passages, without_repeated_passages


def expected(docs: dict, window: int) -> dict:
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in docs.items()}
    first = {}
    for d in sorted(docs):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i:i + window]), d)
    out = {}
    for d, w in words.items():
        gone = {k for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < d for k in range(i, i + window)}
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def test_small_cases(spark):
    line = "one two three four five six seven"
    docs = {1: f"a {line} b", 2: f"x\n{line}\tc  {line}", 3: "", 4: None, 5: "the " * 60, 6: "the " * 9, 7: f"a {line} b",
            8: "one two three", 9: line[4:] + " eight nine ten", 10: f"a {line} b", 11: "  é ", -3: "seven eight nine ten " + line}
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs.items()], "doc_id long, text string, chunk int")
    for window in (1, 2, 5, 6, 7):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(frame, window).collect()}
        assert got == expected(docs, window), window
    assert without_repeated_passages(frame.where("doc_id > 99")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet")).set_index("doc_id").text.to_dict()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in deduplicated_passages(spark, folder).collect()}
    want = {d: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, (n, gone, kept) in expected(docs, 50).items()}
    assert got == want and sum(gone for _, gone, _ in want.values()) > 0


def test_rows_with_null_or_repeated_ids(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(8))
    rows = [(1, words("a")), (5, words("a")), (5, words("b")), (5, words("b")), (None, words("b")), (None, words("c")), (None, words("c"))]
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert sorted(((r.doc_id, r.n_removed, r.kept) for r in got), key=str) == sorted(
        [(1, 0, words("a")), (5, 8, ""), (5, 0, words("b")), (5, 0, words("b")), (None, 8, ""), (None, 0, words("c")), (None, 0, words("c"))], key=str)
