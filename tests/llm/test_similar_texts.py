"""The chosen-path join against all pairs."""

import os
import random
import re

import pandas as pd
import pytest

from staylens.llm.similar_texts import document_classes, keep_one_of_each_class, similar_texts


def expected(docs: dict, similarity: float = 0.8) -> dict:
    grams = {}
    for d, t in docs.items():
        w = re.findall(r"(?:[0-9a-z]|[^\x00-\x7f])+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        grams[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    holders, links = {}, {d: set() for d in docs}
    for d, g in grams.items():
        for x in g:
            holders.setdefault(x, []).append(d)
    for d, g in grams.items():
        common = {}
        for x in g:
            for e in holders[x]:
                common[e] = common.get(e, 0) + 1
        links[d] = {e for e, n in common.items() if e != d and n >= similarity * (len(g) + len(grams[e]) - n) - 1e-9}
    root = {d: d for d in docs}
    changed = True
    while changed:
        changed = False
        for d in docs:
            low = min([root[d], *[root[e] for e in links[d]]])
            changed |= low < root[d]
            root[d] = low
    return {d: (root[d], len(links[d])) for d in docs}


def test_small_cases(spark):
    rng = random.Random(5)
    base = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(300)]
    docs = {0: None, 1: "", 2: "...", 3: "one", 4: "One!", 5: "one two", 6: "the " * 5000, 7: "the the the the the"}
    for i in range(8, 320):  # one large class of texts that all differ
        changed = list(base)
        changed[rng.randrange(300)] = f"w{i}"
        docs[i] = " ".join(changed)
    for i in range(320, 360):
        docs[i] = " ".join(base[:rng.randint(200, 300)])
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs.items()], "doc_id long, text string, n int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(frame).collect()}
    want = expected(docs)
    assert {d: c for d, (c, _) in got.items()} == {d: c for d, (c, _) in want.items()}
    assert sum(n for _, n in got.values()) >= 0.995 * sum(n for _, n in want.values())
    assert all(got[d][1] <= want[d][1] for d in docs)
    kept = keep_one_of_each_class(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, (c, _) in want.items() if c == d)
    assert similar_texts(frame.where("doc_id > 999")).count() == 0


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (1, text), (None, text), (2, f"{text} more"), (2, "something else"), (None, "alone"), (None, None), (3, "alone")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.class_id or 0, r.n_links) for r in similar_texts(frame).collect()))
    assert got == [(0, 0, 0), (0, 1, 3), (0, 3, 1), (1, 1, 3), (1, 1, 3), (2, 1, 3), (2, 2, 0), (3, 3, 1)]
    kept = [(r.doc_id, r.text) for r in keep_one_of_each_class(frame).collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (2, "something else"), (None, None), (3, "alone")], key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet")).set_index("doc_id").text.to_dict()
    assert {r.doc_id: (r.class_id, r.n_links) for r in document_classes(spark, folder).collect()} == expected(docs)
