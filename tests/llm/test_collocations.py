"""Phrase mining against a count of every phrase."""

import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from staylens.llm.collocations import collocations, document_collocations


def expected(rows, support=30, most=2000) -> dict:
    words, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in range(1, 5):
                counts[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = set()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                inside.update(s for s in (p[i:i + k] for i in range(len(p) - k + 1)) if 100 * a >= 80 * f[s])
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, words[lang], -score)
    return out


def result(df) -> dict:
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in df.collect()}


@pytest.mark.parametrize("shard", [500_000, 40])
def test_small_cases(spark, shard):
    # made-up sentences with case changes, tabs, pieces, overlaps and texts without words
    rows = [("en", "New York is big. new\tYORK  is"), ("en", "a a a a a, a a"), ("en", None), ("en", ""), (None, "é É é É! é É"),
            ("und", "é É"), ("de", " . , "), ("en", "new york is\nbig new york"), ("fr", "x y")] * 7  # shards of 40 phrases end inside this list
    frame = spark.createDataFrame([(lang, text, 0) for lang, text in rows], "lang string, text string, n int")
    for support in (2, 7, 15):
        assert result(collocations(frame, support, shard_phrases=shard)) == expected(rows, support), support
    assert collocations(frame.where("n > 0")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet"))
    want = expected((None if pd.isna(lang) else lang, text) for lang, text in zip(docs.lang, docs.text))
    assert len(want) > 100 and result(document_collocations(spark, folder)) == want
