"""Token counts and files against direct tokenisation, packed ids as a round trip, search against all pairs."""

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from staylens.llm.packed_ids import BLOCK, pack, unpack
from staylens.llm.token_counts import WORD_START, count_word, document_token_counts, load_vocabulary, token_counts
from staylens.llm.token_files import Encoder, encoded_documents, token_index, write_token_files
from staylens.llm.vector_search import best_products, nearest_embeddings, top_products

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "a", "  two  spaces \n\n x\t", "é    \n z", "<|endoftext|> a<|endoftext|>\n b", "x" * 3000, "日本語 text 😀" * 50, "\x1c a\x1f \x85 b"]


@given(st.lists(st.integers(0, 2 ** 32 - 1) | st.integers(0, 60), max_size=700))
@settings(max_examples=60, deadline=None)
def test_packed_ids_round_trip(ids):
    data = pack(np.array(ids, np.uint32))
    assert unpack(data).tolist() == ids
    assert unpack(data, 1, 2).tolist()[:BLOCK] == ids[BLOCK:2 * BLOCK]


@given(st.lists(st.text(st.sampled_from("ab 1.'\n\t  \x1cé\x85\u00a0\u2003\u3000£か"), max_size=30), max_size=5))
@settings(max_examples=200, deadline=None)
def test_encoding_by_pieces_equals_whole_texts(texts):
    if not hasattr(test_encoding_by_pieces_equals_whole_texts, "encoder"):
        test_encoding_by_pieces_equals_whole_texts.encoder = Encoder(open(TOKENIZER, encoding="utf-8").read())
    encoder = test_encoding_by_pieces_equals_whole_texts.encoder
    ids, lengths = encoder.encode(pa.array(texts, pa.large_string()))
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in texts]
    assert ids.tolist() == sum(want, []) and lengths.tolist() == list(map(len, want))


def expected_index(docs: dict) -> dict:
    tokenizer, start, out = Encoder(open(TOKENIZER, encoding="utf-8").read()).tokenizer, 0, {}
    for d in sorted(docs):
        ids = np.array(tokenizer.encode(docs[d] or "", add_special_tokens=False).ids + [0], "<u4")
        out[d] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    return out


def test_token_files(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet")).set_index("doc_id").text.to_dict()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in encoded_documents(spark, folder).collect()} == expected_index(docs)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_index(write_token_files(frame, TOKENIZER)).collect()}
    assert got == expected_index(dict(enumerate(ODD_TEXTS)))
    assert token_index(write_token_files(frame.where("doc_id > 99"), TOKENIZER)).count() == 0


def test_token_counts(spark):
    known = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    count = lambda text: sum(count_word(WORD_START + w, known) for w in (text or "").encode().split())
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_tokens int")
    assert {r.doc_id: r.n_tokens for r in token_counts(frame, known).collect()} == {i: count(t) for i, t in enumerate(ODD_TEXTS)}
    assert token_counts(frame.where("doc_id > 99"), known).count() == 0
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = pd.read_parquet(os.path.join(folder, "documents.parquet"))
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in document_token_counts(spark, folder).collect()}
    assert got == {d: (len(t.encode().split()), count(t)) for d, t in zip(docs.doc_id, docs.text)}


def expected_best(vectors: dict, queries: list, k: int) -> list:
    out = []
    for q in queries:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_search_in_trees():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-4, 5, (3000, 3)) * 40
    vectors[500:1500] = vectors[7]
    ids = rng.permutation(3000)
    query, found, score = best_products(vectors[:300].astype(float), ids[:300], vectors.astype(float), ids, 5)
    want = expected_best(dict(zip(ids.tolist(), vectors)), ids[:300].tolist(), 5)
    assert sorted(zip(ids[query].tolist(), ids[found].tolist(), score.tolist())) == sorted((q, i, s) for q, _, i, s in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_embeddings(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = pd.read_parquet(os.path.join(folder, "embeddings.parquet"))
    usable = {i: np.floor(v.astype(float) * 256).astype(int) for i, v in zip(rows.vec_id, rows.embedding)
              if v is not None and np.isfinite(v.astype(float)).all()}
    got = sorted(map(tuple, nearest_embeddings(spark, folder).collect()))
    assert got == expected_best(usable, [i for i in usable if i % 50 == 0], 5)


def test_search_of_few_and_uneven_vectors(spark):
    rows = {0: [1, 2], 1: [1, 2], 2: [3], 3: [-1, 0], 4: []}
    frame = spark.createDataFrame([(i, v, 9) for i, v in rows.items()], "vec_id long, vector array<long>, rank int")
    assert sorted(map(tuple, top_products(frame.where("vec_id < 4"), F.col("vec_id") % 2 == 0).collect())) == [(0, 1, 1, 5), (0, 2, 3, -1)]
    assert top_products(frame.where("vec_id > 99"), F.lit(True)).count() == 0


def test_search_with_null_and_repeated_ids(spark):
    frame = spark.createDataFrame([(2, [1]), (2, [3]), (4, [2]), (None, [9])], "vec_id long, vector array<long>")
    got = sorted(map(tuple, top_products(frame, F.col("vec_id") == 2).collect()))
    assert got == sorted([(2, 1, 2, 3), (2, 2, 4, 2), (2, 1, 4, 6), (2, 2, 2, 3)])
