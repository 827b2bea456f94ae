"""Write a corpus as packed token ids in document order, and read it back.

The files are Parquet, so Spark can write them to any shared store and commit them whole. Each row is
a segment: some megabytes of ids in the format of ``packed_ids`` with the documents' ids and lengths.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.packed_ids import pack, unpack
from staylens.llm.storage import stored, table
from staylens.llm.word_arrays import SPACES, concatenated, slices, text_buffers

END_OF_DOCUMENT = 0
#: pieces of text whose ids a worker keeps; at the limit it starts anew
KEPT_PIECES = 1_000_000

#: first bytes of all characters that are white space outside ASCII, and of many that are not
LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
WHITE = "\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f" ?[^{WHITE}]+")
#: words joined by line ends to go through the tokenizer at once
JOINED = 20

def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where a byte-level tokenizer never joins tokens; also returns the number of pieces up to each text's end.

    These places are before white space that follows a word, before the last white space ahead of a word, and
    after that one if it is no space. Next to characters that may be other white space than ASCII's, only
    sure places count, so a piece can hold several words.
    """
    offsets, data = text_buffers(texts)
    space, word = SPACES[data], ~SPACES[data]
    lead = LEADS[data]
    for k in range(3):
        word[k:] &= ~lead[:len(lead) - k]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & word[:-1]
    last = space[:-1] & word[1:]
    last[offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))] - 1] = False
    cut[:-2] |= last
    cut[1:-1] |= last & (data[:-1] != 0x20)
    cut[offsets] = True
    bounds = np.flatnonzero(cut) if len(data) else np.zeros(1, np.int64)
    found = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return found, np.searchsorted(bounds, offsets[1:])


_ENCODERS: dict[str, Encoder] = {}


def encoder_for(definition: str) -> Encoder:
    """The worker's encoder, which later tasks of the same worker find filled."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = Encoder(definition)
    return _ENCODERS[definition]


class Encoder:
    """Token ids of whole texts; every distinct piece goes through the tokenizer once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        (self.line_end,) = self._tokenize(["\n"])[0].tolist()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values() if token.content]
        self.clear()

    def _tokenize(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Tokenize new pieces. Words hold no line end, so its token separates the words of a joined text."""
        words, others = [], []
        for p in new:
            (words if WORD.fullmatch(p) else others).append(p)
        joined = ["\n".join(words[i:i + JOINED]) + "\n" for i in range(0, len(words), JOINED)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._tokenize(joined)])
        ends = np.flatnonzero(ids == self.line_end)
        starts = np.r_[0, ends + 1][:-1]
        if len(ends) != len(words):
            raise ValueError("the tokenizer is not byte-level: it joins words and line ends")
        own = self._tokenize(others)
        length = np.r_[ends - starts, [len(x) for x in own]].astype(np.int64)
        self.number.update(zip(words + others, range(len(self.number), len(self.number) + len(new))))
        self.start = np.r_[self.start, len(self.ids) + np.cumsum(length) - length]
        self.length = np.r_[self.length, length]
        self.ids = np.concatenate([self.ids, ids[ids != self.line_end], *own])

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.start, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and how many each text has.

        The tokenizer cuts texts at its added tokens first, which moves the places where tokens meet. Texts that
        hold such a token go through it whole.
        """
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        own = self._tokenize(texts.filter(pa.array(whole)).to_pylist()) if whole.any() else []
        found, last = pieces(pc.if_else(pa.array(whole), "", texts) if own else texts)
        found = found.dictionary_encode()
        distinct = found.dictionary.to_pylist()
        if len(self.number) > KEPT_PIECES:
            self.clear()
        self._learn([p for p in distinct if p not in self.number])
        which = np.array([self.number[p] for p in distinct], np.int64)[found.indices.to_numpy()]
        tokens = self.ids[concatenated(self.start[which], self.length[which])]
        ends = np.r_[0, np.cumsum(self.length[which])][last]
        if own:
            length = np.zeros(len(texts), np.int64)
            length[whole] = [len(ids) for ids in own]
            tokens = np.insert(tokens, np.repeat(ends, length), np.concatenate(own))
            ends = ends + np.cumsum(length)
        return np.insert(tokens, ends, END_OF_DOCUMENT), np.diff(np.r_[0, ends]) + 1


def _segments(definition):
    def encode(batches):
        encoder = encoder_for(definition.value)
        for batch, texts in slices(batches):
            ids, lengths = encoder.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], kind) for x, kind in ((batch.column("doc_id").to_pylist(), pa.list_(pa.int64())),
                                                     (lengths.tolist(), pa.list_(pa.int64())), (len(ids), pa.int64()), (pack(ids), pa.binary()))],
                ["doc_ids", "lengths", "n", "ids"])
    return encode


def write_token_files(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode whole texts (null as empty) in ascending ``doc_id`` order; returns the written files.

    Columns: ``at`` (order of the segments), ``part``, ``doc_ids``, ``lengths``, ``n`` and ``ids``. The
    end id 0 follows each document.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(_segments(definition), "doc_ids array<long>, lengths array<long>, n long, ids binary")
                  .select(F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("part"), "*"))


def _read(batches):
    for batch in batches:
        for at, docs, lengths, data in zip(*(batch.column(c) for c in ("at", "doc_ids", "lengths", "ids"))):
            ids, length = unpack(data.as_py()).astype("<u4"), np.array(lengths.as_py(), np.int64)
            ends = np.cumsum(length)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - length, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([at.as_py()] * len(length), pa.int64()), docs.values, pa.array(ends - length), pa.array(length), pa.array(sums, pa.int64())],
                ["at", "doc_id", "before", "n_tokens", "ids_crc32"])


def token_index(files: DataFrame) -> DataFrame:
    """Read token files: ``doc_id, start, n_tokens, ids_crc32`` of each document, from its stored ids."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.select("part", "at", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("segment_start"))
              .join(parts, "part").select("at", (F.col("part_start") + F.col("segment_start")).alias("segment")))
    documents = files.select("at", "doc_ids", "lengths", "ids").mapInArrow(
        _read, "at long, doc_id long, before long, n_tokens long, ids_crc32 long")
    return documents.join(starts, "at").select("doc_id", (F.col("segment") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids in the corpus's token files."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_index(write_token_files(table(spark, folder, "documents"), path))
