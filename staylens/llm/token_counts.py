"""Count the tokens of texts under a unigram vocabulary without tokenising repeated words again.

The distinct words of a run of texts go into a trie. For every trie node the best segmentation of its
prefix follows from those of shorter prefixes, so a prefix that many words share is scored once. The
node where a word ends holds the word's token count.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staylens.llm.storage import table
from staylens.llm.word_arrays import BYTES, WORD_BASE, slices, split_words, word_hashes

WORD_START = "▁".encode()
#: words above this many bytes are scored one by one: a trie level for each of their bytes would cost more
TRIE_BYTES = 64


@dataclass
class Vocabulary:
    """Pieces as sorted hashes with their log-probabilities; bytes outside any piece cost ``unknown``."""

    hashes: np.ndarray
    scores: np.ndarray
    longest: int
    unknown: float
    seen: np.ndarray
    by_piece: dict[bytes, float]


def piece_hash(piece: bytes) -> int:
    value = 0
    for b in piece:
        value = (value * int(WORD_BASE) + int(BYTES[b])) % (1 << 64)
    return value


def vocabulary(pieces: dict[bytes, float]) -> Vocabulary:
    hashes = np.array([piece_hash(p) for p in pieces], np.uint64)
    order, scores = np.argsort(hashes), np.array(list(pieces.values()))
    seen = np.zeros(1 << 22, bool)
    seen[hashes >> np.uint64(42)] = True
    return Vocabulary(hashes[order], scores[order], max(map(len, pieces)), scores.min() - 10, seen, pieces)


def load_vocabulary(path: str) -> Vocabulary:
    """Pieces of a sentencepiece model in order of rank, with probabilities by Zipf's law of the rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    pieces = [model.id_to_piece(i).encode() for i in range(model.get_piece_size()) if not special(i)]
    total = sum(1 / (rank + 2.7) for rank in range(len(pieces)))
    return vocabulary({p: float(-np.log((rank + 2.7) * total)) for rank, p in enumerate(pieces)})


def count_word(word: bytes, known: Vocabulary) -> int:
    """Tokens in the most probable segmentation of one word."""
    best, tokens = [0.0], [0]
    for end in range(1, len(word) + 1):
        choice = (best[end - 1] + known.unknown, tokens[end - 1] + 1)
        for start in range(end - 1, max(-1, end - 1 - known.longest), -1):
            score = known.by_piece.get(word[start:end])
            if score is not None and best[start] + score > choice[0]:
                choice = best[start] + score, tokens[start] + 1
        best.append(choice[0])
        tokens.append(choice[1])
    return tokens[-1]


def count_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, known: Vocabulary) -> np.ndarray:
    """Tokens of each word ``data[start:end]`` with the word-start mark before it, by one shared trie."""
    length = end - start + len(WORD_START)
    counts = np.zeros(len(start), np.int64)
    # nodes by number, the root first: parent, hash, best score and tokens of the prefix
    parent, prefix, best, tokens = np.zeros(1, np.int64), np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64)
    word, node = np.arange(len(start)), np.zeros(len(start), np.int64)
    depth = 0
    while len(word):
        byte = data[start[word] + depth - len(WORD_START)] if depth >= len(WORD_START) else np.full(len(word), WORD_START[depth])
        edges, child = np.unique(node * 256 + byte, return_inverse=True)
        above, letter = edges >> 8, edges & 255
        own = prefix[above] * WORD_BASE + BYTES[letter]
        score, used = best[above] + known.unknown, tokens[above] + 1
        ancestor, power = above, WORD_BASE
        depth += 1
        for size in range(1, min(depth, known.longest) + 1):
            piece = own - prefix[ancestor] * power
            maybe = np.flatnonzero(known.seen[piece >> np.uint64(42)])
            at = np.minimum(np.searchsorted(known.hashes, piece[maybe]), len(known.hashes) - 1)
            is_piece = known.hashes[at] == piece[maybe]
            maybe, at = maybe[is_piece], at[is_piece]
            with_piece = best[ancestor[maybe]] + known.scores[at]
            better = with_piece > score[maybe]
            maybe = maybe[better]
            score[maybe], used[maybe] = with_piece[better], tokens[ancestor[maybe]] + 1
            ancestor, power = parent[ancestor], power * WORD_BASE
        node = len(parent) + child
        parent, prefix = np.r_[parent, above], np.r_[prefix, own]
        best, tokens = np.r_[best, score], np.r_[tokens, used]
        done = length[word] == depth
        counts[word[done]] = tokens[node[done]]
        word, node = word[~done], node[~done]
    return counts


def _counts(shared):
    def count(batches):
        known = shared.value
        for batch, texts in slices(batches):
            words = split_words(texts)
            _, first, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
            start, end = words.start[first], words.end[first]
            tokens = np.zeros(len(first), np.int64)
            short = end - start <= TRIE_BYTES
            tokens[short] = count_words(words.data, start[short], end[short], known)
            for i in np.flatnonzero(~short):
                tokens[i] = count_word(WORD_START + words.data[start[i]:end[i]].tobytes(), known)
            total = lambda x: pa.array(np.bincount(words.text, x, len(texts)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), total(np.ones(len(which))), total(tokens[which])],
                                             ["doc_id", "n_words", "n_tokens"])
    return count


def token_counts(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every document; null and empty texts have neither.

    Words are separated by ASCII white space. Bytes that no piece covers count as one token each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    return docs.select("doc_id", "text").mapInArrow(
        _counts(shared), f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(table(spark, folder, "documents"), load_vocabulary(path))
