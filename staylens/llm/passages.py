"""Remove passages that already stand in an earlier document.

Every text is cut into non-overlapping blocks of half a window; these are the anchors. Every rolling
window of that length probes them. Any repeated passage of ``window`` words holds a whole block of
its first document, so it is hit. Around a hit, the windows of full length are compared, and
consecutive equal windows make up the maximal repeat.

Texts stay in chunks of a few megabytes. Chunks send the sorted hashes of their windows, once each,
to hash buckets, and a bucket answers each chunk with those that matter to it. So a passage costs at
most one entry per chunk, however many documents repeat it, and no pairs of documents are formed.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.storage import stored, table, text_bytes
from staylens.llm.word_arrays import split_words, window_hashes, window_starts, word_hashes

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 64 << 20
LEAST_BUCKETS = 64
#: stands for a missing id while texts are compared
NO_ID = 2 ** 63 - 1

PROBES = "bucket int, chunk long, windows binary, blocks binary, shared binary"
ANSWERS = "chunk long, bucket int, hits binary, copies array<long>"
SECOND = ("chunk long, doc_id long, n_words long, n_removed long, kept string, text string, "
          "bucket int, hashes binary, first_doc binary, last_doc binary")
RESULT = "doc_id long, n_words long, n_removed long, kept string"


def _table(schema: str, rows: list[dict]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    return pa.Table.from_pylist(rows, pa.schema([(n, kinds[k]) for n, k in (f.split() for f in schema.split(", "))]))


def _pack(values: np.ndarray) -> bytes:
    """Byte planes: the high bytes of sorted numbers stand together, so the shuffle's codec shrinks them."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(data: bytes, kind=np.uint32) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T.copy().view(kind).ravel()


def _split_buckets(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes % np.uint64(buckets)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32)


def _texts(chunk: pa.Table) -> pa.Array:
    return chunk.column("text").combine_chunks().cast(pa.large_string())


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """First index of each run of equal values."""
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]]) if len(sorted_values) else np.zeros(0, int)


def _probes(block: int, buckets: int):
    """One row per bucket: the chunk's window hashes, its blocks, and those in more than one document."""
    def send(chunk: pa.Table) -> pa.Table:
        words = split_words(_texts(chunk))
        windows, whole = window_hashes(word_hashes(words), block), window_starts(words, block)
        at = np.flatnonzero(whole)
        text = words.text[at]
        is_block = (at - words.bounds()[text]) % block == 0
        bucket, short = _split_buckets(windows[at], buckets)
        order = np.lexsort((text, short, bucket))
        bucket, short, text, is_block = bucket[order], short[order], text[order], is_block[order]
        first = _runs(bucket << 32 | short)
        count = np.diff(np.r_[first, len(short)])
        shared = text[first] != text[first + count - 1]
        blocks = np.logical_or.reduceat(is_block, first) if len(first) else shared
        ends = np.searchsorted(bucket[first], np.arange(buckets + 1))
        rows, key = [], chunk.column("chunk")[0].as_py()
        for b in range(buckets):
            part = slice(ends[b], ends[b + 1])
            if part.stop > part.start:
                values = short[first[part]]
                rows.append({"bucket": b, "chunk": key, "windows": _pack(values), "blocks": _pack(values[blocks[part]]),
                             "shared": _pack(values[shared[part]])})
        return _table(PROBES, rows)
    return send


def _hits(bucket: pa.Table) -> pa.Table:
    """Tell each chunk which of its windows equal a block and stand in more than one document."""
    windows = [_unpack(x.as_py()) for x in bucket.column("windows")]
    join = lambda name: np.concatenate([_unpack(x.as_py()) for x in bucket.column(name)])
    owner = np.repeat(np.arange(len(windows), dtype=np.uint64), [len(x) for x in windows])
    entries = np.sort(np.concatenate(windows).astype(np.uint64) << np.uint64(32) | owner)
    values = entries >> np.uint64(32)
    first = _runs(values)
    count = np.diff(np.r_[first, len(values)])
    distinct = values[first].astype(np.uint32)
    anchor = ((count > 1) | np.isin(distinct, join("shared"))) & np.isin(distinct, join("blocks"))
    kept = entries[np.repeat(anchor, count)]
    owner = (kept & np.uint64(0xFFFFFFFF)).astype(np.int64)
    kept = (kept >> np.uint64(32)).astype(np.uint32)[np.argsort(owner, kind="stable")]
    ends = np.cumsum(np.bincount(owner, minlength=len(windows)))
    number = bucket.column("bucket")[0].as_py()
    return _table(ANSWERS, [{"chunk": c, "bucket": number, "hits": _pack(part)} for c, part in
                            zip(bucket.column("chunk").to_pylist(), np.split(kept, ends[:-1])) if len(part)])


def _kept(text: str, removed: np.ndarray | None, digest: bool) -> str:
    words = text.encode().split()  # bytes split at ASCII white space only
    kept = b" ".join(words if removed is None else compress(words, ~removed))
    return hashlib.sha256(kept).hexdigest() if digest else kept.decode()


def _candidates(window: int, block: int, buckets: int, digest: bool):
    """Finish texts without hits; for the others send the windows of full length around the hits."""
    def send(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(chunk):
            return _table(SECOND, [])
        ids, texts, key = chunk.column("doc_id").to_pylist(), _texts(chunk), chunk.column("chunk")[0].as_py()
        words = split_words(texts)
        bounds = words.bounds()
        row_keys = chunk.column("row_key").to_pylist()
        copies, hits = set(), [np.zeros(0, np.uint64)]
        for a in answers.to_pylist():
            copies.update(a["copies"] or ())
            if a["hits"]:
                hits.append(_unpack(a["hits"]).astype(np.uint64) | np.uint64(a["bucket"] << 32))
        hashes = word_hashes(words)
        short = window_hashes(hashes, block)
        b, value = _split_buckets(short, buckets)
        hit = np.isin(value.astype(np.uint64) | b.astype(np.uint64) << np.uint64(32), np.concatenate(hits))
        full, whole = window_hashes(hashes, window), window_starts(words, window)
        so_far = np.r_[0, np.cumsum(hit)]
        at = np.arange(len(full))
        near = whole & (so_far[at + window - block + 1] > so_far[at])
        near &= ~np.isin(words.text[:len(full)], [i for i, k in enumerate(row_keys) if k in copies])
        touched = set(np.unique(words.text[:len(full)][near]).tolist())

        rows = []
        for i, (doc, text) in enumerate(zip(ids, texts.to_pylist())):
            n = int(bounds[i + 1] - bounds[i])
            row = {"chunk": key, "doc_id": doc, "n_words": n}
            if i in touched:
                rows.append(row | {"text": text})
            elif row_keys[i] in copies and n >= window:
                rows.append(row | {"n_removed": n, "kept": _kept("", None, digest)})
            else:
                rows.append(row | {"n_removed": 0, "kept": _kept(text, None, digest)})
        found, doc = full[near], np.array(ids, np.int64)[words.text[:len(full)][near]]
        order = np.lexsort((doc, found, found % np.uint64(buckets)))
        found, doc = found[order], doc[order]
        first = _runs(found)
        last = np.r_[first[1:], len(found)] - 1
        ends = np.searchsorted((found[first] % np.uint64(buckets)).astype(np.int64), np.arange(buckets + 1))
        for b in range(buckets):
            if ends[b + 1] > ends[b]:
                part = slice(ends[b], ends[b + 1])
                rows.append({"chunk": key, "bucket": b, "hashes": _pack(found[first[part]]),
                             "first_doc": _pack(doc[first[part]]), "last_doc": _pack(doc[last[part]])})
        return _table(SECOND, rows)
    return send


def _earliest(bucket: pa.Table) -> pa.Table:
    """Tell each chunk the smallest document of those windows that some later document there repeats."""
    hashes = [_unpack(x.as_py(), np.uint64) for x in bucket.column("hashes")]
    join = lambda name: np.concatenate([_unpack(x.as_py(), np.int64) for x in bucket.column(name)])
    owner, every, first_doc, last_doc = np.repeat(np.arange(len(hashes)), [len(x) for x in hashes]), np.concatenate(hashes), join("first_doc"), join("last_doc")
    order = np.lexsort((first_doc, every))
    first = _runs(every[order])
    earliest = np.empty(len(every), np.int64)
    earliest[order] = np.repeat(first_doc[order][first], np.diff(np.r_[first, len(every)]))
    repeats = earliest < last_doc
    rows = []
    ends = np.cumsum([0, *map(len, hashes)])
    for i, c in enumerate(bucket.column("chunk").to_pylist()):
        part = repeats[ends[i]:ends[i + 1]]
        if part.any():
            rows.append({"chunk": c, "hashes": _pack(hashes[i][part]), "first_doc": _pack(earliest[ends[i]:ends[i + 1]][part])})
    return _table("chunk long, hashes binary, first_doc binary", rows)


def _removals(window: int, digest: bool):
    def finish(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(chunk):
            return _table(RESULT, [])
        texts, ids = _texts(chunk), np.array(chunk.column("doc_id").to_pylist(), np.int64)
        words = split_words(texts)
        full, whole = window_hashes(word_hashes(words), window), window_starts(words, window)
        known = np.concatenate([np.zeros(0, np.uint64), *[_unpack(x.as_py(), np.uint64) for x in answers.column("hashes")]])
        earliest = np.concatenate([np.zeros(0, np.int64), *[_unpack(x.as_py(), np.int64) for x in answers.column("first_doc")]])
        repeated = np.zeros(len(full), bool)
        if len(known):
            order = np.argsort(known)
            known, earliest = known[order], earliest[order]
            at = np.minimum(np.searchsorted(known, full), len(known) - 1)
            repeated = whole & (known[at] == full) & (earliest[at] < ids[words.text[:len(full)]])
        change = np.zeros(len(words.text) + 1, np.int64)
        starts = np.flatnonzero(repeated)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        removed, bounds = np.cumsum(change)[:-1] > 0, words.bounds()
        return _table(RESULT, [{"doc_id": int(d), "n_words": int(b - a), "n_removed": int(removed[a:b].sum()), "kept": _kept(t, removed[a:b], digest)}
                               for d, t, a, b in zip(ids, texts.to_pylist(), bounds, bounds[1:])])
    return finish


def without_repeated_passages(docs: DataFrame, window: int = 50, digest: bool = False) -> DataFrame:
    """Each document without the words of passages that an earlier one has: ``doc_id, n_words, n_removed, kept``.

    A word goes if it lies in ``window`` consecutive words that also start in a document with a
    smaller ``doc_id``. Documents are judged as they came in, so a passage stays exactly in its first
    document. Words are separated by ASCII white space and compared unchanged; ``kept`` joins them
    by one space. Null and empty texts have no words. Rows that share a ``doc_id`` don't count as earlier
    than each other; rows without one come after all others. Windows are
    compared by 64-bit hashes. ``digest`` returns the SHA-256 of each kept text in its place.
    """
    block = (window + 1) // 2
    size = text_bytes(docs)
    chunks, buckets = size // CHUNK_BYTES + 1, max(LEAST_BUCKETS, size // BUCKET_BYTES)
    text = F.coalesce("text", F.lit(""))
    row_key = F.xxhash64("doc_id", text)
    dealt = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), text.alias("text"), row_key.alias("row_key"),
                        F.pmod(row_key, F.lit(chunks)).alias("chunk"))

    answers = (dealt.groupBy("chunk").applyInArrow(_probes(block, buckets), PROBES)
               .groupBy("bucket").applyInArrow(_hits, ANSWERS))
    # equal texts need no comparison by windows: all but the first document's are removed whole
    same = dealt.select("doc_id", "row_key", "chunk", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    later = (same.join(same.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), ["a", "b"])
             .where("doc_id > first").groupBy("chunk").agg(F.collect_set("row_key").alias("copies"))
             .select("chunk", F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("binary").alias("hits"), "copies"))
    second = stored(dealt.groupBy("chunk").cogroup(answers.unionByName(later).groupBy("chunk"))
                    .applyInArrow(_candidates(window, block, buckets, digest), SECOND))

    earliest = (second.where("bucket is not null").select("bucket", "chunk", "hashes", "first_doc", "last_doc")
                .groupBy("bucket").applyInArrow(_earliest, "chunk long, hashes binary, first_doc binary"))
    touched = (second.where("text is not null").select("chunk", "doc_id", "text").groupBy("chunk")
               .cogroup(earliest.groupBy("chunk")).applyInArrow(_removals(window, digest), RESULT))
    every = second.where("kept is not null").select("doc_id", "n_words", "n_removed", "kept").unionByName(touched)
    return every.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 50 words are kept only where they stand first."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_passages(docs, digest=True).withColumnRenamed("kept", "kept_sha256")
