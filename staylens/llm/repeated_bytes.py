"""Remove byte strings that already stand in an earlier document.

Texts are dealt to shards of a few megabytes. A string of ``window`` bytes is found through its anchor, the
smallest hash of any ``ANCHOR`` bytes inside it, so equal strings have equal anchors. Consecutive windows
mostly share one; such a stretch costs a single entry. Shards send these entries to hash buckets, which find
the earliest document of every stretch by binary search in the shards' sorted lists. Copies are settled by that.

What is left are stretches that share their anchor but not all their bytes, at the ends of copies. The shard with
the earliest document of such a stretch sends its bytes. A suffix array of the bytes that meet at an anchor then
groups equal windows by their common prefixes. Where too many stretches meet at one anchor, as around a very
common line, their windows are dealt out by hash instead.

Shards send everything once, however many of their documents repeat it, and no pairs of documents are formed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.passages import _pack, _runs, _split_buckets, _table, _unpack
from staylens.llm.storage import table, text_bytes
from staylens.llm.suffix_arrays import common_prefixes, suffix_array
from staylens.llm.word_arrays import BYTES, WINDOW_BASE, concatenated, mix, text_buffers

SHARD_BYTES = 4 << 20
BUCKET_BYTES = 64 << 20
PACK_BYTES = 32 << 20
LEAST_BUCKETS = 64
ANCHOR = 16
CROWD = 20_000
PIECE = 1 << 14
ZSTD_LEVEL = 3
PARTS = 4
LAST = (1 << 63) - 1
#: stretches are told apart by 48 bits of their own and 16 of their anchor
STRETCH_SHIFT = 16

#: rows of one shard, as a compressed Arrow stream
TEXTS = "shard long, rows binary"
ENTRIES = "bucket int, shard long, anchors binary, stretches binary, docs binary"
#: ``keys`` are stretches (earliest, send, crowded, runs) or windows; ``docs`` their earliest document or, for runs, first and last window
ANSWERS = "shard long, kind string, keys binary, docs binary"
QUERIES = "bucket int, shard long, kind string, keys binary, docs binary, lengths binary, data binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


class Stretches:
    """Windows of some texts, as runs of consecutive starts with one anchor."""

    def __init__(self, texts: pa.Array, window: int):
        self.offsets, self.data = text_buffers(texts)
        self.windows, anchor = self._hashes(window)
        # a stretch begins with its text or where the anchor changes, and ends with the text's last window at the latest
        whole = np.flatnonzero(np.diff(self.offsets) >= window)
        change = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        text = np.searchsorted(self.offsets, change, side="right") - 1
        inside = (change > self.offsets[text]) & (change <= self.offsets[text + 1] - window)
        first, text = np.r_[self.offsets[whole], change[inside]], np.r_[whole, text[inside]]
        order = np.argsort(first)
        first, text = first[order], text[order]
        last = self.offsets[text + 1] - window + 1
        length = np.minimum(np.r_[first[1:], last[-1:]], last) - first
        if len(length) and length.max() > window:  # short repeating patterns keep one anchor for long; cut them
            pieces = -(-length // window)
            end = np.repeat(first + length, pieces)
            first = np.repeat(first, pieces) + concatenated(np.zeros(len(pieces), np.int64), pieces) * window
            text, length = np.repeat(text, pieces), np.minimum(end - first, window)
        self.start, self.length, self.text, self.anchor = first, length, text, anchor[first]
        # the first and the last window overlap or touch, so together they hold every byte of the stretch
        whole = mix(mix(self.windows[self.start] + length.astype(np.uint64)) ^ self.windows[self.start + length - 1])
        self.whole = whole >> np.uint64(STRETCH_SHIFT)

    def _hashes(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and anchor of the ``window`` bytes from each position on, computed in pieces that fit the processor's cache."""
        n, width = max(0, len(self.data) - window + 1), min(ANCHOR, window)
        windows, anchors = np.empty(n, np.uint64), np.empty(n, np.uint64)
        for at in range(0, n, PIECE):
            levels, length = {1: BYTES[self.data[at:at + PIECE + window - 1]]}, 1
            while 2 * length <= window:
                half = levels[length]
                levels[2 * length] = half[:-length] * np.uint64(pow(WINDOW_BASE, length, 1 << 64)) + half[length:]
                length *= 2
            windows[at:at + PIECE] = self._of_length(levels, window)
            anchors[at:at + PIECE] = self._smallest(mix(self._of_length(levels, width)), window - width + 1)
        return windows, anchors

    @staticmethod
    def _of_length(levels: dict, length: int) -> np.ndarray:
        """Hashes of all strings of ``length`` bytes, put together from those of 1, 2, 4, ... bytes."""
        hashes, done = None, 0
        for width in sorted(levels, reverse=True):
            if done + width <= length:
                if hashes is None:
                    hashes = levels[width]
                else:
                    n = max(0, len(levels[width]) - done)
                    hashes = hashes[:n] * np.uint64(pow(WINDOW_BASE, width, 1 << 64)) + levels[width][done:done + n]
                done += width
        return hashes

    @staticmethod
    def _smallest(values: np.ndarray, width: int) -> np.ndarray:
        done = 1
        while done < width:
            step = min(done, width - done)
            values = np.minimum(values[:-step], values[step:])
            done += step
        return values


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """First index of each run of rows that are equal in all columns."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.r_[True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns])])


def _by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> list[dict]:
    """One row for each bucket that occurs, with its part of every column."""
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], {k: v[order] for k, v in columns.items()}
    ends = np.r_[_runs(bucket), len(bucket)]
    return [{"bucket": int(bucket[a])} | {k: _pack(v[a:b]) for k, v in columns.items()} for a, b in zip(ends[:-1], ends[1:])]


def _packed(batches):
    """Rows of ``shard, doc_id, text`` by shard, compressed, since all texts wait on disk until their shard is done."""
    def pack(held: list) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        rows = rows.set_column(2, "text", rows.column("text").cast(pa.large_string())).sort_by("shard")
        shard, packed = rows.column("shard").to_numpy(), []
        first, rows = _firsts(shard), rows.select(["doc_id", "text"])
        for a, b in zip(first, np.r_[first[1:], len(shard)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", ZSTD_LEVEL))) as stream:
                stream.write_table(rows.slice(a, b - a).combine_chunks())
            packed.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(shard[first], pa.int64()), pa.array(packed, pa.binary())], ["shard", "rows"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PACK_BYTES:
            yield pack(held)
            held, size = [], 0
    if size:
        yield pack(held)


def _unpacked(shard: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in shard.column("rows")])


def _shard_texts(shard: pa.Table, window: int) -> tuple[Stretches, np.ndarray]:
    """The shard's stretches and its documents' numbers for comparison; null comes after all others."""
    docs = shard.column("doc_id").fill_null(LAST).to_numpy().astype(np.int64)
    return Stretches(shard.column("text").combine_chunks(), window), docs


def _column(rows: pa.Table, name: str, kind=np.uint64) -> list[np.ndarray]:
    return [_unpack(x.as_py(), kind) for x in rows.column(name)]


def _of_kind(answers: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one kind of answers in ascending order, with their documents."""
    rows = answers.filter(pc.equal(answers.column("kind"), kind))
    keys = np.concatenate([np.zeros(0, np.uint64), *_column(rows, "keys")])
    docs = np.concatenate([np.zeros(0, np.int64), *_column(rows, "docs", np.int64)])
    order = np.argsort(keys)
    return keys[order], docs[order] if len(docs) else docs


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the ascending ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _stretch_keys(short_anchor: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    return stretch << np.uint64(STRETCH_SHIFT) | short_anchor.astype(np.uint64) & np.uint64((1 << STRETCH_SHIFT) - 1)


def _entries(window: int, buckets: int):
    """The shard's distinct stretches with their anchors and first documents."""
    def send(shard: pa.Table) -> pa.Table:
        s, docs = _shard_texts(_unpacked(shard), window)
        bucket, short = _split_buckets(s.anchor, buckets)
        order = np.lexsort((docs[s.text], s.whole, short, bucket))
        bucket, short, whole, doc = bucket[order], short[order], s.whole[order], docs[s.text][order]
        first, key = _firsts(bucket, short, whole), shard.column("shard")[0].as_py()
        return _table(ENTRIES, [row | {"shard": key} for row in
                                _by_bucket(bucket[first], anchors=short[first], stretches=whole[first], docs=doc[first])])
    return send


def _settled(crowd: int):
    """Tell each shard the earliest documents of stretches that others have, and which stretches to send."""
    def answer(bucket: pa.Table) -> pa.Table:
        anchors, stretches, docs = _column(bucket, "anchors", np.uint32), _column(bucket, "stretches"), _column(bucket, "docs", np.int64)
        keys = [_stretch_keys(a, s) for a, s in zip(anchors, stretches)]
        anchor, key, doc = np.concatenate(anchors), np.concatenate(keys), np.concatenate(docs)
        merged, at = np.unique(key, return_index=True)
        earliest, holders = np.full(len(merged), LAST), np.zeros(len(merged), np.int64)
        places = [np.searchsorted(merged, k) for k in keys]
        for place, own in zip(places, docs):
            earliest[place] = np.minimum(earliest[place], own)
            holders[place] += 1
        _, which, kinds = np.unique(anchor[at], return_inverse=True, return_counts=True)
        kinds, rows = kinds[which], []
        for shard, k, place, own in zip(bucket.column("shard").to_pylist(), keys, places, docs):
            first = earliest[place] == own
            for kind, use in (("earliest", ~first), ("send", first & (kinds[place] > 1) & (kinds[place] <= crowd)), ("crowded", first & (kinds[place] > crowd))):
                if use.any():
                    rows.append({"shard": shard, "kind": kind, "keys": _pack(k[use]), "docs": _pack(earliest[place][use]) if kind == "earliest" else b""})
        return _table(ANSWERS, rows)
    return answer


def _queries(window: int, buckets: int):
    """The bytes of stretches that others meet at their anchor, and the windows of crowded ones."""
    def send(shard: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(shard) or not len(answers):
            return _table(QUERIES, [])
        (s, docs), shard_id, rows = _shard_texts(_unpacked(shard), window), shard.column("shard")[0].as_py(), []
        _, short = _split_buckets(s.anchor, buckets)
        keys, doc = _stretch_keys(short, s.whole), docs[s.text]
        wanted = np.flatnonzero(_found(_of_kind(answers, "send")[0], keys)[1])
        wanted = wanted[np.lexsort((doc[wanted], keys[wanted]))]
        wanted = wanted[_firsts(keys[wanted])]
        # several buckets' worth of stretches would be too much for one suffix array
        bucket = (s.anchor[wanted] % np.uint64(PARTS * buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        wanted, bucket = wanted[order], bucket[order]
        ends = np.r_[_firsts(bucket), len(bucket)]
        for a, b in zip(ends[:-1], ends[1:]):
            part = wanted[a:b]
            data = s.data[concatenated(s.start[part], s.length[part] + window - 1)]
            rows.append({"bucket": int(bucket[a]), "kind": "stretches", "keys": _pack(keys[part]), "docs": _pack(doc[part]),
                         "lengths": _pack(s.length[part]), "data": pa.compress(data, "zstd", asbytes=True)})
        crowded = _found(_of_kind(answers, "crowded")[0], keys)[1]
        windows = mix(s.windows[concatenated(s.start[crowded], s.length[crowded])])
        doc = np.repeat(doc[crowded], s.length[crowded])
        order = np.lexsort((doc, windows))
        order = order[_firsts(windows[order])]
        rows += [row | {"kind": "windows"} for row in _by_bucket((windows[order] % np.uint64(PARTS * buckets)).astype(np.int64),
                                                                 keys=windows[order], docs=doc[order])]
        return _table(QUERIES, [row | {"shard": shard_id} for row in rows])
    return send


def _equal_windows(data: np.ndarray, length: np.ndarray, doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of some stretches whether an earlier document has it, and the stretch it belongs to."""
    size = length + window - 1
    starts = concatenated(np.cumsum(size) - size, length)
    stretch = np.repeat(np.arange(len(length)), length)
    owner = np.empty(len(data), np.int32)
    owner[starts] = stretch
    place = suffix_array(data, window, starts)
    group = np.cumsum(common_prefixes(data, place, window) < window)
    docs, first = doc[owner[place]], _firsts(group)
    earliest = np.repeat(np.minimum.reduceat(docs, first), np.diff(np.r_[first, len(group)]))
    earlier = np.zeros(len(data), bool)
    earlier[place] = earliest < docs
    return earlier[starts], stretch


def _compared(window: int):
    """Tell each shard which windows of the stretches it sent an earlier document has."""
    def answer(bucket: pa.Table) -> pa.Table:
        rows = []
        sent = bucket.filter(pc.equal(bucket.column("kind"), "stretches"))
        if len(sent):
            keys, docs, lengths = _column(sent, "keys"), _column(sent, "docs", np.int64), _column(sent, "lengths", np.int64)
            sizes = [int(n.sum()) + len(n) * (window - 1) for n in lengths]
            data = np.concatenate([np.frombuffer(pa.decompress(x, size, "zstd"), np.uint8) for x, size in zip(sent.column("data").to_pylist(), sizes)])
            length, key = np.concatenate(lengths), np.concatenate(keys)
            earlier, stretch = _equal_windows(data, length, np.concatenate(docs), window)
            at = np.flatnonzero(earlier)
            new = np.r_[True, (np.diff(at) > 1) | (stretch[at[1:]] != stretch[at[:-1]])] if len(at) else earlier[:0]
            first, last = at[new], at[np.r_[new[1:], True]] if len(at) else at
            begin, stretch = (np.cumsum(length) - length)[stretch[first]], stretch[first]
            runs = (first - begin) << 32 | (last - begin)
            ends = np.searchsorted(stretch, np.cumsum([0, *map(len, keys)]))
            rows += [{"shard": shard, "kind": "runs", "keys": _pack(key[stretch[a:b]]), "docs": _pack(runs[a:b])}
                     for shard, a, b in zip(sent.column("shard").to_pylist(), ends, ends[1:]) if b > a]
        sent = bucket.filter(pc.equal(bucket.column("kind"), "windows"))
        if len(sent):
            keys, docs = _column(sent, "keys"), _column(sent, "docs", np.int64)
            merged = np.unique(np.concatenate(keys))
            earliest, places = np.full(len(merged), LAST), [np.searchsorted(merged, k) for k in keys]
            for place, own in zip(places, docs):
                earliest[place] = np.minimum(earliest[place], own)
            for shard, k, place, own in zip(sent.column("shard").to_pylist(), keys, places, docs):
                use = earliest[place] < own
                if use.any():
                    rows.append({"shard": shard, "kind": "windows", "keys": _pack(k[use]), "docs": _pack(earliest[place][use])})
        return _table(ANSWERS, rows)
    return answer


def _removals(window: int, buckets: int, digest: bool):
    def finish(shard: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(shard):
            return _table(RESULT, [])
        shard = _unpacked(shard)
        s, docs = _shard_texts(shard, window)
        keys, doc = _stretch_keys(_split_buckets(s.anchor, buckets)[1], s.whole), docs[s.text]
        change = np.zeros(len(s.data) + 1, np.int64)

        def remove(first: np.ndarray, last: np.ndarray) -> None:
            """Mark the bytes of all windows from the first to the last."""
            np.add.at(change, first, 1)
            np.add.at(change, last + window, -1)

        # the shard's own later copies of a stretch are settled without an answer
        order = np.lexsort((doc, keys))
        first = _firsts(keys[order])
        earliest = np.empty(len(keys), np.int64)
        earliest[order] = np.repeat(doc[order][first], np.diff(np.r_[first, len(keys)]))
        known, other = _of_kind(answers, "earliest")
        place, found = _found(known, keys)
        earliest[found] = np.minimum(earliest[found], other[place[found]])
        whole = earliest < doc
        remove(s.start[whole], (s.start + s.length - 1)[whole])

        known, runs = _of_kind(answers, "runs")
        low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, side="right")
        run = runs[concatenated(low, high - low)]
        start = np.repeat(s.start, high - low)
        remove(start + (run >> 32), start + (run & 0xFFFFFFFF))

        known, other = _of_kind(answers, "windows")
        if len(known):
            start, doc = concatenated(s.start[~whole], s.length[~whole]), np.repeat(doc[~whole], s.length[~whole])
            place, found = _found(known, mix(s.windows[start]))
            start = start[found & (other[place] < doc)]
            remove(start, start)

        removed, rows = np.cumsum(change)[:-1] > 0, []
        for doc, a, b in zip(shard.column("doc_id").to_pylist(), s.offsets, s.offsets[1:]):
            gone = removed[a:b]
            kept = s.data[a:b][~gone]
            rows.append({"doc_id": doc, "n_bytes": int(b - a), "n_removed": int(gone.sum()),
                         "n_spans": int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()),
                         "kept": hashlib.sha256(kept).digest() if digest else kept.tobytes()})
        return _table(RESULT, rows)
    return finish


def without_repeated_bytes(docs: DataFrame, window: int = 50, digest: bool = False, shard_bytes: int = SHARD_BYTES, crowd: int = CROWD) -> DataFrame:
    """Each document without the bytes that an earlier one has: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Texts count as UTF-8 bytes. A byte goes if it lies in ``window`` consecutive bytes of its document that also
    start in a document with a smaller ``doc_id``. Documents are judged as they came in, so a string stays in
    its first document. ``n_spans`` counts the removed runs, and ``kept`` joins the remaining bytes, which may end
    inside a character, or holds their SHA-256 with ``digest``.

    Null and empty texts have no bytes. A null ``doc_id`` counts as larger than all others. Rows with the same
    ``doc_id`` take nothing from each other, and every row is returned. Other columns are ignored. Strings are
    compared by 64-bit hashes across shards. ``shard_bytes`` and ``crowd``, the number of different stretches that
    may meet at an anchor, bound memory and do not change the result.
    """
    size = text_bytes(docs)
    shards, buckets = size // shard_bytes + 1, max(LEAST_BUCKETS, size // BUCKET_BYTES)
    text = F.coalesce("text", F.lit(""))
    # one shuffle of the texts serves all three uses
    dealt = (docs.select(F.pmod(F.xxhash64("doc_id", text), F.lit(shards)).alias("shard"), "doc_id", text.alias("text"))
             .mapInArrow(_packed, TEXTS).groupBy("shard"))
    settled = dealt.applyInArrow(_entries(window, buckets), ENTRIES).groupBy("bucket").applyInArrow(_settled(crowd), ANSWERS)
    compared = (dealt.cogroup(settled.groupBy("shard")).applyInArrow(_queries(window, buckets), QUERIES)
                .groupBy("bucket").applyInArrow(_compared(window), ANSWERS))
    answers = settled.where("kind = 'earliest'").unionByName(compared)
    return dealt.cogroup(answers.groupBy("shard")).applyInArrow(_removals(window, buckets, digest), RESULT)


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 50 bytes are kept only where they stand first."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (without_repeated_bytes(docs, digest=True)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256")))
