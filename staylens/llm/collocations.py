"""Frequent phrases whose words belong together, mined in shards and counted exactly.

A shard is a run of texts whose phrases fit in memory. Each shard is mined completely with the
support lowered in proportion to its share of the words; the phrases that pass anywhere are then
counted over all texts. Phrases grow by length: one of three or four words can only be frequent if all
pairs in it are, and a pair only if both words are. What passed a length is handed on as a bitmap of
bounded size. A chance hit in it costs work but changes no count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.storage import stored, table
from staylens.llm.word_arrays import LOWERED, Words, mix, slices, split_words, window_hashes, word_hashes

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x20, 0x09]] = True
NO_LANG = "und"

SHARD_PHRASES = 500_000
MAX_BITS = 1 << 28


class Pieces:
    """The words of some texts of one language, and the keys of all phrases inside their pieces."""

    def __init__(self, texts: pa.Array, lang: str):
        self.words: Words = split_words(texts, SEPARATORS)
        self.hashes = word_hashes(self.words, LOWERED)
        self.piece = np.cumsum(BREAKS[self.words.data])[self.words.start] + self.words.text if len(self.hashes) else self.hashes
        self.seed = np.uint64(int.from_bytes(lang.encode()[:64], "big") * 0x9E3779B97F4A7C15 % (1 << 64))

    def keys(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Key of the phrase starting at each word, and whether it lies in one piece."""
        if len(self.hashes) < length:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        keys = mix(window_hashes(self.hashes, length) ^ mix(np.array([self.seed + np.uint64(length)], np.uint64)))
        return keys, self.piece[:len(keys)] == self.piece[length - 1:]

    def phrase(self, at: int, length: int) -> str:
        w = self.words
        return b" ".join(w.data[a:b].tobytes().lower() for a, b in zip(w.start[at:at + length], w.end[at:at + length])).decode()


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _by_language(batches) -> Iterator[tuple[str, pa.Array]]:
    for batch, texts in slices(batches):
        langs = pc.fill_null(batch.column("lang"), NO_LANG)
        for lang in pc.unique(langs).to_pylist():
            yield lang, texts.filter(pc.equal(langs, lang))


def _merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _mine(pick: Callable[[Pieces], list[np.ndarray]], totals: dict[str, int] | None, support: int, most: int):
    """Count the picked phrases shard by shard and return those that reach the shard's own support."""
    def shard_rows(parts: dict, words: dict):
        for lang, found in parts.items():
            keys, counts = _merged(found)
            if totals is not None:
                enough = counts >= 1 + support * words[lang] // (2 * totals[lang])
                keys, counts = keys[enough], counts[enough]
            yield pa.RecordBatch.from_arrays([pa.nulls(len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "key", "n"])
            yield pa.RecordBatch.from_pydict({"lang": [lang], "key": [None], "n": [words[lang]]}, schema=pa.schema(
                [("lang", pa.string()), ("key", pa.int64()), ("n", pa.int64())]))

    def run(batches):
        parts, words, held = defaultdict(list), defaultdict(int), 0
        for lang, texts in _by_language(batches):
            pieces = Pieces(texts, lang)
            words[lang] += len(pieces.hashes)
            keys, counts = np.unique(np.concatenate(pick(pieces)), return_counts=True)
            parts[lang].append((keys, counts.astype(np.int64)))
            held += len(keys)
            if held > most:
                yield from shard_rows(parts, words)
                parts, words, held = defaultdict(list), defaultdict(int), 0
        yield from shard_rows(parts, words)
    return run


def _count(bitmap, longest: int, most: int):
    """Count every candidate in full and spell it out once per shard."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

    def rows(counts: dict, phrases: dict):
        return pa.RecordBatch.from_pydict({"lang": [k[0] for k in counts], "phrase": [phrases[k] for k in counts],
                                           "n": list(counts.values())}, schema=schema)

    def run(batches):
        counts, phrases = {}, {}
        for lang, texts in _by_language(batches):
            pieces = Pieces(texts, lang)
            for length in range(1, longest + 1):
                keys, inside = pieces.keys(length)
                at = np.flatnonzero(inside & _marked(bitmap.value, keys))
                found, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                for key, where, times in zip(found.tolist(), at[first].tolist(), n.tolist()):
                    key = lang, key
                    if key in counts:
                        counts[key] += times
                    else:
                        counts[key], phrases[key] = times, pieces.phrase(where, length)
            if len(counts) > most:
                yield rows(counts, phrases)
                counts, phrases = {}, {}
        yield rows(counts, phrases)
    return run


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Bits of the keys' low ends: sixteen bits a key, ``MAX_BITS`` at most, so its size is bounded."""
    bits = min(MAX_BITS, max(1 << 16, 1 << (16 * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    parts = (keys.select(F.shiftright(place, 6).alias("at"), F.expr(f"shiftleft(1L, cast((key & {bits - 1}) & 63 as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[parts["at"].to_numpy()] = parts["bits"].to_numpy()
    return bitmap.view(np.uint8)


def frequent_phrases(docs: DataFrame, support: int = 30, longest: int = 4, shard_phrases: int = SHARD_PHRASES) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` for every phrase of up to ``longest`` words with at least ``support`` occurrences,
    and ``lang, words`` with the number of all words per language.

    A shard with share s of a language's words drops phrases it holds at most s * support / 2 times. Over
    all shards that is at most half the support, so a frequent phrase keeps the other half and is a candidate.
    """
    context, docs = docs.sparkSession.sparkContext, docs.select("lang", "text")
    mined = "lang string, key long, n long"
    summed = lambda rows, least: rows.groupBy("lang", "key").agg(F.sum("n").alias("n")).where(F.col("lang").isNotNull() | (F.col("n") >= least))

    found = stored(summed(docs.mapInArrow(_mine(lambda p: [p.keys(1)[0]], None, support, shard_phrases), mined), support))
    words = found.where("key is null").select("lang", F.col("n").alias("words"))
    totals = {r.lang: max(r.words, 1) for r in words.collect()}
    candidates = [found.where("key is not null").select("key")]
    shared = context.broadcast(_bitmap(candidates[0]))

    def pairs(pieces: Pieces) -> list[np.ndarray]:
        keys, inside = pieces.keys(2)
        frequent = _marked(shared.value, pieces.keys(1)[0])
        return [keys[inside & frequent[:-1] & frequent[1:]]] if len(keys) else [keys]

    least = (support + 1) // 2
    candidates.append(stored(summed(docs.mapInArrow(_mine(pairs, totals, support, shard_phrases), mined), least).where("key is not null").select("key")))
    shared_pairs = context.broadcast(_bitmap(candidates[1]))

    def longer(pieces: Pieces) -> list[np.ndarray]:
        pair, inside = pieces.keys(2)
        pair, found = inside & _marked(shared_pairs.value, pair), [np.zeros(0, np.uint64)]
        for length in range(3, longest + 1):
            keys, inside = pieces.keys(length)
            for i in range(length - 1 if len(keys) else 0):
                inside &= pair[i:i + len(keys)]
            found.append(keys[inside])
        return found

    candidates.append(stored(summed(docs.mapInArrow(_mine(longer, totals, support, shard_phrases), mined), least).where("key is not null").select("key")))
    every = context.broadcast(_bitmap(candidates[0].union(candidates[1]).union(candidates[2])))
    counted = docs.mapInArrow(_count(every, longest, shard_phrases), "lang string, phrase string, n long")
    return stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= support)), words


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, most: int = 2000, inside_percent: int = 80,
                 shard_phrases: int = SHARD_PHRASES) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words per language, by how much their parts need each other.

    Texts (``lang, text``; other columns are ignored) are compared with A-Z lower-cased and cut into pieces at
    ``. , ; : ! ?`` and line ends; phrases do not reach over a cut. Cutting a phrase found a times into two
    parts found l and r times gives floor(2000000 * a / (l + r)); the weakest cut is its ``score``, the earliest
    of equally weak ones counts. A phrase is left out if a longer frequent phrase around it has at least
    ``inside_percent`` % of its occurrences. Returned: ``lang, rank, phrase, a, l, r, n, score``, where n counts
    all words of the language. Null languages are called ``und``, null texts are empty, and a language
    without such phrases has no rows. Repeated rows count each time. ``shard_phrases`` bounds the memory of a
    shard and does not change the result.
    """
    counted, totals = frequent_phrases(docs, support, longest, shard_phrases)
    split = counted.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).where(F.size("w") > 1)
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")

    k = F.col("k")
    cuts = (split.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("w") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, F.size("w") - k).alias("right"))
            .join(counted.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(counted.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    length = F.size("w")
    inner = (split.where(length > 2).withColumn("length", F.explode(F.sequence(F.lit(2), length - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), length - F.col("length") + 1)))
             .select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = (weakest.join(inner, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around").cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * inside_percent)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(table(spark, folder, "documents"))
