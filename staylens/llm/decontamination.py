"""Find benchmark questions in documents, also with other numbers, names or units in them.

Words become a template: numbers, units after numbers and capitalised words inside a sentence turn
into typed placeholders. Windows of template words, and of the literal words in lower case, join
documents with benchmark items. What stands in the placeholders must then be replaced consistently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.storage import numbered, stored, table
from staylens.llm.word_arrays import LOWERED, PUNCTUATION, Words, mix, slices, split_words, window_hashes, window_starts, word_hashes
from staylens.operators.joins import maybe_broadcast

WINDOW = 5
#: templates with fewer ordinary words say too little to join on; such windows only join word for word
LEAST_PLAIN = 2
#: benchmark windows up to this number (8 bytes each) are sent to every task to sort out documents' windows early
SENT_WINDOWS = 2_000_000

UNITS = """mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t oz lb lbs gram grams pound pounds ton tons
ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month
months year years c f k degree degrees percent hz khz mhz w kw v a j kj n pa mph kmh usd eur gbp dollar dollars cent cents euro
euros""".split()

NUMBER, UNIT, NAME = mix(np.array([1, 2, 3], np.uint64))
DIGITS = np.array([48 <= b <= 57 for b in range(256)])
SENTENCE_END = r"[.!?]+(?=\s|$)|[\r\n]+"
SENTENCE_ENDS = np.array([chr(b) in ".!?\n" for b in range(256)])


def _hash_of(words: list[str]) -> np.ndarray:
    return word_hashes(split_words(pa.array(words, pa.large_string()), PUNCTUATION), LOWERED)


UNIT_HASHES = _hash_of(UNITS)


def _capital(words: Words) -> np.ndarray:
    """Words that begin with a capital of A to Z or of the Latin-1 letters, which are C3 80 to C3 9E."""
    first = words.data[words.start]
    second = words.data[np.minimum(words.start + 1, len(words.data) - 1)]
    return (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)


def templates(words: Words, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Three forms of the words, each with the places of its placeholders.

    The first is literal, the second has placeholders for numbers and units, the third for names too.
    Capitals tell names, so only the first two find a text written in another case.
    """
    none = np.zeros(len(hashes), bool)
    if not len(hashes):
        return [(hashes, none)] * 3
    digits = np.logical_and.reduceat(DIGITS[words.data[words.inside]], np.cumsum(np.r_[0, (words.end - words.start)[:-1]]))
    same_text = np.r_[False, words.text[1:] == words.text[:-1]]
    unit = np.r_[False, digits[:-1]] & same_text & np.isin(hashes, UNIT_HASHES)
    ends = np.r_[0, np.cumsum(SENTENCE_ENDS[words.data])]
    inner = same_text & (ends[words.start] == ends[np.r_[0, words.end[:-1]]])
    name = inner & _capital(words) & ~unit & ~digits
    amounts = np.where(digits, NUMBER, np.where(unit, UNIT, hashes))
    return [(hashes, none), (amounts, digits | unit), (np.where(name, NAME, amounts), digits | unit | name)]


class _Known:
    """Tells which hashes are among the sorted ``hashes``; a table of their first bits sorts out most others."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.shift = hashes, np.uint64(60 - max(12, len(hashes).bit_length()))
        self.table = np.zeros(1 << (64 - int(self.shift)), bool)
        self.table[hashes >> self.shift] = True

    def places(self, values: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.table[values >> self.shift])
        return at[self.hashes[np.minimum(np.searchsorted(self.hashes, values[at]), len(self.hashes) - 1)] == values[at]]


def _windows(keys: list[str], only=None, short: Iterable[int] | None = None):
    """Rows of keys, window, place, the hashes of the window's words and a bit for each that is a number, unit or name.

    A window has a row for each of its forms that differ. Without ``short``, a text of fewer words than a
    window has one row for all of them; else every text has its literal windows of these widths, each once.
    """
    def find(batches):
        known = None if only is None else _Known(only.value)
        for batch, texts in slices(batches):
            words = split_words(texts, PUNCTUATION)
            forms = templates(words, word_hashes(words, LOWERED))
            hashes, slot = forms[0][0], forms[-1][1]
            whole, bounds = window_starts(words, WINDOW), words.bounds()

            def rows(windows: np.ndarray, at: np.ndarray, width: int = WINDOW) -> pa.RecordBatch:
                text, inside = words.text[at], np.arange(WINDOW) < width
                around = np.minimum(at[:, None] + np.arange(WINDOW), len(hashes) - 1)
                return pa.RecordBatch.from_arrays([
                    *[batch.column(k).take(pa.array(text)) for k in keys], pa.array(windows[at].view(np.int64)),
                    pa.array((at - bounds[text]).astype(np.int32)),
                    pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * WINDOW, (hashes[around] * inside).ravel().view(np.int64)),
                    pa.array(((slot[around] & inside) << np.arange(WINDOW)).sum(1).astype(np.int32)),
                    pa.array(np.full(len(at), width, np.int32))], [*keys, "window", "place", "words", "slots", "width"])

            for k, (form, placeholder) in enumerate(forms):
                windows = window_hashes(form, WINDOW)
                at = np.arange(len(windows)) if known is None else known.places(windows)
                at = at[whole[at]]
                around = at[:, None] + np.arange(WINDOW)
                if k:
                    fresh = (placeholder & ~forms[k - 1][1])[around].any(1)
                    keep = fresh & (placeholder[around].sum(1) <= WINDOW - LEAST_PLAIN)
                    at, around = at[keep], around[keep]
                yield rows(windows, at)
            for width in range(1, WINDOW) if short is None else short:
                windows = window_hashes(hashes, width)
                if short is not None:
                    at = np.arange(len(windows)) if known is None else known.places(windows)
                    at = at[window_starts(words, width)[at]]
                    at = at[np.unique(mix(windows[at]) + words.text[at].astype(np.uint64), return_index=True)[1]]
                else:
                    at = bounds[:-1][np.diff(bounds) == width]
                yield rows(windows, at, width)
    return find


class _Hits:
    """Windows that a document shares with an item: their places, and what stands for the item's values."""

    def __init__(self, hits: pa.StructArray):
        place, self.item_place, slots = (pc.struct_field(hits, c).to_numpy() for c in ("place", "item_place", "slots"))
        item, words = (pc.struct_field(hits, c).flatten().to_numpy().view(np.uint64).reshape(-1, WINDOW) for c in ("item_words", "words"))
        self.diagonal = place.astype(np.int64) - self.item_place
        self.same = (item == words).all(1)
        self.plain = np.bitwise_count(slots) <= WINDOW - LEAST_PLAIN
        # windows of mostly values that join word for word say nothing about how values are replaced
        self.filled = (slots[:, None] >> np.arange(WINDOW) & 1).astype(bool) & (self.plain | ~self.same)[:, None]
        self.value = mix(item ^ mix(self.diagonal.view(np.uint64))[:, None])
        self.words = words

    def consistent(self, at: np.ndarray) -> float:
        """Share of the item's values that turn into one value on their diagonal."""
        value, word = self.value[at][self.filled[at]], self.words[at][self.filled[at]]
        if not len(value):
            return 1.0
        _, first = np.unique(mix(value + word), return_index=True)
        return float(np.mean(np.unique(value[first], return_counts=True)[1] == 1))

    def found(self, at: np.ndarray, n: int, n_plain: int) -> float:
        """Share of the item's windows, or of those that can also join as templates if it is larger."""
        return max(len(np.unique(self.item_place[at])) / n, len(np.unique(self.item_place[at][self.plain[at]])) / max(n_plain, 1))

    def occurrences(self, n: int, least: float) -> Iterator[np.ndarray]:
        """Hits of each band of neighbouring diagonals that has at least ``least``, for an item of ``n`` windows.

        Words put in or left out move an occurrence to a neighbouring diagonal. Bands are half as wide
        as the item is long, so two copies in a row do not share one. Where an item's window has
        several hits in a band, the one on the fullest diagonal counts.
        """
        order = np.argsort(self.diagonal, kind="stable")
        diagonals, first, size = np.unique(self.diagonal[order], return_index=True, return_counts=True)
        fullness = np.repeat(size, size)
        last = np.searchsorted(self.diagonal[order], diagonals + (n + WINDOW - 1) // 2, side="right")
        for a, b in zip(first, last):
            if b - a >= least:
                band = order[a:b][np.argsort(-fullness[a:b], kind="stable")]
                yield band[np.unique(self.item_place[band], return_index=True)[1]]


def _judge(share: float):
    """Keep pairs of document and item of which enough is found and replaced consistently."""
    def judge(batches):
        for batch in batches:
            rows, results = [], []
            for row, (hits, *sizes) in enumerate(zip(batch.column("hits"), *(batch.column(c).to_pylist() for c in ("n", "n_plain")))):
                result = _contained(_Hits(hits.values), *sizes, share)
                if result:
                    rows.append(row)
                    results.append(result)
            kept = batch.take(pa.array(rows, pa.int64()))
            found, consistent, verbatim = zip(*results) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*[kept.column(c) for c in ("_row", "doc_id", "item_id")], pa.array(found, pa.float64()), pa.array(consistent, pa.float64()), pa.array(verbatim, pa.bool_())],
                ["_row", "doc_id", "item_id", "found", "consistent", "verbatim"])
    return judge


def _contained(hits: _Hits, n: int, n_plain: int, share: float) -> tuple[float, float, bool] | None:
    """Found share, consistent share and whether all is verbatim, or None if the item is not contained.

    Each occurrence is judged alone, so that other uses of the same pattern do not hide a copy. An item
    in parts that stand far from each other has no such occurrence; there the whole document counts,
    first by what is verbatim.
    """
    def judged(at: np.ndarray) -> tuple[float, float, bool] | None:
        found = hits.found(at, n, n_plain)
        if found < share:
            return None
        consistent = hits.consistent(at)
        return (found, consistent, bool(hits.same[at].all())) if consistent >= share else None

    passed = [x for x in map(judged, hits.occurrences(n, share * (n_plain or n))) if x]
    if passed:
        return (*max((found, consistent) for found, consistent, _ in passed), all(verbatim for *_, verbatim in passed))
    return judged(np.flatnonzero(hits.same)) or judged(np.arange(len(hits.same)))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, found, consistent, verbatim``: the benchmark items that documents contain.

    An item counts as contained if, in one place of the document, at least ``share`` of its windows
    stand word for word in any case or as a template (``found``), and at least ``share`` of its
    placeholders are filled consistently: one value of the item always by one value of the document
    (``consistent``). Parts of an item that stand far apart are judged together. ``verbatim`` tells
    whether all copies have the item's own values.

    Windows with more than three placeholders, and items of fewer than five words, must stand word for
    word. Items without words are never found. Every row of either table is a text of its own, also
    where its id is null or repeated.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text")
    return _leaks(rows, benchmark, share).drop("_row")


def _leaks(docs: DataFrame, benchmark: DataFrame, share: float) -> DataFrame:
    """``benchmark_leaks`` of rows with a key ``_row``, which is returned too."""
    spark = docs.sparkSession
    kinds = "window long, place int, words array<long>, slots int, width int"
    doc_id, item_id = (f"{c} {dict(df.dtypes)[c]}" for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    items = stored(benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", "text")
                   .mapInArrow(_windows(["item", "item_id"]), f"item long, {item_id}, {kinds}"))
    known = items.select("window").distinct()
    only = None
    if known.limit(SENT_WINDOWS + 1).count() <= SENT_WINDOWS:
        hashes = np.array([r.window for r in known.collect()], np.int64).view(np.uint64)
        only = spark.sparkContext.broadcast(np.sort(hashes) if len(hashes) else np.zeros(1, np.uint64))
    short = [r.width for r in items.where(F.col("width") < WINDOW).select("width").distinct().collect()]
    windows = docs.select("_row", "doc_id", "text").mapInArrow(
        _windows(["_row", "doc_id"], only, short), f"_row long, {doc_id}, {kinds}").drop("slots", "width")
    plain = F.when(F.bit_count("slots") <= WINDOW - LEAST_PLAIN, F.col("item_place"))
    sizes = (items.withColumnRenamed("place", "item_place").groupBy("item")
             .agg(F.count_distinct("item_place").alias("n"), F.count_distinct(plain).alias("n_plain")))
    hits = windows.join(items.select("item", "item_id", "window", "slots", F.col("place").alias("item_place"), F.col("words").alias("item_words")), "window")
    pairs = (hits.groupBy("_row", "doc_id", "item", "item_id")
             .agg(F.collect_set("item_place").alias("places"), F.collect_set(plain).alias("plain"),
                  F.collect_set(F.struct("place", "item_place", "words", "item_words", "slots")).alias("hits"))
             .join(sizes, "item")
             .where((F.size("places") >= share * F.col("n")) | (F.col("n_plain") > 0) & (F.size("plain") >= share * F.col("n_plain")))
             .select("_row", "doc_id", "item_id", "n", "n_plain", "hits"))
    return pairs.mapInArrow(_judge(share), f"_row long, {doc_id}, {item_id}, found double, consistent double, verbatim boolean")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    An item of fewer than five words, such as "yes", also stands in innocent texts. It only counts where
    it fills a whole line or sentence.
    """
    rows = numbered(docs.select(F.struct("*").alias("doc")))
    texts = rows.select("_row", "doc.doc_id", "doc.text")
    items = benchmark.select("item_id", "text", F.split(_plain(F.col("text")), " ").alias("words"))
    short = items.where((F.size("words") < WINDOW) & (F.col("words")[0] != "")).select(F.concat_ws(" ", "words").alias("piece")).distinct()
    leaks = _leaks(texts, items.where((F.size("words") >= WINDOW)), share).select("_row")
    if not short.isEmpty():
        pieces = texts.select("_row", F.explode(F.split("text", SENTENCE_END)).alias("piece")).select("_row", _plain(F.col("piece")).alias("piece"))
        leaks = leaks.union(pieces.join(maybe_broadcast(short), "piece", "left_semi").select("_row"))
    return rows.join(maybe_broadcast(stored(leaks.distinct())), "_row", "left_anti").select("doc.*")


def _plain(text: Column) -> Column:
    """Words in lower case, joined by one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with its values replaced."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
