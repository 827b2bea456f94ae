"""Sharding, source mixing and personal data against plain Python versions of the same rules."""

import hashlib
import os
import re
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.llm.mixing import mix_sources, mixed_documents, source_targets
from staylens.llm.personal_data import document_personal_data, find_personal_data
from staylens.llm.sharding import byte_balanced_shards, document_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def read(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "documents.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_shards(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = read(folder).sort_values("doc_id")
    got = document_shards(spark, folder).toPandas().sort_values("doc_id").reset_index(drop=True)
    texts = [t or "" for t in docs.text]
    assert got.doc_id.tolist() == docs.doc_id.tolist()
    assert got["size"].tolist() == [len(t.encode()) + 16 for t in texts]
    assert got.text_crc32.tolist() == [zlib.crc32(t.encode()) for t in texts]
    assert got.shard.is_monotonic_increasing and set(got.shard) == set(range(40))
    for _, shard in got.groupby("shard"):
        assert shard.slot.tolist() == list(range(len(shard)))
    share = got["size"].sum() / 40
    assert (abs(got.groupby("shard")["size"].sum() - share) <= got["size"].max()).all()


def test_shards_of_equal_keys_clashing_columns_and_empty_tables(spark):
    rows = spark.range(1000).select(F.lit(7).alias("key"), F.lit("x").alias("shard"), F.col("id").alias("size"))
    got = byte_balanced_shards(rows, 4, ["key"], F.lit(1)).toPandas()
    assert got.groupby("shard").size().tolist() == [250] * 4
    assert sorted(got["size"]) == list(range(1000))
    empty = byte_balanced_shards(rows.where("size < 0"), 4, ["key"], F.lit(1))
    assert empty.count() == 0 and empty.columns == ["key", "size", "shard", "slot"]
    few = byte_balanced_shards(rows.where("size < 2").withColumn("key", F.lit(None).cast("int")), 4, ["key"], F.lit(None))
    assert few.count() == 2


def expected_targets(sizes: dict) -> dict:
    """Share by weight, stop at twice the size, and share the excess again until none is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, still_open = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while still_open:
        total = sum(weight[s] for s in still_open)
        over = {s for s in still_open if left * weight[s] / total > 2 * sizes[s]}
        for s in over or still_open:
            target[s] = 2 * sizes[s] if over else left * weight[s] / total
        if not over:
            break
        left -= sum(target[s] for s in over)
        still_open -= over
    return target


def test_source_targets(spark):
    for sizes in ({"a": 100, "b": 1000, "c": 5, None: 70}, {"é": 10, "z": 10}, {"a": 0, "b": 3}, {"one": 9}, {"a": 0}):
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(frame).collect()}
        assert got == pytest.approx(expected_targets(sizes))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mixed_documents(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = read(folder).set_index("doc_id")
    got = mixed_documents(spark, folder).toPandas().set_index("doc_id")
    assert len(got) == len(docs)
    got["source"] = docs.source.where(docs.source.notna(), None)
    assert got["size"].to_dict() == {i: len(WORD.findall(t or "")) for i, t in docs.text.items()}
    sizes = {None if pd.isna(s) else s: int(n) for s, n in got.groupby("source", dropna=False)["size"].sum().items()}
    want = expected_targets(sizes)
    assert {None if pd.isna(s) else s: t for s, t in zip(got.source, got.target)} == pytest.approx(want)
    assert (got.taken <= 2 * got["size"]).all() and got.taken.sum() == pytest.approx(sum(want.values()), rel=0.1)
    again = mixed_documents(spark, folder).toPandas().set_index("doc_id")
    assert again.taken.to_dict() == got.taken.to_dict()


def test_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame([(1, "a", "one two", "x"), (2, "b", "w " * 900, "y"), (3, None, None, None), (4, "b", "", "z")],
                                 "doc_id long, source string, text string, size string")
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert [r.doc_id for r in mixed.where("doc_id = 1").collect()] == [1, 1]
    assert mixed.where("doc_id = 3").count() == 1
    assert mix_sources(docs.where("doc_id > 9")).count() == 0


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected_spans(text: str) -> list[str]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, ok) in rules.items()
            for m in re.finditer(pattern, text) if ok(m[0])]


# addresses, numbers and accounts made up for the test
INVENTED = ["", None, "a@b.c_d@e.f, x@y and ..@z.de.", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4 9.9.9", "a" * 5000 + "@b.co",
            "😀 call +1 (017) 555-7713 or +49 30 1234567890123456", "4111 1111-1111 1111 and 4111111111111111 1 4111111111111112",
            "0" * 3000, "5 - 4111111111111111", "+1+12345678", "é 79927398713 4929348385146306.", "+" * 50 + "1 2 3 4 5 6 7 8"]


def test_personal_data_spans(spark):
    docs = spark.createDataFrame(list(enumerate(INVENTED)), "doc_id long, text string").withColumn("ip_spans", F.lit(1))
    for row in find_personal_data(docs).collect():
        got = [f"{s.kind}:{s.start}:{s.end}" for k in ("email", "ip", "card", "phone") for s in row[f"{k}_spans"]]
        assert got == expected_spans(row.text or ""), row.text
    bank = spark.createDataFrame([("IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33",)], "text string")
    (span,) = find_personal_data(bank).first().iban_spans
    assert (span.start, span.end, round(span.score, 2)) == (5, 32, 0.9)


def test_account_numbers_before_capitals(spark):
    # public example numbers, put into made-up sentences
    texts = ["IBAN: GB82 WEST 1234 5698 7654 32 BIC: DEUTDEFF", "DE89 3704 0044 0532 0130 00 Please pay", "NO93 8601 1117 947 AND MORE", "BE68539007547034X"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.iban_spans] for r in found] == [[(6, 33)], [(0, 27)], [(0, 18)], []]


def test_many_addresses_in_one_text(spark):
    docs = spark.createDataFrame([("a@b.cd " * 1500,)], "text string")
    spans = find_personal_data(docs).first().email_spans
    assert [(s.start, s.end) for s in spans] == [(7 * i, 7 * i + 6) for i in range(1500)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_personal_data(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = document_personal_data(spark, folder).toPandas().set_index("doc_id")
    want = {i: expected_spans(t or "") for i, t in read(folder).set_index("doc_id").text.items()}
    assert got.base_sha256.to_dict() == {i: hashlib.sha256(",".join(s).encode()).hexdigest() for i, s in want.items()}
    assert got.n_card.sum() == sum(s.startswith("card") for spans in want.values() for s in spans) > 0
