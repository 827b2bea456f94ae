"""Benchmark leaks against set operations, and severity on documents held out from training."""

import os
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.llm.decontamination import benchmark_leaks, document_leaks, without_benchmark
from staylens.llm.toxicity import severity, train_severity, without_toxic


def test_templates(spark):
    question = "A train leaves with 120 people and Maria counts 120 seats in 3 hours, how many people stand beside Maria then?"
    changed = question.replace("120", "75").replace("Maria", "Igor").replace("3 hours", "9 days")
    uneven = changed.replace("counts 75", "counts 76").replace("beside Igor", "beside Anna")
    docs = {1: f"Some text before. {question} And after.", 2: f"Intro.\n{changed}", 3: uneven, 4: question[:50], 5: None, 6: "",
            7: "clean text " * 500, 8: f"{question} {changed}"}
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs.items()], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, "too short"), (5, question)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.verbatim for r in benchmark_leaks(frame, bench).collect()}
    assert got == {(1, 1): True, (2, 1): False, (8, 1): False, (1, 5): True, (2, 5): False, (8, 5): False}
    clean = without_benchmark(frame, bench)
    assert clean.columns == frame.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 7]
    assert without_benchmark(frame, bench.where("item_id > 9")).count() == 8
    assert benchmark_leaks(frame.where("doc_id > 9"), bench).count() == 0


def leaks(spark, docs: list, items: list) -> dict:
    """Found pairs of places in ``docs`` and ``items``, and whether each is verbatim."""
    docs, items = (spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string") for key, texts in (("doc_id", docs), ("item_id", items)))
    return {(r.doc_id, r.item_id): r.verbatim for r in benchmark_leaks(docs, items).collect()}


def test_copies_in_another_case(spark):
    question = "A train leaves with 120 people and Maria counts 120 seats in 3 hours, how many people stand beside Maria then?"
    boiling = "What is the boiling point of water?"
    docs = [question.lower(), question.upper(), question.upper().replace("120", "75"), f"Question: {boiling}", "Maria counts the people"]
    assert leaks(spark, docs, [question, boiling]) == {(0, 0): True, (1, 0): True, (2, 0): False, (3, 1): True}


def test_copy_among_other_uses_of_its_pattern(spark):
    question = "A train leaves with 120 people and Maria counts 120 seats in 3 hours, how many people stand beside Maria then?"
    uneven = question.replace("with 120", "with 75").replace("counts 120", "counts 76").replace("and Maria", "and Igor").replace("beside Maria", "beside Anna")
    changed = question.replace("120", "80").replace("Maria", "Olga")
    apart = f"{question[:50]} {'other words ' * 100} {question[30:]}"
    docs = [f"{question} {uneven}", f"{uneven} {uneven} {changed} {uneven}", f"{uneven} {uneven}", f"{apart} {uneven}"]
    assert leaks(spark, docs, [question]) == {(0, 0): True, (1, 0): False, (3, 0): True}


def test_items_of_many_values_or_few_words(spark):
    items = ["Sort 12 7 99 3 41 and 8", "Name seven seas", "Add 30 and 50, then take the sum of 1 2 3 4 5 6 7 from it"]
    docs = [f"First. {items[0]}. Then more", "sort 12 7 99 3 40 and 9", "please NAME seven seas now", "name seven", items[2].replace("30 and 50", "80 and 60"), items[2], ""]
    assert leaks(spark, docs, items) == {(0, 0): True, (2, 1): True, (4, 2): False, (5, 2): True}


def test_leaks_of_rows_with_null_or_repeated_ids(spark):
    question = "How many people can sit in a room with nine rows of twelve seats?"
    docs = spark.createDataFrame([(None, question), (None, "clean"), (1, question), (1, "also clean"), (2, question[:33]), (2, question[20:])], "doc_id long, text string")
    bench = spark.createDataFrame([(None, question)], "item_id long, text string")
    assert sorted(r.text for r in without_benchmark(docs, bench).collect()) == sorted(["clean", "also clean", question[:33], question[20:]])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_leaks(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    grams = lambda t: {tuple(w[i:i + 5]) for w in [re.findall(r"(?:[0-9a-z]|[^\x00-\x7f])+", (t or "").lower())] for i in range(len(w) - 4)}
    docs, items = (pd.read_parquet(os.path.join(folder, f"{n}.parquet")) for n in ("documents", "benchmark"))
    items = {i: grams(t) for i, t in zip(items.item_id, items.text)}
    want = {(d, i) for d, t in zip(docs.doc_id, docs.text) for g in [grams(t)] for i, x in items.items() if x and len(g & x) >= 0.8 * len(x)}
    assert {(r.doc_id, r.item_id) for r in document_leaks(spark, folder).collect()} == want and want


def test_severity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = train_severity(docs, labels.where(~held_out))
    got = severity(docs, model).join(labels.where(held_out).withColumnRenamed("toxic", "label"), "doc_id").toPandas()
    hit = got[got.label == 1].toxic.mean()
    wrong = got[got.label == 0].toxic.mean()
    assert hit > 0.8 and wrong < 0.005, (hit, wrong)
    assert got[got.grade == 3].expected_severity.mean() > got[got.grade == 1].expected_severity.mean() > got[got.grade == 0].expected_severity.mean()


def test_many_rare_insults(spark):
    # insults made up for the test: 200 words, each in one toxic text of a hundred
    rng = random.Random(3)
    plain = [f"plain{i}" for i in range(3000)]
    text = lambda toxic: " ".join(rng.choices(plain, k=40) + [f"insult{i}" for i in rng.sample(range(200), 2) if toxic])
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(4000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(3000)], "doc_id long, toxic int")
    got = severity(docs.where("doc_id >= 3000"), train_severity(docs, labels)).toPandas()
    hit, wrong = (got[got.doc_id % 2 == k].toxic.mean() for k in (1, 0))
    assert hit > 0.9 and wrong < 0.05, (hit, wrong)


def test_toxicity_of_odd_rows(spark):
    # insults made up for the test
    docs = spark.createDataFrame([(i, f"you {'idiot ' * (i % 5 + 1) if i % 2 else 'friend'} number {i}", 1) for i in range(400)]
                                 + [(400, None, 1), (401, "", 1), (402, "plain words " * 9000, 1)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(400, None), (None, 1)], "doc_id long, toxic int")
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 400, 2), 400, 401, 402]
    assert without_toxic(docs, labels.where("doc_id > 999")).count() == 403
    assert without_toxic(docs.where("doc_id > 999"), labels).count() == 0


def test_short_items_only_count_as_whole_lines_or_sentences(spark):
    docs = spark.createDataFrame([(1, "the cat sat", "a"), (2, "Is it so? Yes. It is.", "b"), (3, "first line\n YES!\nlast", "c"), (4, "yes it is so", "d"), (5, None, "e")],
                                 "doc_id long, text string, _row string")
    bench = spark.createDataFrame([(1, "the"), (2, "Yes"), (3, ""), (4, None)], "item_id long, text string")
    kept = without_benchmark(docs, bench)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r["_row"]) for r in kept.collect()) == [(1, "a"), (4, "d"), (5, "e")]
