"""Every stage of the corpus pipeline keeps what it should of its own input."""

import os

import corpus_pipeline
from staylens.llm.storage import stored, table


def test_stages(spark):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
        docs, sizes = table(spark, folder, "documents"), []
        columns = docs.columns
        for label, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, folder))
            sizes.append(docs.count())
            assert docs.columns == columns + ["shard", "slot"] * (label == "sharding")
        toxic, near, clean, mixed, sharded = sizes
        assert toxic > near >= clean > 0.6 * toxic and mixed == sharded > clean
