"""The three commands end to end on the odd-rows scrape, with fast model stand-ins."""

import os
from staylens.session import data_fingerprint


def test_changed_input_changes_its_fingerprint(spark, scratch):
    path = "file://" + os.path.join(scratch, "table")
    spark.range(5).write.parquet(path)
    before = data_fingerprint(spark, path, "v1")
    assert before == data_fingerprint(spark, path, "v1") != data_fingerprint(spark, path, "v2")
    spark.range(5).write.mode("append").parquet(path)
    assert before != data_fingerprint(spark, path, "v1")
