"""Clean a raw listing scrape: ``python -m staylens.jobs.preprocess --raw IN --out OUT``.

Writes ``OUT/table`` (the clean table, all columns, Parquet), ``OUT/state`` (the fitted
statistics as JSON) and ``OUT/quarantine`` (rows whose price text is present but not a number,
with that text).
"""

from __future__ import annotations

import argparse
import datetime
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from staylens.jobs.common import read_raw, session
from staylens.operators.cleaning import typed_listings
from staylens.operators.features import CleaningState
from staylens.plans.artifacts import DEFAULT_AS_OF, write_clean_table


def run(spark: SparkSession, raw_path: str, out: str,
        as_of: datetime.date = DEFAULT_AS_OF) -> CleaningState:
    raw = read_raw(spark, raw_path)
    _typed, quarantine = typed_listings(raw)
    quarantine.select("id", "scrape_id", F.col("price_text")).write.mode("errorifexists") \
        .parquet(os.path.join(out, "quarantine"))
    return write_clean_table(spark, raw, out, as_of)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--raw", required=True, help="raw scrape (Parquet, or CSV ending in .csv)")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat(), help="date for review recency")
    args = ap.parse_args(argv)
    spark = session("staylens-preprocess")
    state = run(spark, args.raw, args.out, datetime.date.fromisoformat(args.as_of))
    print(f"clean table written to {args.out}; {len(state.dummy_columns())} dummy columns")


if __name__ == "__main__":
    main()
