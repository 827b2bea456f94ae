"""The cleaning job's fitted statistics and its one-projection transform.

Fitting reads the kept rows (parsed price above zero) twice: once for value counts of the
review-score and clipped columns, from which the medians and clip bounds are read off (the
filled rating's bounds come from the same counts with its nulls moved onto its median), and
once for level counts of the categorical columns. Only these
statistics reach the driver, and the number of levels collected is capped. Applying them is a
single ``select`` over the rows, so the clean table is written in one pass.

The statistics are a plain JSON-serialisable object so that a later job (scoring a stream of
new rows, for example) applies exactly the fitted values instead of refitting.
"""

from __future__ import annotations

import datetime
import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import first_number, null_missing_tokens, parse_iso_date, parse_price
from staylens.operators.cleaning import drop_text_link_columns
from staylens.operators.quantiles import quantiles_from_counts

CATEGORICAL_COLUMNS = ("room_type", "neighbourhood_cleansed", "property_major", "host_is_superhost")
CLIPPED_COLUMNS = ("price", "accommodates", "review_scores_rating", "bathrooms")
REVIEW_SCORE_PATTERN = "review_scores"
TOP_PROPERTY_TYPES = 10
NO_REVIEW_DAYS = 9999
OTHER = "Other"


def review_score_columns(columns: list[str], pattern: str = REVIEW_SCORE_PATTERN) -> list[str]:
    return [c for c in columns if pattern in c]


def kept_rows(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Raw rows prepared for cleaning: missing tokens NULL, text and link columns dropped
    (except those in ``keep``), price parsed and above zero, bathrooms from its text."""
    df = null_missing_tokens(raw)
    carried = [c for c in keep if c in df.columns]
    df = drop_text_link_columns(df.withColumns({f"__keep_{c}": F.col(c) for c in carried}))
    df = df.withColumn("price", parse_price("price")).filter(F.col("price") > 0)
    if "bathrooms_text" in df.columns:
        df = df.withColumn("bathrooms", first_number("bathrooms_text")).drop("bathrooms_text")
    for c in carried:
        df = df.withColumnRenamed(f"__keep_{c}", c)
    return df


def clip(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (unlike least/greatest, which skip NULL)."""
    if lo is None or hi is None:
        return c
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c.cast("double"))


def one_hot_name(column: str, level: str) -> str:
    return f"{column}_{level}"


@dataclass
class CleaningState:
    """Statistics fitted on the kept rows; see module docstring."""

    as_of: str
    review_medians: dict = field(default_factory=dict)
    clip_bounds: dict = field(default_factory=dict)
    top_property_types: list = field(default_factory=list)
    levels: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "CleaningState":
        return CleaningState(**json.loads(text))

    def dummy_columns(self) -> list[tuple[str, str, str]]:
        """(source column, level, physical column name) of every dummy, in table order.

        Spark resolves column names without case, so a level differing from an earlier one
        only by case gets a '#<position>' suffix to keep the table writable.
        """
        out, seen = [], set()
        for column in CATEGORICAL_COLUMNS:
            for pos, level in enumerate(self.levels.get(column, [])[1:], start=2):
                name = one_hot_name(column, level)
                if name.lower() in seen:
                    name = f"{name}#{pos}"
                seen.add(name.lower())
                out.append((column, level, name))
        return out


def fit_cleaning(kept: DataFrame, as_of: datetime.date) -> CleaningState:
    """Fit review medians, clip bounds, top property types and one-hot levels on kept rows."""
    reviews = review_score_columns(kept.columns)
    clipped = [c for c in CLIPPED_COLUMNS if c in kept.columns]
    numeric = list(dict.fromkeys(reviews + clipped))
    long = kept.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v"))
        for c in numeric])).alias("kv")).select("kv.*")
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c")).cache()
    probs = {"m": 0.5, "lo": 0.01, "hi": 0.99}
    first = {r["column_name"]: r for r in quantiles_from_counts(
        counts.filter(F.col("v").isNotNull()), ["column_name"], "v", probs).collect()}
    medians = {c: (first[c]["m"] if c in first else None) for c in reviews}
    bounds = {c: ([first[c]["lo"], first[c]["hi"]] if c in first else None) for c in clipped}
    if "review_scores_rating" in clipped and medians.get("review_scores_rating") is not None:
        m = medians["review_scores_rating"]
        filled = (counts.filter(F.col("column_name") == "review_scores_rating")
                  .withColumn("v", F.coalesce(F.col("v"), F.lit(float(m))))
                  .groupBy("column_name", "v").agg(F.sum("c").alias("c")))
        r = quantiles_from_counts(filled, ["column_name"], "v", probs).first()
        bounds["review_scores_rating"] = [r["lo"], r["hi"]]
    total = counts.filter(F.col("column_name") == numeric[0]).agg(F.sum("c")).first()[0] if numeric else None
    counts.unpersist()
    n_rows = total if total is not None else kept.count()

    # only the levels that become columns are collected, and the few property types that are kept
    encoded = [c for c in ("room_type", "neighbourhood_cleansed", "host_is_superhost") if c in kept.columns]
    levels: dict[str, list] = {c: [] for c in encoded}
    if encoded:
        long = kept.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in encoded])).alias("kv")).select("kv.*")
        for r in long.filter(F.col("v").isNotNull()).distinct().collect():
            levels[r["k"]].append(r["v"])
    levels = {c: sorted(v) for c, v in levels.items()}
    top = []
    if "property_type" in kept.columns:
        ranked = (kept.filter(F.col("property_type").isNotNull()).groupBy("property_type").count()
                  .orderBy(F.desc("count"), "property_type").limit(TOP_PROPERTY_TYPES).collect())
        top = [r["property_type"] for r in ranked]
        covered = sum(r["count"] for r in ranked)
        levels["property_major"] = sorted(set(top) | ({OTHER} if n_rows > covered else set()))
    return CleaningState(as_of=as_of.isoformat(), review_medians=medians, clip_bounds=bounds,
                         top_property_types=top, levels=levels)


def apply_cleaning(kept: DataFrame, state: CleaningState, keep_source: bool = False) -> DataFrame:
    """The clean table: fills, recency, clips, ratio, property bucket and dummies, one select."""
    as_of = datetime.date.fromisoformat(state.as_of)
    cols: dict[str, Column] = {}
    for c in kept.columns:
        cols[c] = F.col(f"`{c}`")
    for c, m in state.review_medians.items():
        if m is not None:
            cols[c] = F.coalesce(F.col(f"`{c}`"), F.lit(float(m)))
    for c, b in state.clip_bounds.items():
        if c in cols and b is not None:
            cols[c] = clip(cols[c], b[0], b[1])
    if "last_review" in kept.columns:
        parsed = parse_iso_date("last_review")
        cols["last_review"] = parsed
        cols["no_review_flag"] = F.col("last_review").isNull().cast("int")
        cols["days_since_review"] = F.coalesce(F.datediff(F.lit(as_of), parsed),
                                               F.lit(NO_REVIEW_DAYS)).cast("double")
    if "price" in cols and "accommodates" in cols:
        acc = cols["accommodates"]
        cols["price_per_person"] = cols["price"] / F.when(acc == 0, F.lit(1.0)).otherwise(acc)
    if "property_type" in kept.columns:
        cols["property_major"] = F.when(F.col("property_type").isin(state.top_property_types),
                                        F.col("property_type")).otherwise(F.lit(OTHER))
    dummies = [(F.coalesce(cols[src] == F.lit(level), F.lit(False))).alias(name)
               for src, level, name in state.dummy_columns() if src in cols]
    encoded = set() if keep_source else set(CATEGORICAL_COLUMNS)
    plain = [v.alias(k) for k, v in cols.items() if k not in encoded]
    return kept.select(*plain, *dummies)


def clean_listings(raw: DataFrame, as_of: datetime.date, keep: tuple = (),
                   keep_source: bool = False) -> tuple[DataFrame, CleaningState]:
    """Fit on the kept rows of ``raw`` and return (clean table, fitted state)."""
    kept = kept_rows(raw, keep)
    state = fit_cleaning(kept, as_of)
    return apply_cleaning(kept, state, keep_source), state
