"""Which clean-table columns are the label, model features, or excluded and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

LABEL = "price"
KEY = "id"
IDENTIFIERS = ("host_id", "scrape_id")


def column_roles(df: DataFrame, label: str = LABEL, key: str = KEY,
                 identifiers: tuple = IDENTIFIERS) -> dict[str, str]:
    """Role of each column, first matching rule wins. One aggregate finds all-null columns."""
    candidates = [f.name for f in df.schema.fields
                  if isinstance(f.dataType, (NumericType, BooleanType))]
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(candidates)]).first() \
        if candidates else None
    non_null = {c: counts[f"c{i}"] for i, c in enumerate(candidates)} if counts else {}
    roles = {}
    for f in df.schema.fields:
        c = f.name
        if c == label:
            role = "label"
        elif c == key:
            role = "key"
        elif c in identifiers:
            role = "identifier"
        elif label in c.lower():
            role = "leak"
        elif not isinstance(f.dataType, (NumericType, BooleanType)):
            role = "non_numeric"
        elif non_null.get(c, 0) == 0:
            role = "all_null"
        else:
            role = "feature"
        roles[c] = role
    return roles


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c, r in column_roles(df).items() if r == "feature"]
