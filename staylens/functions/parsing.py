"""Parsing of the scrape's text fields into typed values, all as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text values that mean "missing" when a CSV export is read (the default NA list of the pandas
# CSV reader, which produced the scrape files). They are compared exactly, case included.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn the missing-value tokens into NULL in every (or the given) string column.

    One projection; non-string columns and other text pass through unchanged.
    """
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    targets = strings if columns is None else strings & set(columns)
    tokens = list(MISSING_TOKENS)
    return df.select([
        F.when(F.col(f"`{c}`").isin(tokens), F.lit(None).cast("string"))
        .otherwise(F.col(f"`{c}`")).alias(c) if c in targets else F.col(f"`{c}`")
        for c in df.columns
    ])


def strip_price_text(c: Column | str) -> Column:
    """Remove every '$' and ',' from a price text."""
    return F.regexp_replace(_col(c), r"[$,]", "")


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is digits with an optional '.' and more digits."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_price(c: Column | str, strict: bool = False) -> Column:
    """Currency text such as '$1,234.00' as a double; NULL when what remains is not a number.

    With ``strict`` a present value that is not a number fails the query instead (for inputs
    that must be clean); NULL and the text 'nan' still give NULL.
    """
    col = _col(c)
    stripped = strip_price_text(col)
    if strict:
        return F.when(col.isNull() | (col == "nan"), F.lit(None).cast("double")).when(
            is_decimal_text(stripped), stripped.cast("double")).otherwise(
            F.raise_error(F.concat(F.lit("price is not a number: "), col)).cast("double"))
    return F.when(is_decimal_text(stripped), stripped.cast("double"))


def parse_numeric_price(c: Column | str) -> Column:
    """A typed price column with NaN turned into NULL, other values unchanged."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def price_status(c: Column | str) -> Column:
    """Classify a price text: 'missing', 'unparseable', 'not_positive' or 'ok'."""
    col = _col(c)
    value = parse_price(col)
    return (F.when(col.isNull() | (col == "nan"), F.lit("missing"))
            .when(value.isNull(), F.lit("unparseable"))
            .when(value <= 0, F.lit("not_positive"))
            .otherwise(F.lit("ok")))


def parse_iso_date(c: Column | str, strict: bool = False) -> Column:
    """A 'yyyy-MM-dd' text as a date; NULL for NULL, another layout or an invalid day.

    With ``strict`` any present text that is not such a date fails the query instead.
    """
    col = _col(c)
    if strict:
        parsed = F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))
        return F.when(col.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), col)).cast("date"))
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def month_name(d: Column | str) -> Column:
    """English month name of a date ('January' ... 'December')."""
    return F.date_format(_col(d), "MMMM")


def first_number(c: Column | str) -> Column:
    """The first run of ASCII digits, optionally with '.' and more digits, as a double."""
    return F.regexp_extract(_col(c), r"([0-9]+\.?[0-9]*)", 1).try_cast("double")
