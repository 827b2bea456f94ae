"""Find personal data in text: patterns propose spans, checksums confirm them, context scores them.

Everything is built from Spark's own string and array functions. Spans are counted in code points,
end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.storage import table

# Each pattern starts only where a longest candidate can start (look-behind, or the end of the
# previous match), and never gives characters back, so long runs cost time in proportion to length.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
         r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# 16 to 19 digits, single spaces or dashes between them, not part of a longer chain of digits
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# characters of an international account number, by its country
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}
# exactly as many characters as the country has, so that words after the number don't join it
IBAN = r"(?<![A-Za-z0-9])(?:" + "|".join(
    rf"(?:{'|'.join(c for c, n in IBAN_LENGTHS.items() if n == length)})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length in sorted(set(IBAN_LENGTHS.values()))) + r")(?![A-Za-z0-9])"

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
BASE_KINDS = ("email", "ip", "card", "phone")

# kind: (pattern, cheap test that a match needs, score without context, words that raise the score)
KINDS = {
    "email": (EMAIL, "@", 0.9, "mail|contact|write"),
    "ip": (IP, r"[0-9]\.[0-9]", 0.6, "ip|address|server|host|login"),
    "card": (CARD, r"[0-9](?:[ -]?[0-9]){15}", 0.7, "card|visa|credit|debit|payment"),
    "phone": (PHONE, r"\+[0-9]", 0.7, "phone|call|tel|mobile|fax"),
    "iban": (IBAN, r"[A-Z]{2}[0-9]{2}", 0.8, "iban|account|bank|transfer"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.1
#: matches whose spans are collected at once; appending to one array would copy it for every match
SLICE = 512
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Remainder of an account number by 97: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c)))


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind, in order of their start."""
    pattern, needed, score, context = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def locate(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        # at most one confirmed span is added; what stood before it is the text between matches
        near = F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{context})")
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        (F.lit(score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score"))
        return F.struct(end.alias("at"), F.when(_confirmed(kind, pair["value"]), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.coalesce(F.lit(None).cast(SPANS), F.array().cast(SPANS))
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def in_slices(pairs: Column) -> Column:
        def collect(done: Column, number: Column) -> Column:
            start = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans"))
            return F.concat(done, F.array(F.aggregate(F.slice(pairs, number * SLICE + 1, F.lit(SLICE)), start, locate)))
        numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(pairs), F.lit(1)) - 1) / SLICE).cast("int"))
        first = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
        return F.aggregate(numbers, first, collect, lambda done: F.flatten(done["spans"]))
    # a lambda's argument is evaluated once, an expression inside it for every slice
    spans = F.transform(F.array(pairs), in_slices)[0]
    test = F.contains(text, F.lit(needed)) if needed == "@" else text.rlike(needed)
    return F.when(test, spans).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``<kind>_spans`` for each kind: arrays of kind, start, end and score.

    A match that fails its check is dropped. A null or empty text has no spans. Columns of ``docs``
    with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({f"{kind}_spans": _matches(whole, kind) for kind in KINDS})


def _listed(spans: Column, *more: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"], *[s[m] for m in more])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the base kinds and all spans.

    ``spans`` lists kind:start:end by kind, then start; ``scored_spans`` adds each span's score.
    """
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base, every = (F.concat(*[F.col(f"{k}_spans") for k in kinds]) for kinds in (BASE_KINDS, KINDS))
    return found.select(
        "doc_id", *[F.size(f"{k}_spans").cast("long").alias(f"n_{k}") for k in (*BASE_KINDS, "iban")],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(every).alias("spans"),
        _listed(every, "score").alias("scored_spans"))
