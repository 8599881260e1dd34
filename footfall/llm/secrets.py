"""Find and mask credentials in whole texts, with Spark's own functions.

Three kinds follow fixed patterns: values assigned to a telling name, access
key ids and long hexadecimal strings. The fourth is statistical: a window
slides over every long string of key-like characters, and the Shannon entropy
of the characters inside, kept up to date by counting one character in and one
out, tells random keys from names and numbers. Each character class has its own
bound, and strings that match an allow-list are let off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Long strings of key characters that hold a digit or letters of both cases.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?![a-z+/_=-]++(?![A-Z0-9]))(?![A-Z+/_=-]++(?![a-z0-9]))[A-Za-z0-9+/_=-]{20,}"
# A word in lower case or with a capital, or several run together as in camelCase.
WORD = r"[A-Z]?[a-z]*+(?:(?:[A-Z][a-z])?[A-Z][a-z]{2,}+)*+"
# UUIDs, dates with times, numbers, and paths or names made of words and numbers in any order.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[0-9+/_=-]+$",
    rf"^[+/_=-]*+(?:[0-9]*+(?:{WORD}|[A-Z]++)[0-9]*+(?:[+/_=-]++|$))++$",
)
WINDOW = 20
# Bits per character that the best window of a random string reaches, by class.
HEX_BITS, LETTER_BITS, KEY_BITS = 3.0, 3.7, 3.8
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
_FIRST = 43  # code of '+', the lowest key character; 'z' is 122


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0, value_length: int = 0) -> Column:
    """Spans of all matches, from the lengths of the matches and of the text between them."""
    regex = F.lit(pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.char_length).alias("long"),
        F.regexp_extract_all(text, regex, F.lit(value_group)).alias("value"),
    )
    none = F.array().cast(SPANS)
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["long"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPANS).alias("spans"))

    spans = F.aggregate(found, begin, step, lambda s: s["spans"])
    spans = F.filter(spans, lambda s: F.char_length(s["value"]) >= value_length)
    return F.when(text.rlike(pattern), spans).otherwise(none)


def highest_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``WINDOW`` neighbouring characters."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST)
    weigh = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)  # of a character seen n times
    zero = F.struct(F.array_repeat(F.lit(0), 80).alias("counts"), F.lit(0.0).alias("weight"), F.lit(float("inf")).alias("least"), F.lit(0).alias("i"))

    def step(s: Column, x: Column) -> Column:
        enters, leaves = x, F.when(s["i"] >= WINDOW, F.get(codes, s["i"] - WINDOW)).otherwise(-1)
        same = enters == leaves
        gone = F.get(s["counts"], F.greatest(leaves, F.lit(0)))
        here = F.get(s["counts"], enters)
        weight = s["weight"] + F.when(same, 0.0).otherwise(weigh(here + 1) - weigh(here) + F.when(leaves >= 0, weigh(gone - 1) - weigh(gone)).otherwise(0.0))
        counts = F.transform(s["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
        least = F.when(s["i"] >= WINDOW - 1, F.least(s["least"], weight)).otherwise(s["least"])
        return F.struct(counts.alias("counts"), weight.alias("weight"), least.alias("least"), (s["i"] + 1).alias("i"))

    return F.log2(F.lit(WINDOW)) - F.aggregate(codes, zero, step, lambda s: s["least"]) / WINDOW


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with as many spaces in place of every span; all else keeps its place."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        start, end = F.greatest(s["at"], x["start"]), F.greatest(s["at"], x["end"])
        return F.struct(end.alias("at"), F.concat(s["out"], F.substr(text, s["at"] + 1, start - s["at"]), F.repeat(F.lit(" "), end - start)).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))).otherwise(text)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``secrets``, the spans found in the whole text.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``,
    an index into ``KINDS``; spans are sorted by start, then kind. What a fixed
    pattern covers is not reported again for its entropy, only what it leaves of a
    string. Null and
    empty texts have no spans. A column named ``secrets`` is replaced.
    """
    text = F.coalesce(text_col, F.lit(""))
    own = [c for c in docs.columns if c != "secrets"]
    base = F.concat(_spans(text, ASSIGN, "assign", 2, 8), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    rows = docs.select(F.struct(*own).alias("kept"), text.alias("whole"), base.alias("base"))
    rows = rows.select("kept", "base", _blanked(F.col("whole"), F.array_sort("base")).alias("open"))
    rows = rows.select("kept", "base", _spans(F.col("open"), CANDIDATE, "entropy").alias("candidates"))

    def random_key(s: Column) -> Column:
        value = s["value"]
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | value.rlike(pattern)
        bound = F.when(value.rlike("^[0-9A-Fa-f]+$"), HEX_BITS).when(value.rlike("^[^0-9]+$"), LETTER_BITS).otherwise(KEY_BITS)
        return F.when(allowed, False).otherwise(highest_entropy(value) >= bound)

    added = F.when(F.size("candidates") > 0, F.filter("candidates", random_key)).otherwise(F.col("candidates"))
    spans = F.array_sort(F.transform(F.concat("base", added), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return rows.select("kept.*", spans.alias("secrets"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def masked_text(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans get one."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        between = F.when(x["start"] >= s["at"], F.concat(F.substr(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["out"], between).alias("out"))

    whole = F.aggregate(spans, begin, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
