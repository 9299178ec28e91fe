"""Find and mask personal data in texts, with Spark's own functions alone.

Regular expressions propose spans.  Value checks confirm them: Luhn's checksum
for payment cards, the remainder by 97 for bank accounts, ranges for addresses.
Words close before or after a span raise its score, and kinds that are often
something else are only reported when such a word is near.  Spans of a kind that
follow each other closely are a list, and a word near one counts for them all.

The patterns use possessive repeats and never start inside a run they have
passed over, so the time they take grows with the text's length and no faster.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.packing import carried, packed, unpacked
from skein.operators.common import derive_once

#: Characters before and after a span in which context words count, and most characters between two spans of a list.
NEAR = 40
#: Score from which a span of a kind that needs context is reported.
ENOUGH = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _count_between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(low, high)


def _remainder_is_one(match: Column) -> Column:
    """The check of international bank account numbers: letters count as 10 to 35, the first four characters come last."""
    plain = F.regexp_replace(match, "[^A-Z0-9]", "")
    moved = F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), "")
    add = lambda rest, c: F.when(c.rlike("^[0-9]$"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``gate`` is a cheap test that texts without it fail."""

    name: str
    pattern: str
    gate: str
    valid: Callable[[Column], Column]
    score: float
    context: str


#: Length of bank account numbers by country.  It tells where one that is written in groups ends.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_GROUPED = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:[ \u00a0]?[A-Z0-9]){{{length - 4}}}" for length, names in _IBAN_LENGTHS.items())

_NAME, _PART = "[A-Za-z0-9._%+-]", r"\.[0-9]++"
#: The first four are reported whatever their score.
KINDS = (
    Kind("email", rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", rf"(?<![0-9])[0-9]++{_PART}{_PART}{_PART}", "[0-9]", lambda m: m.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)(\.|$)){4}$"), 0.6, "ip|address|host|server"),
    Kind("card", "(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+", "[0-9]", lambda m: _count_between(14, 19)(m) & F.call_function("luhn_check", _digits(m)), 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _count_between(10, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", f"(?<![A-Za-z0-9])(?:{_GROUPED}|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}})(?![A-Za-z0-9])", "[A-Z][0-9]", _remainder_is_one, 0.9, "iban|account|bank"),
    Kind("social", "(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "[0-9]-[0-9]", lambda m: F.lit(True), 0.3, "ssn|social|security"),
)
BASE = 4


def with_personal_data(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``found``: kind, start, end (in characters, end exclusive) and score of each span, in order.

    Spans of different kinds may overlap.  A null or empty text has none.  A
    column of ``docs`` named ``found`` is replaced; ``keep`` names the columns
    to return, all by default.
    """
    kept = [c for c in docs.columns if c != "found" and (keep is None or c in keep)]
    docs, text = docs.select(*packed(kept), F.col(f"`{text_column}`").cast("string").alias("text")), F.col("text")
    named = lambda k, part: F.lower(part).rlike(rf"\b({k.context})")
    matches, none = {}, F.array().cast("array<string>")
    for k in KINDS:
        has = text.rlike(k.gate)
        # Splitting at the matches gives the text between them, and so their places.
        between = F.transform(F.split(text, k.pattern, -1), lambda p: F.struct(F.length(p).alias("gap"), named(k, F.substring(p, -NEAR, NEAR)).alias("before"), named(k, F.substring(p, 1, NEAR)).alias("after")))
        matches[f"_{k.name}"] = F.when(has, F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(none)
        matches[f"_{k.name}_between"] = F.when(has, between)
    rows = derive_once(docs, carried(kept), matches)
    # Places are sums over all earlier matches; sums of 256 at a time keep texts with very many quick.
    steps = {f"_{k.name}_step": F.expr(f"zip_with(slice(_{k.name}_between, 1, size(_{k.name})), _{k.name}, (p, m) -> p.gap + char_length(m))") for k in KINDS}
    # One digit for each match, 1 if a context word is near, and a space before each list; then each list's answer for all of its matches.
    digits = "array_join(transform(_{0}, (m, i) -> concat(if(_{0}_between[i].gap > {1}, ' ', ''), if(_{0}_between[i].before or _{0}_between[i + 1].after, '1', '0'))), '')"
    steps |= {f"_{k.name}_near": F.expr(f"flatten(transform(split({digits.format(k.name, NEAR)}, ' '), x -> array_repeat(contains(x, '1'), char_length(x))))") for k in KINDS}
    rows = derive_once(rows, [*carried(kept), *matches], steps)
    total = "aggregate({}, 0, (a, x) -> a + x)"
    sums = {f"_{k.name}_sum": F.expr(f"transform(sequence(0, size(_{k.name}) div 256), b -> {total.format(f'slice(_{k.name}_step, b * 256 + 1, 256)')})") for k in KINDS}
    rows = derive_once(rows, [*carried(kept), *matches, *steps], sums)
    spans = []
    for order, k in enumerate(KINDS):
        before = f"{total.format(f'slice(_{k.name}_sum, 1, i div 256)')} + {total.format(f'slice(_{k.name}_step, (i div 256) * 256 + 1, i % 256)')}"
        placed = F.expr(f"transform(_{k.name}, (x, i) -> struct({before} + _{k.name}_between[i].gap as start, x as match, _{k.name}_near[i] as near))")
        spans.append((order, k, placed))
    found = F.flatten(F.array(*[_confirmed(order, k, placed) for order, k, placed in spans]))
    in_order = F.transform(F.array_sort(found), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return derive_once(rows, carried(kept), {"found": in_order}).select(*unpacked(kept), "found")


def _confirmed(order: int, kind: Kind, placed: Column) -> Column:
    """The proposed spans that pass the kind's check and score high enough."""
    valid = F.filter(placed, lambda s: kind.valid(s["match"]))
    score = lambda s: F.when(s["near"], F.least(F.lit(1.0), F.lit(kind.score + 0.3))).otherwise(F.lit(kind.score))
    spans = F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), (s["start"] + F.length(s["match"])).alias("end"), F.lit(kind.name).alias("kind"), score(s).alias("score")))
    return spans if order < BASE else F.filter(spans, lambda s: s["score"] >= ENOUGH)


def masked(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, like ``<email>``; overlapping spans become one."""
    others = [c for c in docs.columns if c != text_column]
    join = """aggregate(found, cast(array() as array<struct<kind: string, start: int, end: int>>), (a, s) ->
        if(size(a) > 0 and s.start < a[size(a) - 1].end,
           concat(slice(a, 1, size(a) - 1), array(named_struct('kind', a[size(a) - 1].kind, 'start', a[size(a) - 1].start, 'end', greatest(a[size(a) - 1].end, s.end)))),
           concat(a, array(named_struct('kind', s.kind, 'start', s.start, 'end', s.end)))))"""
    rows = with_personal_data(docs.select(*packed(others), F.col(f"`{text_column}`").cast("string").alias("text")))
    rows = derive_once(rows, [*carried(others), "text"], {"spans": F.expr(join)})
    begin = F.expr("transform(spans, (s, i) -> if(i = 0, 0, spans[i - 1].end))")
    pieces = F.zip_with("spans", begin, lambda s, b: F.concat(F.substring("text", b + 1, s["start"] - b), F.lit("<"), s["kind"], F.lit(">")))
    rest = F.substring("text", F.element_at("spans", -1)["end"] + 1, F.length("text"))
    text = F.when(F.size("spans") > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(F.col("text"))
    own = dict(zip(others, unpacked(others)))
    return rows.select(*(own.get(c, text.alias(c)) for c in docs.columns))


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = with_personal_data(docs, keep=["doc_id"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    names = [k.name for k in KINDS[:BASE]]
    return found.select("doc_id", *[count(k) for k in names], F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(names))), 256).alias("base_sha256"), listed("found").alias("spans"))
