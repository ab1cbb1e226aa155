"""Personal data in texts: proposed by patterns, confirmed by checksums, scored by context.

Each kind has a pattern that proposes spans, a validator that confirms them
(Luhn for cards, the remainder modulo 97 for bank accounts, ranges and digit
counts for the rest), and words that make the kind more likely when they stand
just before a span.  A span is reported when its score reaches ``MIN_SCORE``.
Everything is built-in Spark expressions over one scan, without a shuffle.

Patterns use possessive repeats, so that runs of any length are read once and
without recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netscope.llm.text import whole_texts

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _byte_parts(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _card(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))


def _mod_97(value: Column) -> Column:
    """The check of international bank account numbers: letters count as 10 to 35."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    number = lambda sign: F.when(sign >= "A", F.ascii(sign) - 55).otherwise(F.ascii(sign) - 48)
    rest = F.aggregate(F.split(moved, "(?!$)"), F.lit(0), lambda acc, sign: (
        acc * F.when(sign >= "A", 100).otherwise(10) + number(sign)) % 97)
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.  ``present`` is a cheap test for texts that may hold it."""

    name: str
    pattern: str
    present: Callable[[Column], Column]
    confirm: Callable[[Column], Column]
    score: float
    context: str


# A pattern that starts with a repeated class begins at the start of such a run,
# or where the match before it ended.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: F.contains(t, F.lit("@")), lambda v: F.lit(True), 0.6, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda t: F.lit(True), _byte_parts, 0.5, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13,}+",
         lambda t: F.lit(True), _card, 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda t: F.contains(t, F.lit("+")), lambda v: F.length(_digits(v)).between(10, 15), 0.5, "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda t: F.lit(True), _mod_97, 0.6, "iban|account|bank"),
    # Without a country code only the words around a number tell that it is a phone's.
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
         lambda t: F.lit(True), lambda v: F.lit(True), 0.3, "phone|tel|call|mobile|fax"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(matches: Column) -> Column:
    """The confirmed ones of ``matches`` as spans, with their positions in the text.

    Each step of an aggregation copies what has been gathered so far.  So the
    matches are placed within blocks of about the square root of their number,
    and the blocks are moved to where they start.
    """
    block = F.ceil(F.sqrt(F.size(matches)) / 2).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(matches), block), lambda i: F.slice(matches, i, block))

    def add(acc: Column, match: Column) -> Column:
        start = acc["at"] + match["gap"]
        end = start + match["size"]
        span = F.struct(start.alias("start"), match["rank"].alias("rank"), match["kind"].alias("kind"), end.alias("end"), match["score"].alias("score"))
        return F.struct(end.alias("at"), F.when(match["found"], F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    within = F.transform(blocks, lambda own: F.aggregate(own, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), add))
    follow = lambda starts, own: F.concat(starts, F.array(F.element_at(starts, -1) + own["at"]))
    move = lambda own, by: F.transform(own["spans"], lambda s: F.struct(
        (s["start"] + by).alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), (s["end"] + by).alias("end"), s["score"].alias("score")))
    return _named(within, lambda parts: F.flatten(F.zip_with(
        parts, F.slice(F.aggregate(parts, F.array(F.lit(0)), follow), 1, F.size(parts)), move)))


def _spans(text: Column, values: Column, kind: Kind, rank: int) -> Column:
    """The confirmed spans of one kind: what lies between the matches gives their positions."""
    def match(value: Column, between: Column) -> Column:
        near = F.lower(F.right(between, F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.length(between).alias("gap"), F.length(value).alias("size"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        score.alias("score"), (kind.confirm(value) & (score >= MIN_SCORE)).alias("found"))

    matches = F.zip_with(values, F.slice(F.split(text, kind.pattern, -1), 1, F.size(values)), match)
    return F.when(F.size(values) > 0, _named(matches, _placed)).otherwise(F.array().cast(SPAN))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` for every document: what was found, in the order of the text.

    ``spans`` holds structs of ``start`` and ``end`` (characters, end exclusive),
    ``kind``, its ``rank`` among the kinds and the ``score``.  Matches of one kind
    don't overlap; different kinds may.  Empty and null texts have no spans.
    """
    found = whole_texts(documents)
    for kind in KINDS:
        found = found.withColumn(f"_{kind.name}", F.when(
            kind.present(F.col("text")), F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")))
    spans = [_spans(F.col("text"), F.col(f"_{kind.name}"), kind, i) for i, kind in enumerate(KINDS)]
    return found.select("doc_id", "text", F.array_sort(F.concat(*spans)).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` with every span replaced by its kind in angle brackets.

    Of overlapping spans, the one that starts first is masked.
    """
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("done"))

    def put(text: Column) -> Callable[[Column, Column], Column]:
        return lambda acc, s: F.when(s["start"] + 1 >= acc["at"], F.struct(
            (s["end"] + 1).alias("at"),
            F.concat(acc["done"], F.substr(text, acc["at"], s["start"] + 1 - acc["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("done"),
        )).otherwise(acc)

    text = F.col("text")
    return find_personal_data(documents).select("doc_id", F.aggregate(
        "spans", start, put(text), lambda acc: F.concat(acc["done"], F.substr(text, acc["at"]))).alias("text"))
