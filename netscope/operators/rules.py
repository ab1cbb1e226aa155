"""Configurable field-extraction rules.

A rule set is an ordered list of ``(name, pattern)``.  Applying it to a text
column adds one string column per rule: group 1 of the first match of the
pattern anywhere in the text (unanchored, case-sensitive, Java regex, so ``\\d``
and ``\\s`` are ASCII), null when there is no match.  Rule sets live in a table
(``rule_set, position, name, pattern``) so they can change without code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netscope.functions.text import first_group


@dataclass(frozen=True)
class Rule:
    name: str
    pattern: str


# The five packet rules for terse tcpdump lines, in output order:
# time of day, source endpoint, destination endpoint, TCP flags, length.
PACKET_RULES = (
    Rule("time", r"(\d{2}:\d{2}:\d{2}.\d+)\s"),
    Rule("source", r"\s([\d\.]+)\s>"),
    Rule("destination", r">\s([\d\.]+):"),
    Rule("flags", r"Flags \[([^\]]+)\]"),
    Rule("length", r"length\s(\d*)"),
)

# IP protocol number from a verbose header such as "proto TCP (6)".
PROTOCOL_RULE = Rule("protocol", r"proto[^\(]+\((\d{1,3})\)")

PACKET_FIELDS = tuple(r.name for r in PACKET_RULES)

NO_MATCH = "no match"
RESERVED_NAMES = ("errors",)
_NAME_PATTERN = r"^[a-z0-9_]+$"
# Escaped signs, quoted text and character classes, where a bracket opens no group.
_LITERALS = r"(?s)\\Q.*?(?:\\E|$)|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]"
_GROUP = r"\((?!\?)|\(\?<[A-Za-z]"


class InvalidRuleSet(ValueError):
    """Raised when a rule set cannot be loaded."""


def extract_fields(df: DataFrame, rules, col: str | Column = "value",
                   keep: list[str] | None = None) -> DataFrame:
    """Add one column per rule to ``df`` (or select ``keep`` plus the rules)."""
    text = F.col(col) if isinstance(col, str) else col
    fields = [first_group(text, r.pattern).alias(r.name) for r in rules]
    if keep is None:
        return df.select("*", *fields)
    return df.select(*keep, *fields)


def errors_column(names) -> Column:
    """``errors``: one ``{name: 'no match'}`` map per null field, in rule order.

    Never null; an empty array when every field matched.
    """
    entries = [
        F.when(F.col(n).isNull(), F.create_map(F.lit(n), F.lit(NO_MATCH)))
        for n in names
    ]
    return F.array_compact(F.array(*entries))


def validate_rules(rule_sets: DataFrame) -> DataFrame:
    """Every invalid rule of every set: ``rule_set, position, name, reason``.

    The reason is the first that applies: bad pattern, no group, reserved name,
    bad name, duplicate name (already used at a lower position in the same set).
    Patterns are compiled by the regex engine that will run them.
    """
    rules = rule_sets.select("rule_set", "position", "name", "pattern").distinct()
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("pattern"))
    first = F.min("position").over(Window.partitionBy("rule_set", "name"))
    reason = (F.when(compiled.isNull(), "bad pattern")
              .when(~F.regexp_replace("pattern", _LITERALS, "").rlike(_GROUP), "no group")
              .when(F.col("name").isin(*RESERVED_NAMES), "reserved name")
              .when(F.col("name").isNull() | ~F.col("name").rlike(_NAME_PATTERN), "bad name")
              .when(first < F.col("position"), "duplicate name"))
    return rules.select("rule_set", "position", "name", reason.alias("reason")).where(F.col("reason").isNotNull())


def load_rule_set(rule_sets: DataFrame, rule_set: str) -> tuple[Rule, ...]:
    """The rules of one set in position order; raises if any rule is invalid."""
    own = rule_sets.where(F.col("rule_set") == rule_set)
    rows = own.select("position", "name", "pattern").distinct().orderBy("position").collect()
    if not rows:
        raise InvalidRuleSet(f"rule set {rule_set!r} is empty or missing")
    bad = validate_rules(own).orderBy("position").collect()
    if bad:
        detail = ", ".join(f"{r.position}:{r.name!r} {r.reason}" for r in bad)
        raise InvalidRuleSet(f"rule set {rule_set!r} has invalid rules: {detail}")
    return tuple(Rule(r.name, r.pattern) for r in rows)
