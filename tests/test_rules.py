"""Rule-set validation and loading, on rule tables made up for the tests."""

import pytest

from netscope.operators import rules


def rule_table(spark, rows):
    return spark.createDataFrame(rows, "rule_set string, position int, name string, pattern string")


def test_validate_reasons(spark):
    rows = [("b", 1, "time", r"\d{2}:\d{2}"), ("b", 2, "source", r"IP (\S+) >"), ("b", 3, "source", r"(x)"),
            ("b", 4, "errors", r"(ERR\w*)"), ("b", 5, "window", r"win ([0-9]+"), ("b", 6, " Length ", r"length (\d+)"),
            ("ok", 1, "a_1", r"(a)")]
    got = {(r.rule_set, r.position): r.reason for r in rules.validate_rules(rule_table(spark, rows)).collect()}
    assert got == {("b", 1): "no group", ("b", 3): "duplicate name", ("b", 4): "reserved name",
                   ("b", 5): "bad pattern", ("b", 6): "bad name"}


def test_load_rule_set(spark):
    table = rule_table(spark, [("s", 2, "b", r"(b+)"), ("s", 1, "a", r"(a+)"), ("s", 1, "a", r"(a+)"),
                               ("bad", 1, "x", r"x")])
    assert [r.name for r in rules.load_rule_set(table, "s")] == ["a", "b"]
    with pytest.raises(rules.InvalidRuleSet):
        rules.load_rule_set(table, "bad")
    with pytest.raises(rules.InvalidRuleSet):
        rules.load_rule_set(table, "missing")


def test_large_rule_sets_are_checked_whole(spark):
    rows = [("many", i, f"n{i}", r"[(] \(x") for i in range(1500)] + [("named", 1, "a", r"\Q(\E(?<year>\d+)")]
    bad = rules.validate_rules(rule_table(spark, rows))
    assert bad.groupBy("rule_set", "reason").count().collect() == [("many", "no group", 1500)]
