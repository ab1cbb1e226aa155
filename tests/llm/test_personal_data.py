"""Personal data against plain regular expressions, on texts and numbers made up for the tests."""

import random
import re
import time

from netscope.llm import personal_data

PARTS = ["ann@mail.example", "a.b@c", "@", "x@y.z.", "10.0.0.3", "1.2.3.4.5", "300.1.1.1", "1.2.3", "4111 1111 1111 1111", "4111111111111112",
         "5500-0000-0000-0004", "+1 (555) 010-9999", "+12", "+49 30 1234567", "é", "𝄞", "\n", " ", "-", ".", "card", "7"]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def base_spans(text):
    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, holds)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if holds(m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_kinds_equal_plain_patterns(spark):
    rnd = random.Random(2)
    texts = ["".join(rnd.choice(PARTS) + rnd.choice(["", " ", " "]) for _ in range(rnd.randrange(40))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(rows).collect():
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in personal_data.BASE_KINDS] == base_spans(texts[row.doc_id])
    for row in personal_data.find_personal_data(rows).join(personal_data.masked(rows).withColumnRenamed("text", "masked"), "doc_id").collect():
        want, at = "", 0
        for s in row.spans:
            if s.start >= at:
                want, at = want + row.text[at:s.start] + f"<{s.kind}>", s.end
        assert row.masked == want + row.text[at:]


def test_time_grows_with_the_addresses(spark):
    def seconds(n):
        rows = spark.createDataFrame([(1, "a@b.cd " * n)], "doc_id long, text string")
        begun = time.time()
        assert personal_data.find_personal_data(rows).selectExpr("size(spans)").first()[0] == n
        return time.time() - begun

    seconds(1000)
    assert seconds(100_000) < 60
