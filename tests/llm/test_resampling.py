"""The draw of documents like a target, against a plain version over rows made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter

from netscope.llm import resampling
from tests.llm.test_corpus import SCHEMA, sample


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain_draw(documents, target):
    found = {i: features(t) for i, t in documents}
    s, t = Counter(b for f in found.values() for b in f), Counter(b for text in target for b in features(text))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    weights = {i: sum(gain[b] for b in f) for i, f in found.items()}
    noise = {i: math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32))) for i in found}
    scores = {i: weights[i] + noise[i] for i in found}
    able = sorted((-scores[i], i) for i, f in found.items() if len(f) >= 57)
    ranks = {i: k + 1 for k, (_, i) in enumerate(able[:len(able) * 20 // 100])}
    return {i: (len(f), weights[i], scores[i], ranks.get(i)) for i, f in found.items()}


def test_draw_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SLAB", 3)  # long texts are counted in many parts
    target = ["The thing and of anther", "ION est, red blue!", None, ""]
    documents = spark.createDataFrame([*sample(), (None, "no id", None, None, None, None)], SCHEMA).repartition(5)
    got = resampling.resampled(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()
    want = plain_draw([(r[0], r[1]) for r in sample()], target)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert sum(r.rank is not None for r in got) > 5


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, score string, rank string, place string"
    rows = [(1, "one two " * 10, "", "", "")] * 10
    none = spark.createDataFrame([], schema)
    got = resampling.resampled(spark.createDataFrame(rows, schema), none, percent=50).collect()
    assert sorted(r.rank or 0 for r in got) == [0] * 5 + [1, 2, 3, 4, 5] and len({r.score for r in got}) == 1
    assert resampling.resampled(none, none).count() == 0
