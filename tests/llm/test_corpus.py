"""The corpus operators against brute force, round trips and libraries, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from netscope.llm import bpe, exact_dedup, language_id, mixing, near_dedup, nearest, personal_data, suffix_dedup, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORDS = "the thing and of anther ion est red blue über été niño".split()


def sample(seed=1, n=60):
    """Made-up documents with copies, near copies, shared passages, long, empty and null texts, and a column that clashes."""
    rnd = random.Random(seed)
    texts = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randrange(5, 120))) for _ in range(n)]
    passage = texts[0][:90]
    texts += [texts[1], texts[1].replace(" ", "\n "), texts[2] + " more", passage + " " + texts[3], None, None, "", " ", "one",
              "word " * 9000, "<|endoftext|> x", "a" * 3000, "12 345\t6.7"]
    return [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([*sample(), (None, "no id", None, None, None, None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_by_id():
    return {r[0]: r[1] or "" for r in sample()}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups(documents, weak):
    # A fingerprint that is the same for all texts of one length forces the comparison to tell them apart.
    change = (lambda prints: prints.selectExpr("doc_id", "text_sha256", "0L n_bytes", "n_bytes % 7 fingerprint")) if weak else None
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(documents, change).collect()}
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts_by_id().items()}
    for i, t in plain.items():
        group = [j for j in plain if plain[j] == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(group), len(group), i == min(group))
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_texts_that_share_an_id_or_have_none_stay(spark):
    rows = [(1, "copied text"), (2, "copied  text"), (2, "only here"), (3, "one"), (3, "another"), (3, "another"),
            (None, "copied text"), (None, "no id"), (None, "no  id"), (None, "no id either")]
    left = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, " ".join(r.text.split())) for r in left) == [
        (0, "no id"), (0, "no id either"), (1, "copied text"), (2, "only here"), (3, "another"), (3, "one")]


def test_fingerprints_compose():
    parts = [b"some text", b" and more " * 300]
    both = exact_dedup.fingerprints(np.frombuffer(b"".join(parts), np.uint8), np.array([0, 3009]))[0]
    a, b = (int(exact_dedup.fingerprints(np.frombuffer(p, np.uint8), np.array([0, len(p)]))[0]) for p in parts)
    joined = [exact_dedup.combine(a >> 31 if w == 0 else a & 0x7FFFFFFF, 9, b >> 31 if w == 0 else b & 0x7FFFFFFF, w) for w in (0, 1)]
    assert joined[0] << 31 | joined[1] == both


def test_near_groups_match_brute_force(documents):
    sets = {}
    for i, t in texts_by_id().items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in near_dedup.near_duplicate_groups(documents).collect()}
    assert got == {i: (group[i], len(sets[i])) for i in sets}


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(30)]
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_repeated_passages_match_brute_force(documents):
    got = {r.doc_id: r for r in suffix_dedup.without_repeated_passages(documents).collect()}
    seen = set()
    for i, t in sorted(texts_by_id().items()):
        data = t.encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + d for k, w in enumerate(own) if w in seen for d in range(50)}
        seen.update(own)
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), len(gone))


def test_suffix_arrays():
    rnd = random.Random(4)
    for n, signs in ((1, 1), (40, 1), (300, 2), (500, 90)):
        text = [rnd.randrange(signs) for _ in range(n)]
        assert suffix_dedup.suffix_array(np.array(text)).tolist() == sorted(range(n), key=lambda i: text[i:])


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and the account have valid checks.
    text = "écrire à ann@mail.example, host 10.0.0.300 or 10.0.0.3; card 4111 1111 1111 1111, not 4111 1111 1111 1112; " \
           "+1 (555) 010-9999; account GB82 WEST 1234 5698 7654 32; call 555-010-9999 but code 555-010-9998"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.end]) for s in row[0].spans] == [
        ("email", "ann@mail.example"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "555-010-9999")]
    assert row[1].spans == []
    masked = personal_data.masked(spark.createDataFrame([(1, "to a@b.c and d@e.f!")], "doc_id long, text string")).first()
    assert masked.text == "to <email> and <email>!"


def test_mix_reaches_targets_and_keeps_words(documents):
    mix = mixing.plan_mix(documents, mixing.weights_in_turn, block_words=16, shard_slots=100)
    sizes = {r.doc_id: r for r in mix.documents.collect()}
    taken = {}
    for r in mix.pieces.collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.n_words
    assert all(n <= 2 * sizes[i]["size"] for i, n in taken.items())
    for source in {r.source for r in sizes.values()}:
        own = [r for r in sizes.values() if r.source == source]
        assert sum(taken.get(r.doc_id, 0) for r in own) == pytest.approx(own[0].target, rel=0.05, abs=32)
    mixed = mixing.mixed_documents(documents, mix)
    assert mixed.columns == documents.columns
    assert sum(len((r.text or "").split()) for r in mixed.where("doc_id is not null").collect()) == sum(taken.values())


def test_mix_of_rows_that_share_an_id(spark):
    """Made-up rows: two texts with one id, one of them repeated."""
    rows = [(1, "a " * 100, "s"), (1, "b " * 60, "s"), (1, "b " * 60, "s"), (2, "c " * 300, "s"), (3, "d " * 90, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.plan_mix(docs, mixing.weights_in_turn, share=2, block_words=8)
    mixed = mixing.mixed_documents(docs, mix).collect()
    words = " ".join(r.text for r in mixed).split()
    assert {w: words.count(w) for w in "abcd"} == {"a": 200, "b": 240, "c": 600, "d": 180}
    assert len(mixed) == 2 * len(rows)


def test_permutations_depend_on_the_seed():
    for n in (1, 2, 97, 1000):
        first, second = (mixing.permuted(np.arange(n), n, seed) for seed in (1, 2))
        assert sorted(first) == sorted(second) == list(range(n))
        if n > 2:
            assert first.tolist() != second.tolist() and np.mean(np.abs(np.diff(first)) < n / 10) < 0.3
    large = mixing.permuted(np.arange(10**12 - 100, 10**12), 10**12, 1)
    assert len(set(large.tolist())) == 100 and large.min() >= 0 and large.max() < 10**12


def test_draws_of_billions_of_blocks():
    quotas = np.array([6_000_000_000, 1, 0, 4_000_000_000])
    dealt = list(mixing._parts(quotas, 400_000_000, np.random.default_rng(1)))
    drawn = np.array([d for d, _ in dealt])
    assert drawn.sum(axis=0).tolist() == quotas.tolist() and (drawn >= 0).all()
    assert (drawn.sum(axis=1)[:-1] == 400_000_000).all()
    assert np.abs(drawn[:-1, 0] / 400_000_000 - 0.6).max() < 0.001


def test_shards_fill_their_slots(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_SHARDS", 3)
    quotas = np.array([500, 0, 333])
    rows = sorted(mixing.shard_draws(spark, quotas, 50, 7).collect())
    assert {r.shard for r in rows} == set(range(17))
    taken, filled = [0, 0, 0], {}
    for r in rows:
        assert (r.earlier, r.first_slot) == (taken[r.number], filled.get(r.shard, 0))
        taken[r.number] += r.n
        filled[r.shard] = r.first_slot + r.n
    assert taken == quotas.tolist() and list(filled.values()) == [50] * 16 + [33]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(documents, spark, tmp_dir, file):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    library, definition = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    want = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts_by_id().items()}
    if file.startswith("byte"):
        want[None] = library.encode("no id", add_special_tokens=False).ids
        coder = bpe.load_coder(path)
        for r in bpe.decode_documents(bpe.encode_documents(documents, coder), coder).collect():
            assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id]
            assert r.text == library.decode(want[r.doc_id], skip_special_tokens=False)
        return
    token_files.write_tokens(documents, tmp_dir + "/t", token_files.word_encoder(definition), 49408, 1)
    at = 0
    for r in sorted(token_files.read_tokens(spark, tmp_dir + "/t").collect()):
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, want[r.doc_id] + [1])
        at += r.n_tokens


def test_packed_numbers():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 8], dtype=np.uint32)
    ends = np.array([0, 0, 5, 9])
    got, at = token_files.unpack(*token_files.pack(numbers, ends), np.diff(ends))
    assert got.tolist() == numbers.tolist() and at.tolist() == ends.tolist()


def test_nearest_vectors_recall(spark):
    rnd = np.random.default_rng(3)
    vectors = rnd.normal(size=(1500, 24)) * rnd.uniform(0.5, 2, size=(1500, 1))
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for q, rows in got.items():
        scores = vectors @ vectors[q]
        assert all(s == pytest.approx(scores[v]) for _, v, s in rows) and sorted(rows)[0][0] == 1 and len(rows) == 10
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {v for _, v, _ in rows})
    assert len(got) == 75 and hits >= 0.9 * 750


def test_languages(spark):
    rnd = random.Random(6)
    own = {"aa": "the and with from water", "bb": "der und nicht für wasser"}
    rows = [(i, " ".join(rnd.choice(own[k].split()) for _ in range(30)), k) for i in range(200) for k in own]
    model = language_id.train(*language_id.training_rows(spark.createDataFrame(rows[:300], "doc_id long, text string, lang string")))
    tests = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(rows[300:])] + [(900, None), (901, "12 34")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.predict_languages(tests, model).collect()}
    assert np.mean([got[i] == k for i, (_, _, k) in enumerate(rows[300:])]) > 0.97
    assert got[900] == got[901] == "und"
    assert language_id.in_known_language(tests, model).count() >= 97


def made_up_languages(n, seed=8):
    """Words of languages made up for the test, each from syllables of its own."""
    rnd = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    languages = {}
    for i in range(n):
        syllables = ["".join(rnd.choices(letters, k=3)) for _ in range(12)]
        languages[f"l{i:03}"] = ["".join(rnd.choices(syllables, k=2)) for _ in range(40)]
    return languages


def test_equally_frequent_languages_are_all_learned(spark):
    rnd = random.Random(9)
    own = made_up_languages(5)
    rows = [(i * 5 + j, " ".join(rnd.choices(own[k], k=30)), k) for i in range(60) for j, k in enumerate(own)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(*language_id.training_rows(documents, rows=200))
    got = {r.doc_id: r.lang_pred for r in language_id.predict_languages(documents, model).collect()}
    for language in own:
        assert np.mean([got[i] == k for i, _, k in rows if k == language]) > 0.97


def test_many_languages_and_long_texts_are_learned(spark):
    rnd = random.Random(10)
    own = made_up_languages(24)
    # The last language has only texts of over 20,000 characters.
    rows = [(i * 24 + j, " ".join(rnd.choices(own[k], k=4000 if j == 23 else 30)), k) for i in range(25) for j, k in enumerate(own)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts, labels = language_id.training_rows(documents, rows=100)
    assert {k: labels.count(k) for k in own} == dict.fromkeys(own, 20) and max(map(len, texts)) == 20000
    got = {r.doc_id: r.lang_pred for r in language_id.predict_languages(documents, language_id.train(texts, labels)).collect()}
    for language in own:
        assert np.mean([got[i] == k for i, _, k in rows if k == language]) > 0.9


def test_short_texts_stay_and_unknown_languages_go(spark):
    rnd = random.Random(11)
    *known, unknown = made_up_languages(3).items()
    model = language_id.train(*zip(*[(" ".join(rnd.choices(words, k=60)).encode(), k) for _ in range(200) for k, words in known]))
    short = [(i, " ".join(rnd.choices(known[i % 2][1], k=2))) for i in range(100)]
    foreign = [(100 + i, " ".join(rnd.choices(unknown[1], k=60))) for i in range(100)]
    left = language_id.in_known_language(spark.createDataFrame(short + foreign, "doc_id long, text string"), model)
    ids = [r.doc_id for r in left.collect()]
    assert sum(i < 100 for i in ids) >= 99 and sum(i >= 100 for i in ids) <= 5


def test_empty_tables(nothing, spark, tmp_dir):
    model = language_id.train(*language_id.training_rows(nothing))
    coder = bpe.load_coder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_tokens(nothing, tmp_dir + "/e", lambda t: (np.zeros(0, np.uint32), np.zeros(len(t) + 1, np.int64)), 5, 1)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (exact_dedup.without_copies(nothing), near_dedup.without_near_duplicates(nothing),
                   suffix_dedup.without_repeated_passages(nothing), personal_data.find_personal_data(nothing),
                   language_id.predict_languages(nothing, model), bpe.encode_documents(nothing, coder),
                   mixing.mixed_documents(nothing, mixing.plan_mix(nothing, mixing.weights_in_turn)),
                   token_files.read_tokens(spark, tmp_dir + "/e"), nearest.nearest_vectors(vectors, vectors)):
        assert result.count() == 0


def test_shared_passages_are_judged_a_few_anchors_at_a_time(monkeypatch):
    rnd, rows, judged = random.Random(4), [], []
    for anchor in range(300):  # made-up passages of 60 letters, each in two documents with different endings
        passage = bytes(rnd.choices(b"abcdefgh", k=60))
        rows += [(anchor, anchor, 5, 30, passage + b"x" * 10), (anchor + 1000, anchor, 7, 30, passage + b"y" * 10)]
    rnd.shuffle(rows)
    first_documents = suffix_dedup.first_documents
    monkeypatch.setattr(suffix_dedup, "JUDGED_ROWS", 40)
    monkeypatch.setattr(suffix_dedup, "first_documents", lambda texts, *more: judged.append(len(texts)) or first_documents(texts, *more))
    table = pa.table(dict(zip(("doc_id", "anchor", "start", "place", "around"), zip(*rows))))
    found = suffix_dedup._judged(table.set_column(2, "start", table["start"].cast(pa.int32())))
    assert sorted(zip(*(found[c].to_pylist() for c in ("doc_id", "start", "size")))) == [(i + 1000, 7, 60) for i in range(300)]
    assert max(judged) <= 40 and sum(judged) == 300


def test_texts_are_sketched_in_little_memory():
    rnd = random.Random(6)  # made-up texts, 8 MB in all
    batch = pa.record_batch({"doc_id": range(800), "text": [" ".join(rnd.choices(WORDS, k=2200)) for _ in range(800)]})
    tracemalloc.start()
    try:
        rows = sum(len(part) for part in near_dedup._describe(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 800
    assert peak < 80e6, peak
