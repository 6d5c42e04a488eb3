"""Operators that read single texts: round trips, brute force and held-out accuracy on small rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inscribe.llm.context_mixing import (
    _bit_counts, _byte_counts, _learned_mixer, byte_code, first_mixer, score_texts, stream, word_pairs,
)
from inscribe.llm.mixture import mix_sources, source_targets
from inscribe.llm.packing import pack
from inscribe.llm.personal import KINDS, all_spans, plain_spans
from inscribe.llm.texts import words
from inscribe.llm.toxic_spans import drop_toxic, labelled_sample, learn, marginals, toxicity_model
from inscribe.llm.toxic_spans import score_texts as toxicity
from inscribe.llm.warc import SEGMENT, read_archives, write_archives
from inscribe.llm.winnow import GRAM, WINDOW, likeness, with_fingerprint

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_archives_return_every_payload(spark, scratch):
    rng = random.Random(2)
    odd = ["\r\n\r\nWARC/1.1\r\n", "x\n", "\r", "", None, "é" * 60, "same " * 30, "same " * 30, "same " * 30]
    payloads = odd + ["".join(rng.choices("ab\n\r", k=SEGMENT * 2 + 77))]
    path = f"{scratch}/pages"
    spark.createDataFrame([(i, "http://x/\r\ny" if i else None, p) for i, p in enumerate(payloads)],
                          "key bigint, uri string, payload string").write.parquet(path)
    write_archives(spark.read.parquet(path), f"{scratch}/warc")
    chunks = read_archives(spark, f"{scratch}/warc").orderBy("record_id", "chunk").collect()
    for i, p in enumerate(payloads):
        own = [c for c in chunks if c.record_id == f"<urn:x-record:{i}>"]
        data = (p or "").encode()
        assert own[-1].last and (own[-1].bytes_so_far, own[-1].sha256_so_far) == (len(data), hashlib.sha256(data).hexdigest())
        if i in (7, 8):
            assert own[0].record_type == "revisit" and own[0].refers_to == "<urn:x-record:6>"
        else:
            assert own[0].record_type == "response" and b"".join(c.data for c in own) == data
    assert len([c for c in chunks if c.record_id == "<urn:x-record:9>"]) > 2


def test_archives_return_payloads_over_several_segments(spark, scratch):
    payloads = ["b" * (SEGMENT + SEGMENT // 2), "x" * (SEGMENT - 1) + "é" * 9, "y" * 2 * SEGMENT, "z\n" * SEGMENT]
    rows = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)], "key bigint, uri string, payload string")
    rows.write.parquet(f"{scratch}/pages")
    write_archives(spark.read.parquet(f"{scratch}/pages"), f"{scratch}/warc")
    found = read_archives(spark, f"{scratch}/warc", keep_data=False).filter("last").collect()
    assert {(r.record_id, r.bytes_so_far, r.sha256_so_far) for r in found} == {
        (f"<urn:x-record:{i}>", len(p.encode()), hashlib.sha256(p.encode()).hexdigest()) for i, p in enumerate(payloads)}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_packing_returns_every_token(spark):
    import numpy as np
    from tokenizers import Tokenizer

    texts = [None, "", "Hello, WORLD's 12 naïve Élan!!", "İstanbul ΣΑΣ it's x", "word " * 3000, "<|endoftext|> a"]
    pieces = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), TOKENIZER, 256).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p.doc_tokens == len(ids) for p in own)
    for s in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 256 or s == max(p.sequence_id for p in pieces)


def test_mixture_meets_targets(spark):
    rng = random.Random(4)
    data = [(i, s, "w " * rng.randrange(1, 9)) for i, s in enumerate([*"a" * 900, *"b" * 300, *"c" * 600, None, None])]
    docs = spark.createDataFrame(data, "doc_id bigint, source string, text string")
    sizes = docs.select("source", F.regexp_count("text", F.lit("w")).alias("size"))
    targets = {r._source: r for r in source_targets(sizes).collect()}
    total = sum(r.source_size for r in targets.values())
    assert math.isclose(sum(r.target for r in targets.values()), 1.5 * total)
    assert all(r.target <= 2 * r.source_size for r in targets.values())
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = {f"={r.source}": r.n for r in mixed.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("w"))).alias("n")).collect()}
    for name in ("=a", "=b", "=c"):
        assert abs(taken[name] - targets[name].target) <= 16
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in mix_sources(docs.repartition(5)).collect())


def test_fingerprints_find_shared_runs(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(rng.choices([f"w{i}" for i in range(900)], k=n))
    shared = words(GRAM + WINDOW - 1)
    pairs = [(f"{words(40)} {shared} {words(9)}", f"{words(3)} {shared} {words(70)}") for _ in range(30)]
    df = spark.createDataFrame([*pairs, ("same  text", "same text"), (None, "")], "a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "x"), "b", "y").withColumn("like", likeness("x", "y"))
    got = df.collect()
    assert all(r.like > 0 for r in got) and [r.like for r in got[-2:]] == [1, 1]
    for r in got[:30]:
        assert [p.position for p in r.x] == sorted({p.position for p in r.x})


#: The base patterns as they are defined, with the checks that a match must pass.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := [int(c) for c in m if c.isdigit()]) <= 19 and sum(
        d[-1::-2]) % 10 == -sum(sum(divmod(2 * x, 10)) for x in d[-2::-2]) % 10),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= sum(c.isdigit() for c in m) <= 15),
}


def test_plain_spans_equal_the_patterns():
    rng = random.Random(6)
    for letters in ("01.@a-", "0189 -+", "+12()3. -", "a.@b%_-", "0.1 "):
        for _ in range(4000):
            text = "".join(rng.choices(letters, k=rng.randrange(40)))
            expected = [(i, *m.span()) for i, k in enumerate(KINDS) for m in re.finditer(PATTERNS[k][0], text)
                        if PATTERNS[k][1](m[0])]
            assert sorted(plain_spans(text)) == expected, text


def test_long_odd_texts_take_seconds():
    began = time.process_time()
    for part in ("7", "a.", "a dot ", "1.", "a@b.c ", "x at y ", "one ", "+1 (", "4 4", " (at) ", "a@", "127.0.0.1 "):
        all_spans(part * (600_000 // len(part)))
    assert time.process_time() - began < 90


def test_personal_data():
    # All of this data is made up for the test.
    cases = {"write to ann.lee@mail.example now": ["email"], "ann (at) mail (dot) example": ["email"],
             "аnn@mаil.example": ["email"], "plus four four one two three four five six seven eight": ["phone"],
             "10[.]0[.]0[.]1": ["ip"], "4111-1111 1111 1111": ["card"], "4111 1111 1111 1112": [], "999.1.1.1": [],
             "plus 44 20 7946 0958": ["phone"], "ann@mail\u2024example": ["email"], "we met at noon. dot": [], "": []}
    for text, kinds in cases.items():
        base, spans = all_spans(text)
        assert [KINDS[k] for k, _, _ in spans] == kinds and set(base) <= set(spans)
        assert all(0 <= a < b <= len(text) for _, a, b in spans)
    assert plain_spans("x" * 300_000 + "@") == [] and plain_spans("a@b.c@d.e") == [(0, 0, 5)]


def test_toxic_spans_on_held_out_texts(spark):
    rng = random.Random(7)
    clean = [f"w{i}" for i in range(200)]

    def text(toxic):  # made-up words stand for toxic ones
        words = rng.choices(clean, k=rng.randrange(20, 80))
        for i in rng.sample(range(len(words)), 3 if toxic else 0):
            words[i] = rng.choice(["grumblish", "Snarfle!", "grumblous"])
        return " ".join(words)

    truth = [i % 4 == 0 for i in range(400)]
    texts = [text(t) for t in truth]
    model = learn(texts[:300], truth[:300])
    docs = spark.createDataFrame([*enumerate(texts[300:]), (100, None), (101, "")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in toxicity(docs, model).collect()}
    assert sum((got[i].score >= 0.5) == t for i, t in enumerate(truth[300:])) >= 97
    found = [texts[300 + i][s.start:s.end] for i in range(100) for s in got[i].spans]
    assert sum("grumbl" in f or "Snarfle" in f for f in found) >= 0.9 * len(found) > 0
    assert got[100].score < 0.5 and got[101].score < 0.5
    assert drop_toxic(docs, model).count() == sum(r.score < 0.5 for r in got.values())


def test_toxicity_is_learned_in_little_memory():
    rng = random.Random(9)
    common = [f"word{i}" for i in range(5000)]
    truth = [i % 4 == 0 for i in range(800)]
    texts = [" ".join(rng.choices(common, k=900) + ["grumblish"] * 3 * t) for t in truth]  # a made-up toxic word
    tracemalloc.start()
    model = learn(texts, truth, steps=2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.weights.any() and most < 18 * sum(map(len, texts))


def test_language_model_scores(spark, scratch):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["the", "cat", "sat", "on", "mats"], k=30)) for _ in range(200)] + [None, "", "zq xj vw kk"]
    path = f"{scratch}/docs"
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(path)
    got = {r.doc_id: r for r in score_texts(spark.read.parquet(path), F.col("doc_id") % 4 != 0).collect()}
    counts: dict[str, int] = {}
    tokens = [(t or "").split() + ["\n"] for t in texts]
    for i, own in enumerate(tokens):
        for t in own if i % 4 else []:
            counts[t] = counts.get(t, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        want = sum(math.log10((counts.get(t, 0) + 1) / (n + v + 1)) for t in own)
        assert math.isclose(got[i].base_score, want, rel_tol=1e-9) and got[i].train_tokens == n
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(t in counts for t in own))
    assert got[0].bits_per_byte < 1.5 < got[202].bits_per_byte


def test_language_model_knows_the_word_before(spark, scratch):
    rng = random.Random(11)
    pairs = ["alphastation red", "omegastation blue"]  # the last bytes before the colours are the same
    texts = [" ".join(rng.choices(pairs, k=20)) for _ in range(200)]
    texts += ["alphastation red omegastation blue " * 5, "alphastation blue omegastation red " * 5]
    path = f"{scratch}/docs"
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(path)
    got = {r.doc_id: r.score for r in score_texts(spark.read.parquet(path), F.col("doc_id") < 200).collect()}
    assert got[200] > got[201] + 2


def test_toxicity_without_toxic_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "plain words"), (2, None), (3, ""), (None, "more words")], "doc_id bigint, text string")
    for rows in ([], [(1, 0), (2, None)]):
        model = toxicity_model(docs, spark.createDataFrame(rows, "doc_id bigint, toxic int"))
        assert drop_toxic(docs, model).count() == 4


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(7)
    scores, moves, first = rng.normal(size=9) * 2, rng.normal(size=(2, 2)), np.array([0, 4, 5])
    expected = []
    for low, high in ((0, 4), (4, 5), (5, 9)):
        weights = {}
        for tags in itertools.product((0, 1), repeat=high - low):
            weights[tags] = math.exp(sum(s for s, t in zip(scores[low:high], tags, strict=True) if t)
                                     + sum(moves[a, b] for a, b in itertools.pairwise(tags)))
        expected += [sum(w for t, w in weights.items() if t[i]) / sum(weights.values()) for i in range(high - low)]
    assert np.allclose(marginals(scores, first, moves)[0], expected, atol=1e-5)


def test_long_labelled_texts_are_learned_from(spark):
    docs = spark.createDataFrame([(i, "word " * (9000 if i == 3 else 2) + str(i)) for i in range(9)] + [(3, "copy"), (10, None)],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 3)) for i in range(12)] + [(None, 1), (2, None)], "doc_id bigint, toxic int")
    sample = labelled_sample(docs, labels, characters=400_000).collect()
    assert sorted(r.toxic for r in sample) == [0] * 7 + [1] * 2
    assert len(labelled_sample(docs, labels, characters=1_000).collect()) == 8
    assert len(labelled_sample(docs, labels, rows=4).collect()) == 4


def test_language_model_learns_from_long_texts(spark, scratch):
    rng = random.Random(5)
    pairs = ["alphastation red", "omegastation blue"]
    texts = [" ".join(rng.choices(pairs, k=2000)) for _ in range(12)]  # each over 20,000 characters
    path = f"{scratch}/docs"
    spark.createDataFrame([*enumerate(texts), (12, " ".join(rng.choices(pairs, k=20)))], "doc_id bigint, text string").write.parquet(path)
    docs = spark.read.parquet(path).select(F.col("doc_id"), "text")
    train = docs.filter("doc_id < 12")
    code = byte_code(_byte_counts(train))
    learned = _learned_mixer(train, code, *_bit_counts(train, code))
    assert np.abs(learned.weights - first_mixer().weights).max() > 0.05
    assert code.length[ord("a")] < code.length[ord("z")]
    assert {r.doc_id: r.bits_per_byte for r in score_texts(docs, F.col("doc_id") < 12).collect()}[12] < 0.3


def test_language_model_works_out_repeated_words_once(spark):
    texts = ["Red  cat sat", None, "red cat\tsat", "sat red cat sat red cat", ""] * 200
    w = words(pa.array(texts))
    pairs = word_pairs(w)
    assert sum(len(out) for _, _, out, _ in stream(w.data, pairs)) < 60
    assert pairs.n.sum() == len(pairs.of) == 200 * (3 + 1 + 3 + 6 + 1)
    assert sorted(pairs.n.tolist()) == [200, 200, 200, 400, 400, 400, 400, 600]
    docs = [spark.createDataFrame([(t,) for t in texts], "text string").repartition(n) for n in (1, 3)]
    code = byte_code(_byte_counts(docs[0]))
    one, many = (_learned_mixer(d, code, *_bit_counts(d, code)) for d in docs)
    assert np.abs(one.weights - many.weights).max() < 0.3
