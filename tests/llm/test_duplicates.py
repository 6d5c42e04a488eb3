"""Exact duplicates, similar texts and repeated passages against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from inscribe.llm.exact import drop_duplicates, duplicate_groups
from inscribe.llm.repeats import SPAN, merge_runs, suffix_runs, without_repeats
from inscribe.llm.similar import _gram_counts, keep_one_of_each, similar_groups

SCHEMA = "doc_id bigint, text string, _row string, row int"  # two names that the operators use themselves


def rows(spark, texts, tmp, ids=None):
    """Stored rows, as the operators ask for."""
    data = [(i, t, "x", 1) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    path = f"{tmp}/docs"
    spark.createDataFrame(data, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_exact_duplicates(spark, scratch):
    texts = ["a  b", "a\tb", "a b ", None, "", "c" * 5000, "c" * 4999 + "d", "c" * 5000, "a b", "a b"]
    docs = rows(spark, texts, scratch, [5, 3, 9, 7, 8, 1, 2, 4, None, 3])
    got = duplicate_groups(docs, digest_all=True).collect()
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    assert sorted(r.text_sha256 for r in got) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in normal)
    assert sum(r.kept for r in got) == len(set(normal)) == drop_duplicates(docs).count()
    assert sorted((r.doc_id, r.group_size) for r in got if r.keep_id == 3) == [(3, 3), (3, 3), (5, 3)]
    assert drop_duplicates(docs).columns == docs.columns
    assert duplicate_groups(docs.limit(0)).count() == 0


def jaccard_groups(texts, n, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()})
    name = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    name[a] = name[b] = min(name[a], name[b])
    return {i: (len(s), name[i]) for i, s in enumerate(sets)}


def test_similar_groups(spark, scratch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "one two", "x " * 400]
    for _ in range(6):
        text = rng.choices(vocabulary, k=rng.choice([12, 60, 200]))
        for _ in range(12):  # a chain: each copy is edited further
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
            texts.append(" ".join(text))
    docs = rows(spark, texts, scratch)
    for n, percent in ((3, 90), (5, 80)):
        want = jaccard_groups(texts, n, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, n=n, percent=percent).collect()} == want
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({name for _, name in want.values()})
    assert similar_groups(docs.limit(0)).count() == 0


def test_repeated_passages(spark, scratch):
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = [fresh(n) for n in (150, 199, 200, 201, 260, 900)]
    texts = [None, "", "z" * 1000, "short"] + [fresh(rng.randrange(300)) + s + fresh(rng.randrange(300)) for s in shared for _ in range(3)]
    texts += [shared[4][:230] + fresh(50) + shared[4][20:], texts[-1], fresh(SPAN)]
    seen: dict[bytes, int] = {}
    data = [(t or "").encode() for t in texts]
    for d in data:
        for i in range(len(d) - SPAN + 1):
            seen[d[i:i + SPAN]] = seen.get(d[i:i + SPAN], 0) + 1
    want = {}
    for k, d in enumerate(data):
        gone = set()
        for i in range(len(d) - SPAN + 1):
            if seen[d[i:i + SPAN]] > 1:
                gone.update(range(i, i + SPAN))
        want[k] = (len(d), len(gone), sum(i - 1 not in gone for i in gone), bytes(c for i, c in enumerate(d) if i not in gone))
    docs = rows(spark, texts, scratch)
    for most in ({}, {"most": 2}, {"most": 4}):  # with small groups, frequent anchors are settled window by window
        got = without_repeats(docs, **most).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_settled_spans_are_spread_over_groups(spark, scratch):
    text = "".join(random.Random(9).choices("abcdefgh ", k=3000))
    docs = rows(spark, [text] * 60, scratch).select(F.col("doc_id").alias("row"), "text")
    runs = suffix_runs(docs).groupBy("range").agg(F.sum(F.length("spans")).alias("n")).filter("n > 0").collect()
    assert len(runs) == 3  # one for each of the three parts of the input
    assert max(r.n for r in runs) < 0.5 * sum(r.n for r in runs)


def test_common_line_does_not_fill_one_group(spark, scratch):
    rng = random.Random(10)
    fresh = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line = fresh(260)
    docs = rows(spark, [fresh(300) + line + fresh(300) for _ in range(300)], scratch).select(F.col("doc_id").alias("row"), "text")
    sizes = suffix_runs(docs, most=50).groupBy("range").agg(F.sum("size").alias("n"), F.sum(F.length("windows")).alias("bytes")).collect()
    assert max(r.n for r in sizes) <= 100
    assert 0 < max(r.bytes for r in sizes) < 0.1 * sum(r.bytes for r in sizes)


def test_merge_of_front_coded_runs():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=8)) for _ in range(rng.randrange(1, 30))) for _ in range(7)]
    common = lambda a, b: next((i for i in range(8) if a[i] != b[i]), 8)
    coded = [(keys, [0] + [common(a, b) for a, b in zip(keys, keys[1:])]) for keys in runs]
    merged = list(merge_runs(coded))
    keys = [runs[r][i] for r, i, _ in merged]
    assert keys == sorted(k for run in runs for k in run)
    assert [c for *_, c in merged][1:] == [common(a, b) for a, b in zip(keys, keys[1:])]


def test_counters_of_similar_texts_do_not_stay_on_disk(spark, scratch):
    docs = rows(spark, [f"word {i} and word {i + 1}" for i in range(50)], scratch)
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("|").split("|") if "/shuffle_" in f}
    before = shuffled()
    assert _gram_counts(docs, 3).value.sum() == 50 * 3
    assert shuffled() <= before
