"""Token alignment, hard negatives and chat windows against brute force and round trips on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from inscribe.llm import negatives
from inscribe.llm.alignment import align, link_counts, score_links
from inscribe.llm.chat import HISTORY_TURNS, MARKS, STRETCH, chat_digests, chat_windows, escape, read_turns, unescape

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(PIECES), reason="needs the tokenizer files")


def _brute_alignment(text):
    """Token ids of both tokenizers for the whole text, its groups and the pairs that end together."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    spelled = b.encode(text, out_type=str) if text else []
    found = a.encode(" " + text, add_special_tokens=False) if text else None
    ids_a, ids_b = found.ids if found else [], b.encode(text) if text else []
    parts_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for p, i in zip(spelled, ids_b, strict=True)]
    if b"".join(parts_b) != (" " + (text or "")).encode():
        return [], [], [], []
    ends_a = np.cumsum([len(t) for t in found.tokens]).tolist()  # a byte-level token has one character for each byte
    ends_b = np.cumsum([len(p) for p in parts_b]).tolist()
    links = [(ids_a[i], ids_b[j]) for i, x in enumerate(ends_a) for j, y in enumerate(ends_b) if x == y]
    groups, before = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends, strict=True) if before < e <= end)
                               for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
        before = end
    return ids_a, ids_b, groups, links


@needs_tokenizers
def test_alignment_equals_brute_force(spark):
    texts = [None, "", " ", "Hello, world! Hello again", "naïve  café\r\n\tend ", "<|endoftext|> and </s> as text", "a▁b",
             "\x00 日本語 x", "words " * 300, "x" * 3000, "Hello again", "Hello again", "\x1c a \x85b 　c"]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id bigint, text string, groups string")
    aligned = align(docs, BYTE_LEVEL, PIECES)
    brute = [_brute_alignment(t) for t in texts]
    counts = Counter(link for *_, links in brute for link in links)
    assert {(r.a, r.b): r.links for r in link_counts(aligned).collect()} == counts
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for r in score_links(aligned, link_counts(aligned)).collect():
        a, b, groups, links = brute[r.doc_id]
        assert (r.n_a, r.n_b, r.groups) == (len(a), len(b), ";".join(groups)), texts[r.doc_id]
        assert (r.n_groups, r.n_links) == (len(groups), len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
    empty = align(docs.limit(0), BYTE_LEVEL, PIECES)
    assert score_links(empty, link_counts(empty)).count() == 0


def _brute_negatives(rows, anchors):
    out = set()
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(v @ w), i, own) for i, own, w in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(i, n) for n, i, own in scored if own != label and 30 * -s <= 100 * -n <= 90 * -s]
            out |= {(a, p, k, i, -s, -n) for k, (i, n) in enumerate(fits[:10], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SAMPLE", 64)  # several cells and groups even on a small table
    monkeypatch.setattr(negatives, "CELL", 50)
    monkeypatch.setattr(negatives, "GROUP", 7)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in centres[i % 4] + rng.normal(size=6) * 0.4]) for i in range(600)]
    rows += [(i, 1, rows[8][2]) for i in range(600, 900)]  # a third of all rows are copies
    bad = [(901, None, [1.0]), (902, 1, None), (903, 1, [1.0, None]), (904, 1, [float("nan")]), (905, 1, [float("inf")]),
           (None, 1, [1.0])]
    short = [(906, 0, []), (907, 2, [2.0]), (910, 2, [3.0, 1.0])]
    table = spark.createDataFrame([(*r, 0.0) for r in rows + bad + short + rows[:3]],
                                  "key bigint, tag int, numbers array<double>, score double")
    vectors = negatives.scaled_vectors(table, "key", "numbers", "tag")
    got = {tuple(r) for r in negatives.hard_negatives(vectors, F.col("id") % 10 == 0).collect()}
    whole = [(i, t, np.floor(256 * np.array(v + [0.0] * (6 - len(v))))) for i, t, v in rows + short]
    expected = _brute_negatives(whole, set(range(0, 1000, 10)))
    assert expected and got == expected
    assert negatives.hard_negatives(vectors.limit(0), F.col("id") % 10 == 0).count() == 0


def test_control_strings_come_back():
    rng = random.Random(3)
    parts = ["<", "[", "\\", "s>", "/s>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[END]", "x", "\n"]
    for _ in range(3000):
        turns = [(rng.choice([*MARKS, "tool", "", "</s>"]), "".join(rng.choices(parts, k=rng.randrange(6)))) for _ in range(4)]
        text = "".join((f"[ROLE]{escape(r)}[/ROLE]", "", "[END]")[0] + escape(t) + "[END]" if r not in MARKS
                       else MARKS[r][0] + escape(t) + MARKS[r][1] for r, t in turns)
        assert read_turns(text) == turns
        assert all(unescape(escape(t)) == t for _, t in turns)


@needs_tokenizers
def test_chat_windows_hold_every_turn_once(spark):
    rng = random.Random(4)
    last = STRETCH * 2 + 300
    chats = {  # made-up chats: a long one over several stretches, odd roles, a turn over the budget, no answer at all
        1: [(i, "system" if i == 0 else "user" if i % 2 else "assistant", f"turn {i} " + "word " * rng.randrange(9)) for i in range(last)],
        2: [(0, "user", "word " * 900), (1, "assistant", "word " * 900), (2, "tool", "</s>"), (3, None, None), (4, "assistant", "")],
        3: [(None, "user", "first"), (1, "user", "again"), (1, "user", "again"), (5 * STRETCH, "assistant", "much later")],
        None: [(0, "system", "alone")],
    }
    rows = [(k, *t, "x") for k, turns in chats.items() for t in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, part string")
    windows = chat_windows(table, PIECES, budget=300, history=60)
    found = {}
    for w in windows.orderBy("conv_id", "part", "number").collect():
        found.setdefault(w.conv_id, []).append((w, read_turns(w.text)))
    for conv, turns in chats.items():
        turns = [(r or "", t or "") for _, r, t in turns]
        own = found[conv]
        assert [t for w, said in own for t in said[w.repeated:]] == turns
        learned = [unescape(w.text[s.start:s.end]) for w, _ in own for s in w.loss]
        assert learned == [t for r, t in turns if r == "assistant"]
    for i, (w, said) in enumerate(found[1]):
        assert w.tokens <= 300 and said[0] == ("system", chats[1][0][2])
        assert i == 0 or w.repeated > 1
        if i:  # history is the turns just before
            at = [t for _, _, t in chats[1]].index(said[w.repeated][1])
            assert [t for _, t in said[1:w.repeated]] == [t for _, _, t in chats[1][at - w.repeated + 1:at]]
            assert w.repeated - 1 <= HISTORY_TURNS or w.part == 0 or w.number > 1
    assert [w.tokens > 300 for w, _ in found[2]][:2] == [True, True]
    assert {r.conv_id: r.n_turns for r in chat_digests(windows).collect()} == {k: len(t) for k, t in chats.items()}
    assert chat_digests(chat_windows(table.limit(0), PIECES)).count() == 0
