"""Language-model scores against a plain, recursive context-tree weighting and
plain word counts.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from offerlens.llm import ctw


def babble(seed: int, words: int, syllables: str = "ba ko ri ten ul É", most: int = 3) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, most))) for _ in range(words))


class PlainTree:
    """One decision after another, with a dictionary of counts per context."""

    def __init__(self, texts: list[bytes]):
        self.counts: dict[tuple[bytes, str], list[int]] = {}
        self.longer: dict[tuple[bytes, str], set[bytes]] = {}
        for text in texts:
            run = b"\n" * ctw.DEPTH + text + b"\n"
            for i in range(ctw.DEPTH, len(run)):
                bits = f"{run[i]:08b}"
                for size in range(ctw.DEPTH + 1):
                    for k in range(8):
                        context = run[i - size:i]
                        self.counts.setdefault((context, bits[:k]), [0, 0])[int(bits[k])] += 1
                        if size:
                            self.longer.setdefault((context[1:], bits[:k]), set()).add(context)
        self.known: dict[tuple[bytes, str], float] = {}

    def own(self, context: bytes, prefix: str) -> float:
        a, b = self.counts[context, prefix]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def evidence(self, context: bytes, prefix: str) -> float:
        if (context, prefix) not in self.known:
            own = self.own(context, prefix)
            if len(context) < ctw.DEPTH:
                below = sum(self.evidence(c, prefix) for c in self.longer[context, prefix])
                own = np.logaddexp(own, below) - math.log(2)
            self.known[context, prefix] = own
        return self.known[context, prefix]

    def one(self, past: bytes, prefix: str, size: int = 0) -> float:
        context = past[len(past) - size:]
        if (context, prefix) not in self.counts:
            return 0.5
        a, b = self.counts[context, prefix]
        estimate = (b + 0.5) / (a + b + 1)
        if size == ctw.DEPTH or (past[len(past) - size - 1:], prefix) not in self.counts:
            return estimate
        weight = math.exp(self.own(context, prefix) - math.log(2) - self.evidence(context, prefix))
        return weight * estimate + (1 - weight) * self.one(past, prefix, size + 1)

    def score(self, text: bytes) -> float:
        run, total = b"\n" * ctw.DEPTH + text + b"\n", 0.0
        for i in range(ctw.DEPTH, len(run)):
            bits = f"{run[i]:08b}"
            for k in range(8):
                one = self.one(run[i - ctw.DEPTH:i], bits[:k])
                total += math.log10(one if bits[k] == "1" else 1 - one)
        return total


TEXTS = [*[babble(i, 40) for i in range(25)], None, "", " \t\n", "a", babble(3, 40), "Zebra  QUAGGA\tzebra", "日本 ½", babble(99, 3000)]


@pytest.mark.parametrize("common", [1 << 20, 1])  # nearly all answered in every task, or nearly all asked for
def test_scores_match_a_plain_tree_and_plain_counts(spark, monkeypatch, common):
    monkeypatch.setattr(ctw, "COMMON_STRETCHES", common)
    monkeypatch.setattr(ctw, "COMMON_WORDS", common)
    monkeypatch.setattr(ctw, "BUCKET", 300)
    monkeypatch.setattr(ctw, "BLOCK", 2000)
    docs = spark.createDataFrame(
        [(i, t, 1, "x", 2.0, 3) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], 1, "x", 2.0, 3), (None, "no id", 1, "x", 2.0, 3)],
        "doc_id bigint, text string, n int, word string, base double, block int")
    words = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    learned = [words(t) for t in TEXTS[:20]]
    tree, count = PlainTree([" ".join(w).encode() for w in learned]), Counter(w for t in learned for w in [*t, None])
    n = sum(count.values())
    rows = ctw.score_documents(docs, docs.where("doc_id < 20").dropDuplicates(["doc_id"])).collect()
    assert sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) == sorted([*range(len(TEXTS)), 5])
    for row in rows:
        text = words("no id" if row["doc_id"] is None else TEXTS[row["doc_id"]])
        tokens = [*text, None]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in count for w in tokens), n)
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (len(count) + 1))) for w in tokens)
        assert row["base_score"] == pytest.approx(base, abs=1e-6)
        if len(text) < 100:
            assert row["score"] == pytest.approx(tree.score(" ".join(text).encode()), abs=1e-3)


def test_contexts_beat_word_counts_on_held_out_texts(spark):
    many = "ba ko ri ten ul mo sha pe do vin"  # most words are rare, so that their parts tell more than their counts
    docs = spark.createDataFrame([*[(i, babble(i, 300, many, 4)) for i in range(80)], (80, None), (81, "")], "doc_id bigint, text string")
    held_out = ctw.score_documents(docs, docs.where("doc_id < 60")).where("doc_id >= 60").collect()
    assert len(held_out) == 22 and sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_probabilities_of_all_next_bytes_sum_to_one():
    grams, n = np.unique(ctw.stretches([babble(i, 50).encode() for i in range(9)]), return_counts=True)
    long, rest = ctw.weigh_long(grams, n)
    short = [ctw.weigh(*r, range(ctw.SPLIT - 1, -1, -1), bit)[0] for bit, r in enumerate(rest)]
    for past in (b"bako ", b"kkkkk", b"\n\n\n\n\n", b"zz ul"):
        after = (int.from_bytes(past, "big") << 8) + np.arange(256)
        assert (10 ** ctw.probabilities(after, short, long)).sum() == pytest.approx(1)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id bigint, text string")
    assert ctw.score_documents(docs.limit(0), docs).count() == 0
    got = {r["doc_id"]: r for r in ctw.score_documents(docs, docs.limit(0)).collect()}
    assert [got[i]["bits_per_byte"] for i in (1, 2)] == [pytest.approx(8)] * 2 and got[1]["n_known"] == 0
