"""Benchmark passages: recall at the greatest allowed number of edits, and short items.

All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from offerlens.llm import decontaminate

WORDS = ["".join(random.Random(i).choices("bcdfglmnprst", k=4)) for i in range(2000)]
SCHEMA = "doc_id bigint, text string, item_id int, edits string, at int"


def edit(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at, new = rng.randrange(len(words)), rng.choice(WORDS)
        words[at:at + rng.randint(0, 1)] = rng.choice([[new], []])
    return words


@pytest.mark.parametrize("length", [16, 30, 60])
def test_passages_with_all_allowed_edits_are_found(spark, length):
    rng = random.Random(length)
    items = [rng.choices(WORDS, k=length) for _ in range(300)]
    texts = [" ".join([*rng.choices(WORDS, k=80), *edit(item, int(0.15 * length), rng), *rng.choices(WORDS, k=80)]) for item in items]
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame([(i, " ".join(w), "y") for i, w in enumerate(items)], "item_id bigint, text string, doc_id string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.find_passages(docs, bench).collect()}
    # Every pair within reach, by the plain edit distance of each item to each text.
    ids = {w: i for i, w in enumerate(WORDS)}
    coded = [[ids[w] for w in t.split()] for t in texts]
    within = {(t, i): e for t in range(300) for i in ([t] if t % 10 else range(300))
              if (e := decontaminate.edits_inside([ids[w] for w in items[i]], coded[t])) <= int(0.15 * length)}
    assert set(found) <= within.keys() | {(t, i) for t, i in found if t % 10 and t != i}
    assert all(found[k] == e for k, e in within.items() if k in found)
    assert sum(k in found for k in within) >= 0.95 * len(within)


def test_short_items_are_found_as_they_are(spark):
    bench = spark.createDataFrame([(1, "Who, me?"), (2, "who me"), (3, "yes"), (4, ""), (5, None), (6, "one two three four five six seven")], "item_id bigint, text string")
    texts = [(1, "ask WHO - me"), (1, "ask WHO - me"), (2, "who"), (3, "me who"), (4, "Yes! one two three four five six"), (5, None), (6, ""),
             (7, "one two three four five six seven " * 40_000), (None, "yes")]
    docs = spark.createDataFrame([(*t, 0, "", 0) for t in texts], SCHEMA).coalesce(1)
    found = sorted(map(tuple, decontaminate.find_passages(docs, bench).collect()), key=repr)
    assert found == sorted([(1, 1, 0, 1), (1, 1, 0, 1), (1, 2, 0, 1), (1, 2, 0, 1), (4, 3, 0, 0), (7, 6, 0, 0), (None, 3, 0, 0)], key=repr)
    assert decontaminate.find_passages(docs, bench, least_words=3).count() == 1
    assert decontaminate.find_passages(docs.limit(0), bench).count() == 0
