"""Repeated passages and suffix arrays against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from shopspark.llm.repeats import _dealt, anchors, without_repeats
from shopspark.llm.storage import Scratch
from shopspark.llm.suffixes import permuted_common_prefixes, suffix_array


def test_suffix_arrays_equal_sorted_suffixes():
    rng = random.Random(5)
    for _ in range(500):
        text = [rng.randint(1, 3) for _ in range(rng.randint(0, 40))] + [0]
        order = suffix_array(text, 4)
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = permuted_common_prefixes(text, order, 5)
        for a, b in zip(order, order[1:]):
            assert shared[b] == next(k for k in range(6) if k == 5 or text[a + k] != text[b + k])


def test_suffixes_are_sorted_as_far_as_asked():
    rng = random.Random(8)
    for _ in range(200):
        text = [rng.randint(1, 2) for _ in range(rng.randint(0, 300))] + [0]
        order = suffix_array(text, 257, 50)
        assert sorted(order) == list(range(len(text)))
        assert [text[k:k + 50] for k in order] == sorted(text[k:k + 50] for k in range(len(text)))


def test_stretches_of_many_texts_equal_those_of_each():
    """No stretch reaches into the next text, however short the texts are."""
    rng = random.Random(9)
    texts = [bytes(rng.choices(b"ab", k=rng.choice([0, 1, 30, 49, 50, 51, 75, 400]))) for _ in range(200)] + [b"a" * 300]
    number, hashes, _, first, end, middle = anchors(texts)
    together = list(zip(number.tolist(), hashes.tolist(), first.tolist(), end.tolist(), middle.tolist()))
    alone = [(k, *(column.tolist() for column in anchors([text]))) for k, text in enumerate(texts)]
    assert together == [(k, *stretch) for k, _, hashes, _, *places in alone for stretch in zip(hashes, *places)]
    for k, text in enumerate(texts):  # every window is in one stretch
        assert [w for n, _, a, b, _ in together if n == k for w in range(a, b)] == list(range(len(text) - 49))


def removed(rows: list[tuple], window: int = 50) -> list[tuple]:
    texts = [(2**63 - 1 if i is None else i, i, (t or "").encode()) for i, t in rows]
    low: dict[bytes, int] = {}
    for rank, _, text in texts:
        for k in range(len(text) - window + 1):
            low[text[k:k + window]] = min(rank, low.get(text[k:k + window], rank))
    out = []
    for rank, doc_id, text in texts:
        gone = [False] * len(text)
        for k in range(len(text) - window + 1):
            if low[text[k:k + window]] < rank:
                gone[k:k + window] = [True] * window
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_removal_equals_brute_force(spark):
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdé ") for _ in range(130))
    rows = [(5, "start " + passage + " end"), (2, passage[:70]), (9, passage[40:] + "x" * 120), (11, "x" * 60 + passage),
            (None, passage), (2, passage), (3, None), (4, ""), (12, passage[:49]), (13, "y" + passage[:50])]
    # Phrases shorter and longer than the window in any order: repeats begin and end next to each other.
    phrases = ["".join(rng.choice("abcdefgh é") for _ in range(rng.randint(20, 80))) for _ in range(12)]
    rows += [(20 + k // 2, "".join(rng.choices(phrases, k=rng.randint(1, 6)))) for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [tuple(r) for r in without_repeats(docs).drop("kept").collect()]
    assert sorted(found, key=str) == removed(rows)
    assert without_repeats(docs.limit(0)).count() == 0


def test_copies_without_any_other_repeat(spark):
    rows = [(2, "one passage of more than fifty bytes that stands in two documents"), (1, None)]
    rows.append((3, rows[0][1]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert sorted((tuple(r) for r in without_repeats(docs).drop("kept").collect()), key=str) == removed(rows)


def test_a_passage_after_different_text_in_every_document(spark):
    """Each document has its own piece at the passage's ends; comparing them in parts finds the same repeats."""
    rng = random.Random(7)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(90))
    rows = [(k, "".join(rng.choices("ijklmnop", k=30)) + passage + "".join(rng.choices("ijklmnop", k=30)))
            for k in rng.sample(range(1000), 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [tuple(r) for r in without_repeats(docs, shard_bytes=1000).drop("kept").collect()]
    assert sorted(found, key=str) == removed(rows)


def test_pieces_of_one_anchor_are_compared_in_parts(spark):
    pieces = spark.range(5000).select(F.lit(7).cast("long").alias("anchor"), F.xxhash64("id").alias("key"), F.col("id").alias("rank"),
                                      F.lpad(F.col("id").cast("string"), 76, "-").cast("binary").alias("piece"))
    parts = _dealt(pieces, Scratch(spark, "repeats"), 10_000).groupBy("shard", "part").agg(
        F.sum(F.octet_length("piece")).alias("held"))
    assert parts.agg(F.max("held")).first()[0] < 20_000
