"""Phrase mining, against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from shopspark.llm import phrases
from shopspark.llm.storage import Scratch


def by_counting_all(rows, least, best=2000):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    found = []
    for lang, of in counts.items():
        total = sum(n for phrase, n in of.items() if len(phrase) == 1)
        candidates = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[k:k + len(p)] == p for k in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, cut = min((2000000 * a // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        found += [(lang, rank, p.decode(), -a, left, right, total, -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:best], 1)]
    return sorted(found)


def texts(seed):
    rng = random.Random(seed)
    words = ["The", "old", "mill", "É", "é", "ß", "\x1c", "a b", *(f"w{k}" for k in range(12))]
    rows = [(" ".join(rng.choices(words, weights=[9, 7, 5, *[2] * (len(words) - 3)], k=rng.randint(0, 40))) +
             rng.choice(["", ". ", "\n", "\t", "!"]) + rng.choice(["", "river runs past the old mill", "x y x y x y"]),
             rng.choice(["en", "fr", None, "und"])) for _ in range(500)]
    return [*rows, (None, None), ("", "en"), ("", None), ("red, green\r\nred green. " * 40, "one"), *[("to be or not to be", "two")] * 35]


def test_phrases_equal_counting_all_of_them(spark):
    rows = texts(3)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(3)
    for least, best in ((30, 2000), (12, 7)):
        found = sorted(map(tuple, phrases.collocations(docs, least=least, best=best).collect()))
        assert found == by_counting_all(rows, least, best) and len(found) > 8


def test_border_finds_what_the_sample_missed(spark, monkeypatch):
    rows = texts(4)
    docs = spark.createDataFrame(rows, "text string, lang string")
    nothing = spark.createDataFrame([], "print long")
    passes = []
    count = phrases.counts
    monkeypatch.setattr(phrases, "proposals", lambda _: nothing)
    monkeypatch.setattr(phrases, "counts", lambda *a: passes.append(1) or count(*a))
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == by_counting_all(rows, 30)
    assert len(passes) == 5  # one for each length, and the last finds nothing new


def test_phrase_that_the_set_holds_by_chance_is_counted(spark, monkeypatch):
    rows = texts(5)
    said = phrases.Text(["two"], [7], b"\xff to be or not", np.array([1, 2, 3, 4, 1, 2, 0], np.int32).tobytes())
    # "to be" and "to be or" seem known from the start, but not their words.
    chance = spark.createDataFrame([(int(said.prints[n][0].view(np.int64)),) for n in (1, 2)], "print long")
    monkeypatch.setattr(phrases, "proposals", lambda _: chance)
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == by_counting_all(rows, 30)


def test_parsed_text_is_stored_in_small_row_groups(spark):
    kept = Scratch(spark, "rows").keep(spark.range(10).coalesce(1), rows_at_once=phrases.STORED_ROWS)
    (path,) = kept.inputFiles()
    stored = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert [stored.row_group(k).num_rows for k in range(stored.num_row_groups)] == [4, 4, 2]
    assert sorted(row.id for row in kept.collect()) == list(range(10))


def test_known_phrases_may_only_be_too_many(spark):
    prints = spark.range(5000).selectExpr("xxhash64(id) as print")
    known = phrases.Known().with_(prints.where("print % 2 = 0"))
    both = prints.toArrow()["print"].to_numpy()
    found = known.has(both.view("uint64"))
    assert found[both % 2 == 0].all() and found[both % 2 != 0].mean() < 0.01


def test_words_are_numbered_as_they_come_and_written_back(spark):
    """Made-up texts, some without words and with bytes that look like blanks."""
    docs = ["Red  red,\tGREEN\x1c ", "", " .", "\x00 é\x85 red", None]
    rows = phrases.parsed(spark.createDataFrame([(d or "", "en") for d in docs], "text string, lang string").coalesce(1)).collect()
    (row,) = rows
    assert bytes(row.words).split(b" ") == [b"\xff", b"red", b"green\x1c", b"\x00", "é\x85".encode()]
    assert row.sizes == [5, 1, 2, 4, 1]
    assert np.frombuffer(row["at"], np.int32).tolist() == [1, 1, 0, 2, 0, 0, 0, 0, 3, 4, 1, 0, 0]
    text = phrases.Text(row.langs, row.sizes, bytes(row.words), bytes(row["at"]))
    assert text.written(2, np.array([0, 8, 9])).to_pylist() == ["red red", "\x00 é\x85", "é\x85 red"]
    alike = {int(text.prints[0][k]) for k in (0, 1, 10)}
    assert len(alike) == 1 and len(set(text.prints[0].tolist())) == 5


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
