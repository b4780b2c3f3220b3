"""Work per text and per pair that must stay small on large tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopspark.operators import search_replay
from shopspark.operators.search_replay import _grams
from conftest import table


def test_grams_of_long_and_short_texts(spark):
    texts = ["", "ab", "abc", "ab" * 500, *("x" * 60 + "qué tal"[:k] for k in range(8))]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, grams in rows.select("text", _grams(F.col("text"), F.lit(3))).collect():
        assert grams == [text[k:k + 3] for k in range(max(len(text) - 2, 1))]


def test_only_grams_of_search_texts_are_shuffled(spark, monkeypatch):
    searched = ["", "x", "te", "tea", "green tea", "\U0001F375 g", "a+b", "line\nbreak", "absent"]
    texts = spark.createDataFrame([(text,) for text in searched], "fq string")
    names = ["green tea", "a \U0001F375 green pot", "te", "box", "a+b line\nbreak", "", "steam green"]
    products = table(spark, "products", [{"id": k, "name": name, "is_active": True} for k, name in enumerate(names)])
    want = {(text, k) for text in searched if text for k, name in enumerate(names) if text in name}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for most, sent in ((100, True), (0, False)):
            monkeypatch.setattr(search_replay, "_SENT_KEYS", most)
            found = search_replay.text_matches(texts, products)
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan) == sent
            assert {(row.fq, row.id) for row in found.collect()} == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
