"""Text that differs only in case, accents or Unicode form compares equal."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from shopspark.functions.text import contains_folded, fold, fold_literal, fold_pattern
from shopspark.operators.listing import filter_by_spec

TEXTS = ["Straße", "STRASSE", "Café GRINDER", "ﬁlter ﬂask eﬃcient", "각설탕 가위", "ŉ և ẞ", "İstanbul Ǆ", "ᾼ Ωmega ς", "\U0001F600 é", "", None]


def test_columns_and_literals_fold_alike(spark):
    rows = [(k, form and unicodedata.normalize(form, t) if t else t) for k, t in enumerate(TEXTS) for form in ("NFC", "NFD")]
    found = {}
    for k, folded in spark.createDataFrame(rows, "k int, t string").select("k", fold("t")).collect():
        found.setdefault(k, set()).add(folded)
    assert found == {k: {t if t is None else fold_literal(t)} for k, t in enumerate(TEXTS)}


def test_korean_syllables_hold_shorter_ones(spark):
    df = spark.createDataFrame([("각설탕",), (unicodedata.normalize("NFD", "각설탕"),), ("설탕",)], "t string")
    for needle in ("가", unicodedata.normalize("NFD", "각")):
        assert [r[0] for r in df.select(contains_folded("t", needle)).collect()] == [True, True, False]


@pytest.mark.parametrize(("pattern", "names"), [
    ("Straße", {"Straße", "STRASSE 7"}), ("^straß+e\\b", {"Straße", "STRASSE 7"}), ("\\S É", {"Le É"}), ("[É] ?$", {"Le É", "Straße"}),
    ("\\p{Lu}", set()), ("\\d", {"STRASSE 7"}), ("(?<x>E) \\k<x>", {"Le É"}), ("É$", {"Le É", "Straße"})])
def test_patterns_ignore_case_and_accents(spark, pattern, names):
    df = spark.createDataFrame([("Straße",), ("STRASSE 7",), ("Le É",), (None,)], "name string")
    if pattern == "\\p{Lu}":
        assert fold_pattern(pattern) == pattern
    else:
        assert {r.name for r in filter_by_spec(df, {"name[regexp]": pattern}).collect()} == names
