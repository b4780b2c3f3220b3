"""Alignment of two tokenizers, against counting all overlapping tokens."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopspark.llm import alignment, byte_tokens, pieces

TEXTS = [None, "", " ", "One two, three.", "One two, three.", "naïve 日本語 <|endoftext|> tail  \n\n x", "the cat sat on the mat " * 40,
         "tokenization of unbelievable words", "á ﬁ \x00 end", "\ttabs\tand   spaces", "ab" * 300]


def by_brute_force(texts):
    """Every text's groups and links from the byte ranges of all its tokens."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    own = byte_tokens.ByteTokens(byte_tokens.read_vocabulary())
    model = pieces.read_model()
    other, spelled = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.Pieces(model).bytes

    def ranges(ids, table):
        at, found = 0, []
        for k in ids:
            found.append((k, at, at + len(table[k])))
            at += len(table[k])
        return found

    aligned = []
    for text in texts:
        a, b = library.encode(f" {text}", add_special_tokens=False).ids if text else [], other.encode(text or "")
        if b"".join(spelled[k] for k in b) != f" {text}".encode():
            a, b = [], []
        a, b = ranges(a, own.bytes), ranges(b, spelled)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(x[0]) for x in side if start <= x[1] < end) for side in (a, b)))
            start = end
        aligned.append((len(a), len(b), ";".join(groups), len(groups), links))
    counts = Counter(link for found in aligned for link in found[4])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, n, len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), groups)
            for n_a, n_b, groups, n, links in aligned]


def test_alignment_equals_comparing_all_tokens(spark):
    texts = TEXTS + [f"{t} and {k}" for k, t in enumerate(TEXTS * 3) if t]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, run int").repartition(3)
    wanted = dict(enumerate(by_brute_force(texts)))
    assert wanted[3][0] and not any(wanted[1][:6])
    for options in ({}, {"run_bytes": 200, "fan": 3}):  # one run a task, and runs that are merged in several rounds
        found = alignment.align(docs, byte_tokens.read_vocabulary(), pieces.read_model(), **options).collect()
        assert {r.row.doc_id: tuple(r)[1:] for r in found} == wanted


def test_alignment_of_an_empty_table_and_digests(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = byte_tokens.read_vocabulary(), pieces.read_model()
    assert alignment.align(docs, *files).count() == 0
    docs = spark.createDataFrame([(1, None), (1, None), (2, "x y")], "doc_id long, text string")
    found = alignment.align(docs, *files, groups=F.length).select("groups").collect()
    assert sorted(r.groups for r in found)[:2] == [0, 0]
