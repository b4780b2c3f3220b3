"""Packing of documents into training sequences."""

from __future__ import annotations

import os
import random
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from shopspark.llm import byte_tokens, filling, packing

TEXTS = [None, "", "One two.", "naïve 日本語 <|endoftext|> tail  \n\n x", "word " * 3000, "a", "a", "\x00\x1f", "ab" * 900]


def test_ids_equal_the_library():
    own = byte_tokens.ByteTokens(byte_tokens.read_vocabulary())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for special in (True, False):
        library.encode_special_tokens = not special
        for text in TEXTS[1:]:
            ids = own.encode([text], special)[0].tolist()
            assert ids == library.encode(text, add_special_tokens=False).ids
            if not special:
                assert b"".join(own.bytes[k] for k in ids) == text.encode()


def fewest_by_trying_all(lengths: tuple[int, ...], room: int) -> int:
    @cache
    def needed(left: tuple[int, ...], free: int) -> int:
        if not left:
            return 0
        fits = [needed(left[:k] + left[k + 1:], free - n) for k, n in enumerate(left) if n <= free and n not in left[:k]]
        return min(fits, default=99) if fits else 1 + needed(left, room)
    return needed(tuple(sorted(lengths)), 0)


def test_search_finds_the_fewest_sequences():
    rng = random.Random(7)
    better = 0
    for _ in range(150):
        lengths = tuple(rng.randint(3, 12) for _ in range(rng.randint(0, 9)))
        held = np.bincount(np.array(lengths, int), minlength=21).tolist()
        found = filling.pack(held, 20)
        assert filling.sequences(found) == fewest_by_trying_all(lengths, 20)
        assert filling.fewest(held, 20) <= filling.sequences(found)
        better += filling.sequences(found) < filling.sequences(filling.best_fit(held, 20))
    held = [0] * 101  # the longest first leaves gaps here that the search avoids
    for length, n in ((41, 60), (34, 60), (33, 90), (25, 60)):
        held[length] = n
    assert filling.sequences(filling.pack(held, 100)) < filling.sequences(filling.best_fit(held, 100))


def test_undominated_fillings():
    held = [0, 2, 1, 1, 0, 1]
    assert list(filling.fillings(held, 5, 0)) == [((5, 1),)]
    assert list(filling.fillings(held, 4, 0)) == [((3, 1), (1, 1))]
    assert list(filling.fillings([0, 0, 0, 1], 2, 2)) == [()]


def test_every_token_is_packed_once_and_without_gaps(spark):
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS * 3)], "doc_id long, text string, offset int")
    vocabulary = byte_tokens.read_vocabulary()
    packed = packing.pack(packing.token_pieces(docs, vocabulary, room=100), room=100)
    rows = packed.select("row.*", "sequence_id", "offset").collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist() and sum(parts[-1]) <= 100
    own = byte_tokens.ByteTokens(vocabulary)
    whole = {k: own.encode([t or ""])[0].tolist() + [2] for k, t in enumerate(TEXTS * 3)}
    for doc_id, ids in whole.items():
        parts = sorted((r.piece, r.start, r.length, r.ids) for r in rows if r.row.doc_id == doc_id)
        assert np.frombuffer(b"".join(p[3] for p in parts), "<u4").tolist() == ids
        assert [p[2] for p in parts[1:]] == [100] * (len(parts) - 1)
    made = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    assert sum(len(r.ids) for r in made.values()) == 4 * sum(map(len, whole.values()))
    assert {k: r.starts for k, r in made.items()} == {k: [a for a, _ in parts] for k, parts in sequences.items()}


def test_packing_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, byte_tokens.read_vocabulary())).count() == 0
