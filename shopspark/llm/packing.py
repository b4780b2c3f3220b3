"""Documents packed into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm import filling
from shopspark.llm.byte_tokens import ByteTokens
from shopspark.llm.storage import Scratch
from shopspark.operators.ordering import global_rank

ROOM = 1024
#: The token after every document.
END = 2


def token_pieces(docs: DataFrame, vocabulary: bytes, text: str = "text", room: int = ROOM, end: int = END) -> DataFrame:
    """The tokens of every document in pieces of at most ``room``.

    A document's ids are those of its whole text and then ``end``; a null text
    is empty. Only longer ones are cut, and all pieces but the first are then
    full. Returns ``row`` (the other columns as a struct), ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and ``ids`` (little-endian 32-bit
    numbers, for ``numpy.frombuffer``).
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(vocabulary)
        for batch in batches:
            owner, piece, start, length, ids = [], [], [], [], []
            for k, found in enumerate(tokens.encode(batch.column(1).to_pylist())):
                found = np.append(found, np.uint32(end)).astype("<u4")
                first = (len(found) - 1) % room + 1
                cuts = [0, *range(first, len(found) + 1, room)]
                for at, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(k)
                    piece.append(at)
                    start.append(a)
                    length.append(b - a)
                    ids.append(found[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["row", "piece", "start", "length", "ids"])

    return rows.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def places(packing: filling.Packing) -> np.ndarray:
    """Where documents go that are numbered from 0 by length: one column for each part of a group of like sequences.

    Rows: the first document's number, documents per sequence, first sequence, offset in it.
    """
    found, sequence = [], 0
    for times, parts in packing:
        offset = 0
        for length, n in parts:
            found.append((length, times * n, n, sequence, offset))
            offset += n * length
        sequence += times
    table = np.array(sorted(found), np.int64).reshape(-1, 5).T
    return np.stack([np.cumsum(table[1]) - table[1], *table[2:]])


def pack(pieces: DataFrame, length: str = "length", room: int = ROOM) -> DataFrame:
    """Put pieces of 1 to ``room`` tokens into as few sequences of ``room`` as a search finds.

    Spark counts the pieces of each length and numbers them in that order; the
    search sees only the ``room`` counts, whose size does not grow with the
    table. Returns ``row`` (the input's columns as a struct), ``sequence_id``
    (from 0) and ``offset`` (from 0, without gaps). Pieces of equal length are
    alike to the search, so repeated rows need nothing special. A null length
    or one outside that range is an error.
    """
    rows = pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row"),
                         F.col(length).cast("long").alias("length"), F.monotonically_increasing_id().alias("row_no"))
    # A distributed sort reads its input twice, so the pieces are written first.
    ranked = global_rank(Scratch(pieces.sparkSession, "packing").keep(rows), [F.col("length"), F.col("row_no")], "place")
    held = [0] * (room + 1)
    for size, n in ranked.groupBy("length").count().orderBy("length").limit(room + 2).collect():
        if size is None or not 0 < size <= room:
            raise ValueError(f"a piece has {size} tokens; lengths must be from 1 to {room}")
        held[size] = n
    first, each, sequence, offset = places(filling.pack(held, room))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(k).to_numpy() for k in (1, 2))
            slot = np.searchsorted(first, number - 1, "right") - 1
            nth = number - 1 - first[slot]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sequence[slot] + nth // each[slot]), pa.array(offset[slot] + nth % each[slot] * size)],
                ["row", "sequence_id", "offset"])

    return ranked.select("row", "length", "place").mapInArrow(
        place, f"row {rows.schema['row'].dataType.simpleString()}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """Training sequences of packed token pieces: ``sequence_id``, ``ids`` and ``starts``, where each piece begins."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "row.ids"))).alias("parts")
    joined = F.aggregate("parts.ids", F.lit(b""), lambda done, ids: F.concat(done, ids))
    return (packed.groupBy("sequence_id").agg(parts)
            .select("sequence_id", joined.alias("ids"), F.col("parts.offset").alias("starts")))
