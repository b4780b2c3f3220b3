"""SentencePiece token ids of texts of any length, and the way back."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shopspark.llm.storage import Scratch

#: Characters up to which one task encodes a text in one go; longer ones are split into chunks of this size.
CHUNK = 32_768
SPACE = "▁"


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, or ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Pieces:
    """A model whose input is taken as it is: callers put the leading space themselves."""

    def __init__(self, model: bytes):
        settings = sentencepiece_model_pb2.ModelProto.FromString(model)
        settings.normalizer_spec.add_dummy_prefix = False
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=settings.SerializeToString())
        names = self.processor.id_to_piece(list(range(self.processor.get_piece_size())))
        single = [self.processor.is_byte(k) for k in range(len(names))]
        self.vocabulary = {p.replace(SPACE, " ") for p, byte in zip(names, single) if not byte}
        self.longest = max(map(len, self.vocabulary))
        self.chars = [1 if byte else len(p) for p, byte in zip(names, single)]
        self.bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace(SPACE, " ").encode()
                      for p, byte in zip(names, single)]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the leading space that every encoded text gets."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Pieces that could hold the character before ``cut``: how far each reaches back and ahead."""
        if cut <= 0 or cut >= len(text):
            return [(0, 0)]
        spans = [(back, ahead) for back in range(1, min(cut, self.longest) + 1)
                 for ahead in range(0, min(len(text) - cut, self.longest - back) + 1)]
        return [(b, a) for b, a in spans if (b, a) == (1, 0) or text[cut - b:cut + a] in self.vocabulary]

    def transfer(self, text: str, start: int, stop: int) -> list[tuple[int, int, int, int]]:
        """The chunk's transfer matrix in max-plus form: its entries of weight 0 as (back, ahead, back, ahead).

        Rows are the pieces that may hold the character before ``start``,
        columns those that may hold the one before ``stop``. A weight is 0 if
        the merges lead from the one to the other, else minus infinity. Words
        are merged apart, so where the chunk holds a space that ends a word,
        rows and columns are settled separately.
        """
        rows, columns = self.states(text, start), self.states(text, stop)

        def first(piece: tuple[int, int], to: int) -> bool:
            return piece == (0, 0) or self.chars[self.encode(text[start - piece[0]:to])[0]] == sum(piece)

        def last(begin: int, piece: tuple[int, int]) -> bool:
            return piece == (0, 0) or self.chars[self.encode(text[begin:stop + piece[1]])[-1]] == sum(piece)

        inside = range(start + self.longest, stop - self.longest)
        gap = next((k for k in inside if text[k] == " " != text[k - 1]), None)
        if gap is None:
            return [(*r, *c) for r in rows for c in columns
                    if first(r, stop + c[1]) and last(start - r[0], c)]
        end = next(k for k in reversed(inside) if text[k] == " " != text[k - 1])
        columns = [c for c in columns if last(end, c)]
        return [(*r, *c) for r in rows if first(r, gap) for c in columns]

    def cuts(self, text: str, chunk: int) -> list[int]:
        """Chunk borders; none follows a space, so that runs of spaces stay whole."""
        cuts = [0]
        while cuts[-1] < len(text):
            cut = min(cuts[-1] + chunk, len(text))
            while cut < len(text) and text[cut - 1] == " ":
                cut += 1
            cuts.append(cut)
        return cuts


def through(matrices: list[list[tuple[int, int, int, int]]]) -> list[tuple[int, int, int, int]]:
    """The one path through all chunks: each chunk's matrix entry that lies on it.

    The matrices are combined from the left; of each product only the entries
    that the start can reach are kept, with the entry that led there.
    """
    reached: dict = {(0, 0): None}
    steps = []
    for matrix in matrices:
        steps.append({entry[2:]: entry for entry in matrix if entry[:2] in reached})
        reached = steps[-1]
    state, path = (0, 0), []
    for step in reversed(steps):
        path.append(step[state])
        state = path[-1][:2]
    return path[::-1]


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.zeros(0, np.int32)])))


def encode(docs: DataFrame, model: bytes, text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """``row`` (the input's columns but the text, as a struct) and ``ids``, the piece ids of the whole text.

    The ids equal those that the library gives for the text in one go. A text
    over ``chunk`` characters becomes chunks that tasks handle independently:
    each yields a matrix of weights between the pieces that may straddle its
    borders; the matrices' product fixes the piece at every border; and each
    chunk is then encoded between its two. Null and empty texts have no ids.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            ids = [pieces.encode(" " + t) if (t := value.as_py()) else np.zeros(0, np.int32) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(ids)], ["row", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        around = 2 * pieces.longest
        for batch in batches:
            for no, value in zip(batch.column(0), batch.column(1)):
                body = " " + value.as_py()
                cuts = pieces.cuts(body, chunk)
                for at, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    low, high = max(0, start - around), min(len(body), stop + around)
                    part = {"row_no": no.as_py(), "at": at, "text": body[low:high], "start": start - low,
                            "stop": stop - low, "matrix": [list(e) for e in pieces.transfer(body[low:high], start - low, stop - low)]}
                    yield pa.RecordBatch.from_pylist([part], schema=parts_schema)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for no, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                path = through([[tuple(e) for e in part["matrix"]] for part in parts])
                yield pa.RecordBatch.from_pydict({"row_no": [no] * len(path), "at": [p["at"] for p in parts],
                                                  "back": [e[0] for e in path], "ahead": [e[3] for e in path]}, schema=path_schema)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            ids = []
            for body, start, stop, back, ahead in zip(*(batch.column(k).to_pylist() for k in range(2, 7))):
                found = pieces.encode(body[start - back:stop + ahead])
                skip = 0
                if back:  # the border's piece belongs to the chunk before; a character without a piece is several bytes
                    skip = 1 if not pieces.processor.is_byte(int(found[0])) else len(body[start - 1].encode())
                ids.append(found[skip:])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(ids)], ["row_no", "at", "ids"])

    parts_schema = pa.schema([("row_no", pa.int64()), ("at", pa.int32()), ("text", pa.string()), ("start", pa.int32()),
                              ("stop", pa.int32()), ("matrix", pa.list_(pa.list_(pa.int32())))])
    path_schema = pa.schema([("row_no", pa.int64()), ("at", pa.int32()), ("back", pa.int32()), ("ahead", pa.int32())])
    short = rows.where(F.length("text") <= chunk).mapInArrow(whole, f"row {row_type}, ids array<int>")
    scratch = Scratch(docs.sparkSession, "pieces")
    long = scratch.keep(rows.where(F.length("text") > chunk).withColumn("row_no", F.monotonically_increasing_id()))
    parts = scratch.keep(long.select("row_no", "text").mapInArrow(
        cut, "row_no long, at int, text string, start int, stop int, matrix array<array<int>>"))
    paths = (parts.groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct("at", "matrix"))).alias("parts"))
             .mapInArrow(settle, "row_no long, at int, back int, ahead int"))
    traced = (parts.join(paths, ["row_no", "at"]).select("row_no", "at", "text", "start", "stop", "back", "ahead")
              .mapInArrow(trace, "row_no long, at int, ids array<int>"))
    joined = (traced.groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("parts"))
              .select("row_no", F.flatten("parts.ids").alias("ids")))
    return short.unionByName(long.select("row_no", "row").join(joined, "row_no").select("row", "ids"))


def decode(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """``row`` (the input's columns as a struct) and the ``text`` that its piece ids stand for; null ids are empty."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            lists = batch.column(1)
            found = [pieces.decode(v.values.to_numpy()) if v.is_valid else "" for v in lists]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["row", "text"])

    rows = encoded.select(F.struct(*[F.col(f"`{c}`") for c in encoded.columns]).alias("row"), F.col(ids).alias("ids"))
    return rows.mapInArrow(texts, f"row {rows.schema['row'].dataType.simpleString()}, text string")
