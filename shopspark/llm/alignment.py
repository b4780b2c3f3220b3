"""How the tokens of two tokenizers line up over a corpus."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import merge
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.llm.byte_tokens import ByteTokens
from shopspark.llm.pieces import Pieces
from shopspark.llm.storage import Scratch

#: Bytes of text whose links one run counts.
RUN_BYTES = 2 << 20
#: Parts that the second tokenizer's ids are dealt over, and runs that are merged at once.
PARTS = 128
FAN = 2048
ID_BITS = 24

#: A text may be cut before every space that follows anything but white space: no token of either side reaches over it.
WORDS = re.compile(r" *+(?:\S++|[^\S ]\s*+)++| ++")
UNUSUAL = re.compile(r"\s ")
#: Words that are encoded as one text.
JOINED = 100


class Words:
    """The distinct words of texts that each follow a space, so that tokenizers take each word apart once."""

    def __init__(self, texts: list[str]):
        seen: dict[str, int] = {}
        found = [[word[1:] for word in WORDS.findall(f" {text}")] if UNUSUAL.search(f" {text}") else text.split(" ") if text else []
                 for text in texts]
        self.at = np.array([seen.setdefault(word, len(seen)) for word in chain.from_iterable(found)], np.int64)
        self.ends = np.cumsum([len(words) for words in found])
        # Words that end in white space can't stand before another one, and are encoded alone.
        alone = np.array([not word or word[-1].isspace() for word in seen], bool)
        order = np.argsort(alone, kind="stable")
        self.at = np.argsort(order)[self.at]
        words = list(seen)
        self.distinct = [f" {words[k]}" for k in order]
        self.joined = len(words) - int(alone.sum())

    def ids(self, encode: Callable[[list[str]], list[np.ndarray]], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and how many each text has; ``lengths`` has the bytes of every token."""
        joined = ["".join(self.distinct[k:min(k + JOINED, self.joined)]) for k in range(0, self.joined, JOINED)]
        ids = np.concatenate([np.zeros(0, np.uint32), *encode([*joined, *self.distinct[self.joined:]])])
        ends = np.cumsum([len(word.encode()) for word in self.distinct])
        upto = np.append(0, np.searchsorted(np.cumsum(lengths[ids]), ends) + 1)
        taken = np.diff(upto)[self.at]
        total = np.append(0, np.cumsum(taken))
        return ids[np.repeat(upto[self.at] - total[:-1], taken) + np.arange(total[-1])], np.diff(total[self.ends], prepend=0)


class Aligner:
    """Lines up byte-level tokens (A) and SentencePiece pieces (B) of the same texts."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.a, self.b = ByteTokens(vocabulary), Pieces(model)
        self.lengths = self.a.lengths, np.array([len(t) for t in self.b.bytes], np.int64)
        # What each token writes: its id and a comma, or the mark that ends its side of a group.
        self.written = [f"{k}{end}" for table, mark in ((self.a.bytes, "|"), (self.b.bytes, ";"))
                        for k in range(len(table)) for end in (",", mark)]

    def ids(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, all ids of the texts, each after a space, and how many are whose.

        Empty texts and those that B's pieces do not spell byte by byte have none.
        """
        def spell(parts: list[str]) -> list[np.ndarray]:
            found = self.b.processor.encode(parts, num_threads=1)
            if b"".join(map(self.b.bytes.__getitem__, chain.from_iterable(found))) != "".join(parts).encode():
                raise UnicodeError("the pieces are not the text")
            return [np.array(ids, np.uint32) for ids in found]

        words = Words(texts)
        try:
            b = words.ids(spell, self.lengths[1])
        except UnicodeError:  # rare: find the texts at fault and do without them
            if len(texts) == 1:
                return self.ids([""])
            return self.ids([text if self.ids([text])[0][1][0] else "" for text in texts])
        return words.ids(lambda parts: self.a.encode(parts, special=False), self.lengths[0]), b

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
        """Numbers of each text, its groups as text, and all links: the text's number and the ids as ``b << 24 | a``.

        Texts stand one after the other on a line of bytes. Every stretch
        between neighbouring token ends, whoever's they are, lies in one token
        of each side, and these two are linked.
        """
        (a, n_a), (b, n_b) = ((ids.astype(np.int64), sizes) for ids, sizes in self.ids(texts))
        end_a, end_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b)))
        ends = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        at = np.nonzero(ends[0] | ends[1])[0]
        ends = ends[:, at]
        token_a, token_b = np.cumsum(ends, axis=1) - ends
        owner = np.repeat(np.arange(len(texts)), n_a)[token_a]
        both = ends[0] & ends[1]
        # In writing, a group's A tokens follow the B tokens of all earlier groups, and its B tokens follow them.
        group_a, group_b = ((np.cumsum(both) - both)[ends[k]] for k in (0, 1))
        upto_a, upto_b = np.append(0, token_a[both] + 1), np.append(0, token_b[both] + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + upto_b[group_a]] = 2 * a + both[ends[0]]
        order[np.arange(len(b)) + upto_a[group_b + 1]] = 2 * (len(self.lengths[0]) + b) + both[ends[1]]
        written = ["".join(map(self.written.__getitem__, codes.tolist()))[:-1] for codes in np.split(order, np.cumsum(n_a + n_b)[:-1])]
        numbers = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner[both], minlength=len(texts)),
                   "n_links": np.bincount(owner, minlength=len(texts))}
        return numbers, written, owner, b[token_b] << ID_BITS | a[token_a]


def _arrays(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, slice]]]]:
    """Merge sorted runs of (pairs, counts): for each B id its pairs, their sums, and where each run has it.

    A heap holds the next B id of every run.
    """
    def stretches(k: int) -> Iterator[tuple[int, int, slice]]:
        side = runs[k][0] >> ID_BITS
        cuts = np.nonzero(np.diff(side, prepend=-1, append=-1))[0]
        for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield int(side[x]), k, slice(x, y)

    for _, same in groupby(merge(*map(stretches, range(len(runs))), key=itemgetter(0)), itemgetter(0)):
        where = [(k, part) for _, k, part in same]
        pairs, at = np.unique(np.concatenate([runs[k][0][part] for k, part in where]), return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, at, np.concatenate([runs[k][1][part] for k, part in where]))
        yield pairs, sums, where


RUN = "part int, run long, pairs array<long>, counts array<long>"
FOUND = "part int, run long, counts array<long>, best array<boolean>"


def _columns(table: pa.Table, *names: str) -> list[list[np.ndarray]]:
    return [[v.values.to_numpy(zero_copy_only=False) for c in table[name].chunks for v in c] for name in names]


def _counted(runs: DataFrame, scratch: Scratch, fan: int) -> DataFrame:
    """For every pair of every run: its count over all runs, and whether that is the highest of its B id.

    Up to ``fan`` runs are merged at once. Where there are more, groups of
    them are first merged into longer runs, whose results then go back to
    their members; so a task's memory does not depend on the number of runs.
    """
    def look_up(members: pa.Table, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> pa.Table:
        own, = _columns(members, "pairs")
        at = np.searchsorted(pairs, np.concatenate(own))
        cuts = np.cumsum([0, *map(len, own)])
        return pa.table({"part": members["part"], "run": members["run"], "counts": _arrays(counts[at], cuts),
                         "best": _arrays(best[at], cuts)})

    def count(table: pa.Table) -> pa.Table:
        groups = [(pairs, sums, sums == sums.max()) for pairs, sums, _ in merged(list(zip(*_columns(table, "pairs", "counts"))))]
        return look_up(table, *map(np.concatenate, zip(*groups)))

    many = runs.agg(F.count_distinct("run")).first()[0] // fan + 1
    if many == 1:
        return runs.groupBy("part").applyInArrow(count, FOUND)
    runs = runs.withColumn("longer", F.pmod(F.xxhash64("run"), F.lit(many)))

    def join(table: pa.Table) -> pa.Table:
        groups = [(pairs, sums) for pairs, sums, _ in merged(list(zip(*_columns(table, "pairs", "counts"))))]
        pairs, sums = map(np.concatenate, zip(*groups))
        return pa.table({"part": table["part"][:1], "run": table["longer"][:1], "pairs": _arrays(pairs, [0, len(pairs)]),
                         "counts": _arrays(sums, [0, len(sums)])})

    longer = scratch.keep(runs.groupBy("part", "longer").applyInArrow(join, RUN))
    above = _counted(longer, scratch, fan).join(longer.select("part", "run", "pairs"), ["part", "run"]).select(
        F.col("part").alias("its_part"), F.col("run").alias("its_run"), F.col("pairs").alias("its_pairs"),
        F.col("counts").alias("its_counts"), "best")

    def back(members: pa.Table, whole: pa.Table) -> pa.Table:
        return look_up(members, *(c[0] for c in _columns(whole, "its_pairs", "its_counts", "best")))

    return (runs.groupBy("part", "longer").cogroup(above.groupBy("its_part", "its_run")).applyInArrow(back, FOUND))


def align(docs: DataFrame, vocabulary: bytes, model: bytes, text: str = "text",
          groups: Callable[[Column], Column] = lambda written: written, run_bytes: int = RUN_BYTES, fan: int = FAN) -> DataFrame:
    """Line up every text's byte-level tokens (A) with its SentencePiece pieces (B), and weigh their links.

    Both encode the text after one space. Offsets at which tokens of both end
    cut them into groups. Tokens that share a byte are linked; a link counts
    as often as its two ids are linked in all of ``docs``. Returns ``row`` (the
    other columns as a struct), ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose count is the highest of their B id, ties included),
    ``count_sum`` (over links) and ``groups``: ``a1,a2|b1;a3|b2,b3``, or what
    the function of that name makes of it before it is stored. Null and empty
    texts, and those that B's pieces do not spell exactly, have zeros and ''.

    Every task counts the links of about ``run_bytes`` of text, sorts the id
    pairs by B id into one run and deals it over parts. Each part merges its
    runs, which yields counts and maxima, and hands them back to every run.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    counted = ("n_a", "n_b", "n_groups", "n_links")

    def line_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, pack = Aligner(vocabulary, model), zstandard.ZstdCompressor(1).compress
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            share = np.cumsum([len(t.encode()) for t in texts]) // run_bytes
            cuts = [0, *(np.nonzero(np.diff(share))[0] + 1).tolist(), len(texts)]
            for x, y in zip(cuts, cuts[1:]):
                numbers, written, owner, links = aligner.align(texts[x:y])
                part = (links >> ID_BITS) % PARTS
                pairs, at, counts = np.unique(part << 2 * ID_BITS | links, return_inverse=True, return_counts=True)
                # Numbers of a document's pairs, ascending, as steps: these pack well.
                own = np.sort(owner << 32 | at)
                ends = np.cumsum(numbers["n_links"])
                own = [pack(np.diff(k & 0xFFFFFFFF, prepend=0).astype(np.int32).tobytes()) for k in np.split(own, ends[:-1])]
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column(0)[x:y], "run": pa.array([run] * (y - x), pa.int64()), "groups": written,
                    **{c: numbers[c] for c in counted}, "links": pa.array(own, pa.binary()),
                    "part": pa.nulls(y - x, pa.int32()), "pairs": pa.nulls(y - x, pa.list_(pa.int64())),
                    "counts": pa.nulls(y - x, pa.list_(pa.int64()))})
                part = pairs >> 2 * ID_BITS
                first = np.nonzero(np.diff(part, prepend=-1))[0]
                n, borders = len(first), np.append(first, len(pairs))
                yield pa.RecordBatch.from_pydict({
                    "row": pa.nulls(n, batch.column(0).type), "run": pa.array([run] * n, pa.int64()),
                    "groups": pa.nulls(n, pa.string()), **{c: pa.nulls(n, pa.int64()) for c in counted},
                    "links": pa.nulls(n, pa.binary()), "part": pa.array(part[first], pa.int32()),
                    "pairs": _arrays(pairs & (1 << 2 * ID_BITS) - 1, borders), "counts": _arrays(counts, borders)})
                run += 1

    scratch = Scratch(docs.sparkSession, "alignment")
    found = rows.mapInArrow(line_up, f"row {row_type}, run long, groups string, {', '.join(f'{c} long' for c in counted)}, "
                                     "links binary, part int, pairs array<long>, counts array<long>")
    # What belongs to runs is told from documents by its part.
    found = scratch.keep(found.withColumn("groups", F.when(F.col("part").isNull(), groups(F.col("groups")))))
    aligned = found.where("part is null").select("row", "run", *counted, "groups", "links")
    weights = _counted(found.where("part is not null").select("part", "run", "pairs", "counts"), scratch, fan).select(
        F.col("run").alias("its_run"), "part", "counts", "best")

    def weigh(members: pa.Table, parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        counts, best = (np.concatenate([np.zeros(0, np.int64), *c]) for c in _columns(parts, "counts", "best"))
        unpack = zstandard.ZstdDecompressor().decompress
        own = [np.cumsum(np.frombuffer(unpack(k), np.int32)) for k in members["links"].to_pylist()]
        sums = {"n_best": [int(best[k].sum()) for k in own], "count_sum": [int(counts[k].sum()) for k in own]}
        return pa.table({**{c: members[c] for c in ("row", *counted)}, **{c: pa.array(v, pa.int64()) for c, v in sums.items()},
                         "groups": members["groups"]})

    return aligned.groupBy("run").cogroup(weights.groupBy("its_run")).applyInArrow(
        weigh, f"row {row_type}, {', '.join(f'{c} long' for c in (*counted, 'n_best', 'count_sum'))}, "
               f"groups {found.schema['groups'].dataType.simpleString()}")
