"""Passages that repeat across documents, found with suffix arrays over shards of the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm.storage import Scratch
from shopspark.llm.suffixes import permuted_common_prefixes, suffix_array

WINDOW = 50
#: Length of the anchors that bring equal windows together. Shorter ones are fewer, but more of them are shared by chance.
ANCHOR = 24
#: Documents that exchange keys as one part, and bytes that one shard holds.
PART_DOCS = 512
KEY_SHARD, TEXT_SHARD = 32 << 20, 1 << 17
#: Bytes of text that arrays handle at once; their numbers should fit the processor's cache.
BUNCH = 1 << 16
LAST = 2**63 - 1
FACTOR, LOWER_HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(2**32 - 1)


def bunches(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of at least ``BUNCH`` bytes: arrays handle many short texts faster at once than one by one."""
    bunch, held = [], 0
    for text in texts:
        bunch.append(text)
        held += len(text)
        if held >= BUNCH:
            yield bunch
            bunch, held = [], 0
    if bunch:
        yield bunch


def anchors(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Each stretch of windows with a common anchor: its text's number, the anchor's hash, two keys, first window, end, middle.

    A window's anchor is the one of its ``ANCHOR``-byte strings whose hash has
    the smallest upper half, the first of equals. It depends on nothing but
    the window, so equal windows in any documents have equal anchors. At least
    half of a window's other bytes stand on one side of its anchor. The keys
    are hashes of the anchor with that many bytes before and after it:
    stretches with an equal window have the first in common if the window
    starts before the stretch's middle, the second if later, and both if right
    there.
    """
    joined = b"".join(texts)
    if len(joined) < window:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros((2, 0), np.uint64), none, none, none

    def stirred(hashes: np.ndarray) -> np.ndarray:
        return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)

    # The eight bytes from each place on as one number; three of them make an anchor.
    eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,)).copy()
    eight ^= eight >> np.uint64(32)
    hashes = stirred((eight[:-16] * FACTOR + eight[8:-8]) * FACTOR + eight[16:])
    # With its place in the lower half, the smallest number of a window tells where its anchor is.
    low, width = hashes & ~LOWER_HALF | np.arange(len(hashes), dtype=np.uint64), 1
    while width < window - ANCHOR + 1:  # the smallest of ``width`` numbers from each place on
        step = min(width, window - ANCHOR + 1 - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    ends = np.cumsum([len(text) for text in texts])
    starts = np.append(0, ends[:-1])
    new = np.append(True, low[1:] != low[:-1])
    new[starts[starts < len(new)]] = True
    first = np.flatnonzero(new)
    number = np.searchsorted(ends, first, "right")
    end = np.minimum(np.append(first[1:], len(low)), ends[number] - window + 1)
    inside = first < end  # other windows reach into the next text
    first, end, number = first[inside], end[inside], number[inside]
    at = (low[first] & LOWER_HALF).view(np.int64)
    side = (window - ANCHOR) // 2
    # Near an end of its text no window reaches that far to this side, so any key will do.
    longer = np.stack([np.maximum(at - side, 0), np.minimum(at, len(hashes) - side - 1)])
    keys = stirred(hashes[longer] * FACTOR + hashes[longer + side])
    start = starts[number]
    return number, hashes[at].view(np.int64), keys, first - start, end - start, at - side - start


def _place(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where keys meet: the shard in the upper half, and 32 bits that tell keys of one shard apart.

    Keys that agree by chance only bring more text to compare.
    """
    return (keys % np.uint64(shards) << np.uint64(32)) | (keys >> np.uint64(32))


def _shared_keys(texts: DataFrame, shards: int, window: int) -> DataFrame:
    """``part``, ``shard`` and ``keys`` (packed 32-bit numbers): keys of each part that several documents have.

    Parts send every distinct key once to the shard that owns it, with a mark
    if several of their documents have it, so a passage that is everywhere
    weighs no more than one entry per part.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).to_numpy()
            for part in np.unique(parts):
                places, holders, seen = [], [], 0
                for texts in bunches(batch.column(1)[int(k)].as_py() for k in np.nonzero(parts == part)[0]):
                    number, _, keys, *_ = anchors(texts, window)
                    places.append(_place(keys, shards).ravel())
                    holders.append(np.tile(number + seen, 2))
                    seen += len(texts)
                places, holders = np.concatenate(places), np.concatenate(holders)
                if not len(places):
                    continue
                order = np.argsort(places)
                places, holders = places[order], holders[order]
                once = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
                several = np.minimum.reduceat(holders, once) < np.maximum.reduceat(holders, once)
                places = places[once]
                shard, keys = places >> np.uint64(32), places.astype(np.uint32)
                cuts = [0, *(np.nonzero(np.diff(shard))[0] + 1), len(places)]
                runs = list(zip(cuts, cuts[1:]))
                yield pa.RecordBatch.from_pydict({
                    "shard": [int(shard[a]) for a, _ in runs], "part": [int(part)] * len(runs),
                    "keys": [keys[a:b].tobytes() for a, b in runs],
                    "several": [np.packbits(several[a:b]).tobytes() for a, b in runs]}, schema=sent)

    def meet(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
        marks = [np.unpackbits(np.frombuffer(m, np.uint8), count=len(k)) for m, k in zip(table["several"].to_pylist(), lists)]
        values, place = np.unique(np.concatenate(lists), return_inverse=True)
        shared = np.bincount(place, np.concatenate(marks) + 1.0) > 1
        cuts = np.cumsum([len(k) for k in lists])[:-1]
        return pa.table({"part": table["part"], "shard": table["shard"],
                         "keys": [k[s].tobytes() for k, s in zip(lists, np.split(shared[place], cuts))]},
                        schema=pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("keys", pa.binary())]))

    sent = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("several", pa.binary())])
    return (texts.select("part", "text").mapInArrow(send, "shard long, part long, keys binary, several binary")
            .groupBy("shard").applyInArrow(meet, "part long, shard long, keys binary"))


def _packed(texts: DataFrame) -> DataFrame:
    """``texts`` with each text compressed, as it goes through a shuffle."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            small = pa.array([compress(t.as_py()) for t in batch.column("text")], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", small)

    return texts.mapInArrow(pack, texts.schema)


def _pieces(texts: DataFrame, shared: DataFrame, shards: int, window: int) -> DataFrame:
    """The stretches of text with shared keys: anchor, piece, and where it stands (row_no, rank, start)."""
    def cut(docs: pa.Table, lists: pa.Table) -> pa.Table:
        wanted = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(shard << 32)
                  for shard, k in zip(lists["shard"].to_pylist(), lists["keys"].to_pylist())]
        # Sorted, and never empty, so that a binary search always lands on an entry.
        wanted = np.unique(np.concatenate([*wanted, np.array([2**64 - 1], np.uint64)]))
        pieces, places_of = [], [np.zeros((4, 0), np.int64)]
        unpack = zstandard.ZstdDecompressor().decompress
        row_no, rank, seen = docs["row_no"].to_numpy(), docs["rank"].to_numpy(), 0
        for texts in bunches(unpack(text.as_py()) for text in docs["text"]):
            number, hashes, keys, first, end, middle = anchors(texts, window)
            places = _place(keys, shards)
            before, after = wanted[np.searchsorted(wanted, places)] == places
            begin = np.where(before, first, np.maximum(first, middle))
            end = np.where(after, end, np.minimum(end, middle))
            kept = np.flatnonzero((before | after) & (begin < end))
            number, begin, end = number[kept], begin[kept], end[kept] + window - 1
            pieces += [texts[k][a:b] for k, a, b in zip(number.tolist(), begin.tolist(), end.tolist())]
            places_of.append(np.stack([hashes[kept], row_no[number + seen], rank[number + seen], begin]))
            seen += len(texts)
        anchor, row_no, rank, start = np.concatenate(places_of, axis=1)
        return pa.table({"anchor": anchor, "piece": pa.array(pieces, pa.binary()), "row_no": row_no, "rank": rank,
                         "start": start})

    return (_packed(texts).groupBy("part").cogroup(shared.groupBy("part"))
            .applyInArrow(cut, "anchor long, piece binary, row_no long, rank long, start long"))


def lowest_ranks(pieces: list[bytes], ranks: np.ndarray,
                 window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the pieces: its piece's number, its place there, the lowest rank of a piece that holds it, its group.

    One suffix array over all pieces puts equal windows side by side; the
    common prefixes of neighbours show where one group ends.
    """
    text = np.append(np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 1, 0)
    order = suffix_array(text, 257, window)
    new_group = permuted_common_prefixes(text, order, window)[order] < window
    group = np.empty(len(text), np.int64)
    group[order] = np.cumsum(new_group) - 1
    lengths = np.array([len(p) for p in pieces], np.int64)
    windows = lengths - window + 1
    piece = np.repeat(np.arange(len(pieces)), windows)
    at = np.arange(len(piece)) - (np.cumsum(windows) - windows)[piece]
    group = group[(np.cumsum(lengths) - lengths)[piece] + at]
    lowest = np.full(len(text), LAST)
    np.minimum.at(lowest, group, ranks[piece])
    return piece, at, lowest[group], group


def _dealt(distinct: DataFrame, scratch: Scratch, shard_bytes: int) -> DataFrame:
    """``distinct`` with the ``shard`` and ``part`` where pieces are compared, each of about ``shard_bytes``.

    All pieces of an anchor meet in one shard, in part -1. An anchor with more
    text than a shard holds has its pieces dealt over parts of its own, from 0 on.
    """
    held = distinct.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("held"))
    crowded = scratch.keep(held.where(F.col("held") > shard_bytes)
                           .select("anchor", F.floor(F.col("held") / shard_bytes + 1).alias("parts")))
    shards = (distinct.agg(F.sum(F.octet_length("piece"))).first()[0] or 0) // shard_bytes + 1
    return distinct.join(crowded, "anchor", "left").select(
        "anchor", "key", "piece", "rank",
        F.when(F.col("parts").isNull(), F.pmod("anchor", F.lit(shards))).otherwise(F.col("anchor")).alias("shard"),
        F.coalesce(F.pmod("key", "parts"), F.lit(-1)).cast("long").alias("part"))


def _judged(distinct: DataFrame, scratch: Scratch, shard_bytes: int, window: int) -> DataFrame:
    """Runs of windows (``at``, ``n``) of each distinct piece with a ``low`` rank that has them.

    The lowest rank of a window is always among them. Parts of a crowded
    anchor also tell each of their distinct windows once, with the pieces that
    hold it; where another part has a lower rank, those windows get one more row.
    """
    def judge(table: pa.Table) -> pa.Table:
        anchor, key, ranks = (table[c].to_numpy() for c in ("anchor", "key", "rank"))
        pieces = table["piece"].to_pylist()
        crowded = table["part"][0].as_py() >= 0
        _, place, count = np.unique(anchor, return_inverse=True, return_counts=True)
        alone = np.nonzero((count[place] == 1) & (not crowded))[0]  # an anchor with one piece has nothing to compare
        several = np.nonzero((count[place] > 1) | crowded)[0]
        piece, at, low, group = lowest_ranks([pieces[k] for k in several], ranks[several], window)
        first = np.nonzero(np.diff(piece, prepend=-1) | np.diff(low, prepend=-1))[0]
        row = np.concatenate((alone, several[piece[first]]))
        found = [told.empty_table(), pa.table({
            "anchor": anchor[row], "key": key[row], "at": np.concatenate((alone * 0, at[first])),
            "n": np.concatenate(([len(pieces[k]) - window + 1 for k in alone], np.diff(first, append=len(piece))))
            .astype(np.int64), "low": np.concatenate((ranks[alone], low[first]))})]
        if crowded:
            order = np.argsort(group, kind="stable")
            cuts = np.nonzero(np.diff(group[order], prepend=-1))[0]
            ends, one = np.append(cuts, len(order)).astype(np.int32), order[cuts]
            found.append(pa.table({
                "anchor": anchor[several[piece[one]]], "low": low[one],
                "window": pa.array([pieces[several[p]][a:a + window] for p, a in zip(piece[one], at[one])], pa.binary()),
                "keys": pa.ListArray.from_arrays(ends, key[several[piece[order]]]),
                "places": pa.ListArray.from_arrays(ends, at[order])}))
        return pa.concat_tables(found, promote_options="default")

    told = pa.schema([*((c, pa.int64()) for c in ("anchor", "key", "at", "n", "low")), ("window", pa.binary()),
                      ("keys", pa.list_(pa.int64())), ("places", pa.list_(pa.int64()))])
    judged = scratch.keep(_dealt(distinct, scratch, shard_bytes).groupBy("shard", "part").applyInArrow(
        judge, "anchor long, key long, at long, n long, low long, window binary, keys array<long>, places array<long>"))
    windows = judged.where(F.col("window").isNotNull()).select("anchor", "window", "low", "keys", "places")
    lowest = windows.groupBy("window").agg(F.min("low").alias("lowest"), F.max("low").alias("highest"))
    lower = (windows.join(lowest.where("lowest < highest"), "window").where("lowest < low")
             .select("anchor", "lowest", F.explode(F.arrays_zip("keys", "places")).alias("held"))
             .select("anchor", F.col("held.keys").alias("key"), F.col("held.places").alias("at"),
                     F.lit(1).cast("long").alias("n"), F.col("lowest").alias("low")))
    return judged.where(F.col("window").isNull()).select("anchor", "key", "at", "n", "low").unionByName(lower)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                    shard_bytes: int = TEXT_SHARD) -> DataFrame:
    """Every row with what remains of its UTF-8 text once passages of documents with smaller ids are removed.

    A byte goes if any ``window``-byte string that covers it also starts in a
    document with a smaller id. Strings are judged on the input. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept`` (the remaining bytes) and ``kept_sha256``. Null texts are
    empty. Rows without an id come after all others; rows with equal ids
    remove nothing from each other. ``docs`` is read several times and must
    yield the same rows in the same order, as a table scan does. One task
    compares about ``shard_bytes`` of text at a time, however many documents
    share a passage.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    row_no = F.monotonically_increasing_id()
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), row_no.alias("row_no"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("part", F.floor(F.col("row_no") / PART_DOCS)).withColumn(
        "rank", F.coalesce("doc_id", F.lit(LAST)))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total * 8 // ANCHOR // KEY_SHARD + 32
    shared = scratch.keep(_shared_keys(texts, shards, window))
    pieces = scratch.keep(_pieces(texts, shared, shards, window).withColumn("key", F.xxhash64("piece")))
    scratch.drop(shared)
    distinct = scratch.keep(pieces.groupBy("anchor", "key", "piece").agg(F.min("rank").alias("rank")))
    judged = _judged(distinct, scratch, shard_bytes, window)
    scratch.drop(distinct)
    begin = F.col("start") + F.col("at")
    spans = (pieces.select("anchor", "key", "row_no", "rank", "start").join(judged, ["anchor", "key"])
             .where(F.col("low") < F.col("rank"))
             .groupBy("row_no").agg(F.collect_list(F.struct(begin.alias("a"), (begin + F.col("n") + window - 1).alias("b")))
                                    .alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")}
            for body, found in zip(batch.column(1), batch.column(2)):
                body = np.frombuffer(unpack(body.as_py()), np.uint8)
                change = np.zeros(len(body) + 1, np.int64)
                if found.is_valid:
                    np.add.at(change, found.values.field(0).to_numpy(), 1)
                    np.add.at(change, found.values.field(1).to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = body[~gone].tobytes()
                for name, value in zip(out, (len(body), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()),
                                             kept, hashlib.sha256(kept).hexdigest())):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, t) for v, t in zip(
                out.values(), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())))], ["doc_id", *out])

    return (_packed(texts.select("doc_id", "row_no", "text")).join(spans, "row_no", "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
