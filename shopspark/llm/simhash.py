"""Near-duplicate documents by SimHash fingerprints and tables of distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm.components import components
from shopspark.llm.storage import Scratch

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints that one group may hold before it is split by more of their bits.
GROUP = 2048
PIVOTS = 12
#: Pairs that are looked at together, and shingles that are counted together.
CHUNK = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Each
    shingle, repeats included, votes with the bits of its XXH64 value; a text
    with fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    total = len(last)
    votes = np.zeros(64, np.int64)
    hash_of = xxhash.xxh64_intdigest
    for at in range(0, total, CHUNK // 16):
        part = zip(starts[at:at + CHUNK // 16].tolist(), last[at:at + CHUNK // 16].tolist())
        values = np.array([hash_of(joined[a:b], SEED) for a, b in part], ">u8")
        votes += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fp`` (the fingerprint's bits as a long) of every row."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(prints, "id long, fp long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _agreement_masks(bits: list[int], max_bits: int) -> list[int]:
    """Masks over ``bits``, one of which covers only equal bits of any two values that differ in ``max_bits`` at most.

    The bits are cut into ``2 * max_bits`` blocks; that many differences leave at least half of the blocks equal.
    """
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(np.array(bits), 2 * max_bits)]
    return [sum(chosen) for chosen in combinations(blocks, max_bits)]


def near_pairs(values: np.ndarray, group: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within a group whose fingerprints differ in at most ``max_bits`` bits.

    A table holds each fingerprint's Hamming distances to fixed pivots. No
    coordinate of two fingerprints can differ by more than the fingerprints
    do, so pairs with a larger difference in any coordinate are discarded, by
    the sorted first one before they are formed. Survivors are verified.
    """
    pivots = np.random.default_rng(SEED).integers(0, 2**64, PIVOTS, np.uint64)
    table = np.bitwise_count(values[:, None] ^ pivots[None, :]).astype(np.int8)
    place = group.astype(np.int64) * 256 + table[:, 0]
    order = np.argsort(place, kind="stable")
    place, table, sorted_values = place[order], table[order], values[order]
    partners = np.searchsorted(place, place + max_bits, "right") - np.arange(len(place)) - 1
    done = np.concatenate(([0], np.cumsum(partners)))
    at = 0
    while at < len(place):
        to = max(at + 1, int(np.searchsorted(done, done[at] + CHUNK, "right")) - 1)
        left = np.repeat(np.arange(at, to), partners[at:to])
        right = left + 1 + np.arange(len(left)) - np.repeat(done[at:to] - done[at], partners[at:to])
        for k in range(1, PIVOTS):
            near = np.abs(table[left, k] - table[right, k]) <= max_bits
            left, right = left[near], right[near]
        near = np.bitwise_count(sorted_values[left] ^ sorted_values[right]) <= max_bits
        yield order[left[near]], order[right[near]]
        at = to


def _forest(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of the groups in column 0 (lists of fingerprints): each linked fingerprint with a smaller one of its component."""
    for batch in batches:
        lists = batch.column(0)
        values, nodes = np.unique(lists.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
        sizes = np.diff(lists.offsets.to_numpy())
        group = np.repeat(np.arange(len(sizes)), sizes)
        low = np.arange(len(values))
        for left, right in near_pairs(values.view(np.uint64)[nodes], group, max_bits):
            a, b = nodes[left], nodes[right]
            while len(a):
                a, b = low[a], low[b]
                apart = a != b
                a, b = a[apart], b[apart]
                np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
                while (low[low] != low).any():
                    low = low[low]
        linked = low != np.arange(len(values))
        yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[low[linked]])], ["u", "v"])


def links(prints: DataFrame, scratch: Scratch, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``u``-``v`` that join all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Two such fingerprints agree in half of ``2 * max_bits`` blocks of bits, so
    each is listed under every choice of half the blocks, and only those
    listed together are compared. A list over ``GROUP`` long is listed anew
    under half of its remaining bits; then three quarters of the bits are
    equal, and a list can't exceed 65,536. Each list gives at most one link
    per member; no pair within the bit distance ends up in separate components.
    """
    first = _agreement_masks(list(range(64)), max_bits)
    then = [[m | more for more in _agreement_masks([b for b in range(64) if not m >> b & 1], max_bits)]
            for m in first]
    keyed = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in first]))
                          .alias("mask", "part"))
    sizes = keyed.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1")
    listed = scratch.keep(keyed.join(sizes, ["mask", "part"]))
    small = listed.where(F.col("n") <= GROUP).groupBy("mask", "part").agg(F.collect_list("fp").alias("fps"))
    finer = F.array(*[F.array(*[F.lit(_signed(m)) for m in masks]) for masks in then])
    large = (listed.where(F.col("n") > GROUP)
             .select("fp", F.explode(F.element_at(finer, F.col("mask") + 1)).alias("mask"))
             .groupBy("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("part"))
             .agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1))
    lists = small.select("fps").unionByName(large.select("fps"))
    return lists.mapInArrow(lambda batches: _forest(batches, max_bits), "u long, v long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id reachable over links. Documents
    without words (null or empty text) have fingerprint zero and are linked
    like any other. Rows with equal ids each get a row; a component of null
    ids only has a null ``component_id``. Copies share one fingerprint, and
    only distinct fingerprints are compared.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.keep(fingerprints(docs, doc_id, text, shingle_words))
    distinct = scratch.keep(prints.groupBy("fp").agg(F.min("id").alias("low_id")))
    edges = scratch.keep(links(distinct, scratch, max_bits))
    roots = components(edges, scratch)
    rooted = scratch.keep(distinct.join(roots, distinct.fp == roots.node, "left")
                          .select("fp", "low_id", F.coalesce("root", "fp").alias("root")))
    lowest = scratch.keep(rooted.groupBy("root").agg(F.min("low_id").alias("component_id")))
    named = scratch.keep(rooted.join(lowest, "root").select("fp", "component_id"))
    return prints.join(named, "fp").select(F.col("id").alias("doc_id"),
                                           F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
