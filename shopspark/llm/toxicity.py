"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.llm.storage import Scratch

#: Lengths of word beginnings, and how often one must occur in a text, at all and in a hundred words, to count as a mark.
#: Languages that join words or inflect them write one insult in many ways, each of them rare.
BEGINNINGS = (4, 5, 6)
LEAST_TIMES = 2
LEAST_PER_HUNDRED = 1
#: At most so many toxic and as many unlabelled documents are learned from.
SAMPLE = 10_000
STEPS = 400


def marks(text: str | None, openings: set[str] | None = None) -> set[str]:
    """Distinct lower-case words of two letters or more, and the beginnings (``xyz-``) that many words share; null has none.

    With ``openings``, only beginnings that start with one of them are looked for.
    """
    times = Counter(re.findall(r"[^\W\d_]{2,}", (text or "").lower()))
    starts: Counter = Counter()
    for word, n in times.items():
        if openings is not None and word[:BEGINNINGS[0]] not in openings:
            continue
        for length in BEGINNINGS:
            if len(word) > length:
                starts[word[:length]] += n
    least = max(LEAST_TIMES, times.total() * LEAST_PER_HUNDRED / 100)
    return times.keys() | {f"{start}-" for start, n in starts.items() if n >= least}


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(held: list[np.ndarray], toxic: np.ndarray, size: int, prior: float, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model by non-negative positive-unlabelled learning.

    ``held`` has the numbers of the marks that each text holds, out of
    ``size``; texts that are not in ``toxic`` are unlabelled. These count as
    negative, less the share ``prior`` that toxic text has among them: the
    negative risk is E_u[l(-g)] - prior * E_p[l(-g)]. It can't be below zero
    for a true model; where a step would push it there the model overfits the
    toxic rows, and the step goes the other way. Adam with a small quadratic
    penalty.
    """
    row = np.repeat(np.arange(len(held)), [len(marks) + 1 for marks in held])
    mark = np.concatenate([np.append(marks, size) for marks in held]).astype(np.int64)  # the last one is the bias
    share = np.where(toxic, 1 / toxic.sum(), 1 / (~toxic).sum())
    w, m, v = (np.zeros(size + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        g = np.clip(np.bincount(row, w[mark], len(held)), -30, 30)
        p = 1 / (1 + np.exp(-g))
        sign = np.where(toxic, -prior, 1.0)
        overfits = (np.log1p(np.exp(g)) * share * sign).sum() < 0
        down = p * share * sign
        pull = -down if overfits else down - np.where(toxic, prior * (1 - p) * share, 0)
        slope = np.bincount(mark, pull[row], size + 1)
        slope[:-1] += 1e-4 * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope * slope
        w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def telling_marks(texts: DataFrame, q: float | None) -> list[str]:
    """Marks that toxic texts hold more often than chance explains, in order.

    ``texts`` has ``text`` and ``toxic`` (0 or 1), which is 1 for a share ``q``.

    All texts count, and any mark can pass, however rare. The evidence is the
    relative entropy between the toxic share of the texts with the mark and
    that of all texts, times their number: a bound for the chance to find as
    many toxic ones among them. About one mark of all passes by chance alone.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, whole.num_rows, 1000)):
                times: Counter = Counter()
                toxic: Counter = Counter()
                for text, label in zip(batch.column(0), batch.column(1)):
                    found = marks(text.as_py())
                    times.update(found)
                    if label.as_py():
                        toxic.update(found)
                words = list(times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()),
                     pa.array([times[w] for w in words], pa.int64())], ["word", "p", "n"])

    if not q or q == 1:
        return []
    counts = (texts.select("text", "toxic").mapInArrow(mark, "word string, p long, n long")
              .groupBy("word").agg(F.sum("p").alias("p"), F.sum("n").alias("n")).persist())
    share = F.col("p") / F.col("n")
    rest = F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - q))).otherwise(0.0)
    evidence = F.col("n") * (share * F.ln(share / q) + rest)
    telling = (share > q) & (evidence >= math.log(max(counts.count(), 2)))
    found = [r.word for r in counts.where(telling).select("word").orderBy("word").collect()]
    counts.unpersist()
    return found


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = SAMPLE) -> tuple[dict[str, float], float]:
    """Weights of marks and the bias, learned outside the held-out fifth.

    Spark counts the marks of all labelled documents, and those that tell
    toxic text by more than chance are weighed. The weights are fitted on up
    to ``sample`` documents labelled 1 and as many of any label, in the order
    of a hash of their ids; the driver receives which of these holds which
    mark. The share of label 1 among labelled rows is the class prior. An id
    with several labels is toxic if one of them is 1. Without toxic examples
    every score is 0.
    """
    known = (labels.select(F.col(doc_id).alias("id"), F.col(label).alias("toxic")).where(~held_out(F.col("id")))
             .groupBy("id").agg(F.max("toxic").alias("toxic")).where(F.col("id").isNotNull() & F.col("toxic").isNotNull()))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not prior:
        return {}, -30.0
    body = F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    bodies = docs.select(F.col(doc_id).alias("id"), body)
    # Equal texts count once. One id for each is found by hash, so that no text is shuffled for it; the stored ids
    # have a known size, by which Spark chooses how to fetch their texts.
    scratch = Scratch(docs.sparkSession, "toxicity")
    told = scratch.keep(bodies.select("id", F.xxhash64("text").alias("key")).join(known, "id")
                        .groupBy("key").agg(F.min("id").alias("id"), F.max("toxic").alias("toxic")).select("id", "toxic"))
    telling = telling_marks(bodies.join(told, "id"), told.agg(F.avg("toxic")).first()[0])
    scratch.drop(told)
    order = F.xxhash64("id")
    toxic = known.where("toxic = 1").select("id").orderBy(order).limit(sample)
    others = (bodies.select("id").where(F.col("id").isNotNull() & ~held_out(F.col("id"))).orderBy(order).limit(sample)
              .distinct())
    chosen = toxic.select("id", F.lit(1).alias("part")).unionByName(others.select("id", F.lit(0).alias("part")))
    number = {mark: k for k, mark in enumerate(telling)}
    openings = {mark[:BEGINNINGS[0]] for mark in telling if mark.endswith("-")}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(number[w] for w in marks(t.as_py(), openings) & number.keys()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))],
                                             ["key", "part", "marks"])

    # Both parts are bounded by ``sample``.
    rows = (bodies.join(F.broadcast(chosen), "id").groupBy(F.xxhash64("text").alias("key"), "part")
            .agg(F.first("text").alias("text")).select("key", "part", "text")
            .mapInArrow(find, "key long, part int, marks array<int>").orderBy("part", "key").collect()) if telling else []
    part = np.array([r.part == 1 for r in rows], bool)
    if part.all() or not part.any():
        return {}, -30.0
    weights, bias = fit([np.array(r.marks, np.int64) for r in rows], part, len(telling), min(max(prior, 1e-4), 0.5))
    return dict(zip(telling, map(float, weights))), bias


def scores(docs: DataFrame, model: tuple[dict[str, float], float], text: str = "text") -> DataFrame:
    """``row`` (the input's columns as a struct) and ``score`` from 0 to 1 of every whole text; only the text counts."""
    weights, bias = model
    openings = {mark[:BEGINNINGS[0]] for mark in weights if mark.endswith("-")}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [bias + sum(weights[w] for w in sorted(marks(t.as_py(), openings) & weights.keys())) for t in batch.column(1)]
            found = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")
