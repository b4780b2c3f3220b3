"""Phrases that occur more often than their parts suggest, mined with a sample and its negative border."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.llm.storage import Scratch

LONGEST = 4
LEAST = 30
#: One document in so many is in the sample, which proposes the phrases that it holds so many times within a slice.
SAMPLE = 8
PROPOSED = 2
#: Bits that remember which phrases are known. Fuller ones let more rare phrases be counted, and lose none.
BITS = 1 << 26
#: Bytes of text that are parsed and counted together.
SLICE = 3 << 20
#: Rows of parsed text that are stored, and so read, at once.
STORED_ROWS = 4
#: A phrase within a longer one is dropped if that has this share, in hundredths, of its occurrences.
WITHIN = 80
#: Parts of a language whose phrases are ranked apart first.
PARTS = 64
STOP = b"\xff"  # in no UTF-8 text
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + STOP * 10)


class Known:
    """A set of phrase fingerprints in ``BITS`` bits, two for each; it may hold more than was put in, never less."""

    def __init__(self, words: np.ndarray | None = None):
        self.words = np.zeros(BITS // 64, np.uint64) if words is None else words

    @staticmethod
    def places(prints: Column) -> Column:
        """The numbers of a fingerprint's two bits."""
        return F.array(*[F.shiftrightunsigned(prints, shift).bitwiseAND(F.lit(BITS - 1)) for shift in (0, 32)])

    def has(self, prints: np.ndarray) -> np.ndarray:
        found = np.ones(len(prints), bool)
        for shift in (0, 32):
            place = prints >> np.uint64(shift) & np.uint64(BITS - 1)
            found &= (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found

    def with_(self, prints: DataFrame) -> Known:
        """The set with the column ``print`` added. Tasks set bits; the driver gets ``BITS`` of them at most."""
        place = prints.select(F.explode(self.places(F.col("print"))).alias("place"))
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        words = place.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        merged = self.words.copy()
        merged[words["word"].to_numpy()] |= words["bits"].to_numpy().view(np.uint64)
        return Known(merged)


def _joined(letters: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Words that follow each other without gaps in ``letters``, by where they end."""
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(letters)])


def parsed(texts: DataFrame) -> DataFrame:
    """``texts`` (text, lang) as numbers: rows of about ``SLICE`` bytes of text, for :class:`Text`."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = np.cumsum(pc.binary_length(batch.column(0)).to_numpy(), dtype=np.int64) // SLICE
            cuts = [0, *(np.nonzero(np.diff(share))[0] + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                bodies = (text.encode().translate(LETTERS) for text in batch.column(0)[a:b].to_pylist())
                # A stop comes first, so that it has the number 0, and one ends every text.
                apart = [b"\xff ", *(body.replace(STOP, b" \xff ") + b" \xff " for body in bodies)]
                letters = np.frombuffer(b"".join(apart), np.uint8)
                space = letters == ord(" ")
                last = np.nonzero(space[1:] & ~space[:-1])[0]
                words = _joined(letters[~space], np.cumsum(~space, dtype=np.int32)[last]).dictionary_encode()
                distinct = pa.ListArray.from_arrays(pa.array([0, len(words.dictionary)], pa.int32()), words.dictionary)
                sizes = np.diff(np.searchsorted(last, np.cumsum(list(map(len, apart)))))
                yield pa.RecordBatch.from_pydict({
                    "langs": [batch.column(1)[a:b].to_pylist()], "sizes": [sizes], "words": pc.binary_join(distinct, b" "),
                    "at": [words.indices.to_numpy()[1:].tobytes()]}, schema=rows)
                pa.default_memory_pool().release_unused()  # as in _texts

    rows = pa.schema([("langs", pa.list_(pa.string())), ("sizes", pa.list_(pa.int32())), ("words", pa.binary()), ("at", pa.binary())])
    return texts.mapInArrow(parse, "langs array<string>, sizes array<int>, words binary, at binary")


def _word_prints(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A fingerprint of every word: a polynomial of its bytes, mixed. ``letters`` holds the words without gaps."""
    powers = np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64).cumprod(dtype=np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    prints = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * powers[place], starts)
    for shift in (32, 29):
        prints = (prints ^ prints >> np.uint64(shift)) * np.uint64(0xD6E8FEB86659FD93)
    return prints ^ prints >> np.uint64(32)


class Text:
    """The words of some texts in a row, and a fingerprint of the phrase of every length that starts at each."""

    def __init__(self, langs: list[str], sizes: list[int], words: bytes, at: bytes):
        self.at = np.frombuffer(at, np.int32)
        letters = np.frombuffer(words, np.uint8)
        gaps = np.nonzero(letters == ord(" "))[0]
        ends = np.append(gaps, len(letters)) - np.arange(len(gaps) + 1)
        starts = np.append(0, ends[:-1])
        letters = np.delete(letters, gaps)
        self.words = _joined(letters, ends)
        self.langs = sorted(set(langs))
        number = {lang: k for k, lang in enumerate(self.langs)}
        self.lang = np.repeat(np.array([number[lang] for lang in langs], np.int32), sizes)
        self.sampled = np.repeat(np.arange(len(sizes)) % SAMPLE == 0, sizes)
        of_lang = np.array([xxhash.xxh3_64_intdigest(k.encode(), 1) for k in self.langs], np.uint64)
        one = _word_prints(letters, starts, ends - starts)[self.at]
        self.prints, self.whole = [one ^ of_lang[self.lang]], [self.at > 0]
        for n in range(1, LONGEST):
            longer = self.prints[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + one[n:]
            longer = (longer ^ longer >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            self.prints.append(longer ^ longer >> np.uint64(29))
            self.whole.append(self.whole[-1][:-1] & self.whole[0][n:])

    def written(self, n: int, at: np.ndarray) -> pa.Array:
        """The phrases of ``n`` words that start at ``at``."""
        words = [self.words.take(pa.array(self.at[at + k])) for k in range(n)]
        return pc.binary_join_element_wise(*words, b" ").cast(pa.string())

    def phrases(self, n: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct phrase of ``n`` words of those that start at ``at`` is first, and how often it is there."""
        _, first, group, times = np.unique(self.prints[n - 1][at], return_index=True, return_inverse=True, return_counts=True)
        like = at[first][group]
        other = self.lang[at] != self.lang[like]
        for k in range(n):
            other |= self.at[at + k] != self.at[like + k]
        # Different phrases with one fingerprint: all but the first count one by one.
        return np.append(at[first], at[other]), np.append(times - np.bincount(group[other], minlength=len(first)),
                                                          np.ones(int(other.sum()), np.int64))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Text]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Text(*(column[k].as_py() for column in batch.columns))
            pa.default_memory_pool().release_unused()  # Spark keeps the process, and so what it holds, for later tasks


def proposals(texts: DataFrame) -> DataFrame:
    """``print`` of phrases of any length that the sampled documents of a part of the corpus repeat."""
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _texts(batches):
            for prints, whole in zip(text.prints, text.whole):
                found, times = np.unique(prints[whole & text.sampled[:len(whole)]], return_counts=True)
                yield pa.RecordBatch.from_pydict({"print": found[times >= PROPOSED].view(np.int64)})

    return texts.mapInArrow(propose, "print long")


def counts(texts: DataFrame, before: Known | None, known: Known, least: int) -> DataFrame:
    """One pass over all texts: the counts of newly known phrases and of their negative border.

    The border are the phrases that are not known although all their parts
    are; every word belongs to it. Known phrases are counted as what they are
    (``lang``, ``phrase``), the border by fingerprint (``print``), which can
    only make a count too high. Counts below ``least`` are left out. In the
    first pass (``before`` is None) rows without either hold each language's number of words.
    """
    def count(text: Text) -> Iterator[pa.RecordBatch]:
        if before is None:
            words = np.bincount(text.lang[text.whole[0]], minlength=len(text.langs))
            yield pa.RecordBatch.from_pydict({"lang": pa.array(text.langs, pa.string()), "phrase": pa.nulls(len(words), pa.string()),
                                              "print": pa.nulls(len(words), pa.int64()), "n": words}, schema=counted)
        parts = np.ones(len(text.at) + 1, bool), np.full(len(text.at) + 1, before is not None)
        for n, (prints, whole) in enumerate(zip(text.prints, text.whole), 1):
            # Known phrases have known parts, so only those need a look; and what was known before still is.
            inside = np.nonzero(whole & parts[0][:-1] & parts[0][1:])[0]
            is_known = known.has(prints[inside])
            now, then = np.zeros((2, len(whole)), bool)
            now[at := inside[is_known]] = True
            if before:
                # It was counted before only if its parts were known then; else the set held it by chance.
                then[at] = parts[1][at] & parts[1][at + 1] & before.has(prints[at])
            at, times = text.phrases(n, at[~then[at]])
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(text.langs, pa.string()).take(pa.array(text.lang[at])), "phrase": text.written(n, at),
                "print": pa.nulls(len(at), pa.int64()), "n": times}, schema=counted)
            border = inside[~is_known]
            border = border[~(parts[1][border] & parts[1][border + 1])]
            found, times = np.unique(prints[border], return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.nulls(len(found), pa.string()), "phrase": pa.nulls(len(found), pa.string()),
                                              "print": found.view(np.int64), "n": times}, schema=counted)
            parts = now, then

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(count, _texts(batches)))  # lets go of a text before the next is read

    counted = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("print", pa.int64()), ("n", pa.int64())])
    found = texts.mapInArrow(count_all, "lang string, phrase string, print long, n long").groupBy("lang", "phrase", "print")
    return found.agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase").isNull() & F.col("print").isNull()))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST) -> DataFrame:
    """Every phrase of 1 to ``LONGEST`` words that occurs at least ``least`` times in its language, with its exact count.

    A sample proposes phrases. A pass over all texts counts them and their
    negative border. Where a phrase of the border turns out frequent, the
    sample missed it, and so perhaps longer ones: another pass counts it and
    the border that it adds, until no new phrase is frequent. Returns ``lang``,
    ``phrase`` (lower-case words joined by spaces; null for the number of all words) and ``n``.
    """
    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = scratch.keep(parsed(texts), rows_at_once=STORED_ROWS)
    before, known, passes = None, Known().with_(proposals(texts)), []
    while True:
        passes.append(scratch.keep(counts(texts, before, known, least)))
        missed = passes[-1].where(F.col("print").isNotNull())
        if missed.isEmpty():
            scratch.drop(texts)
            break
        before, known = known, known.with_(missed)
    found = passes[0]
    for later in passes[1:]:
        found = found.unionByName(later)
    return found.where(F.col("print").isNull()).select("lang", "phrase", "n")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to ``LONGEST`` words of each language by how firmly their words belong together.

    Texts are cut at ``.,;:!?`` and line breaks, and phrases lie within one
    piece. A phrase with count a whose first words occur l times and whose
    other words occur r times has the score floor(2000000 a / (l + r)) at that
    cut; its weakest cut counts, the earliest of equals. Phrases that mostly
    occur within a longer one are dropped. Returns ``lang`` (null: ``und``),
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``. Null texts are empty; repeated rows count each time.
    """
    found = Scratch(docs.sparkSession, "collocations").keep(frequent_phrases(docs, text, lang, least))
    words = F.split("phrase", " ")
    every = found.where(F.col("phrase").isNotNull())
    candidates = every.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def joined(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size, cut = F.size("words"), F.col("cut")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), cut).alias("first"), joined(cut + 1, size - cut).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(every.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    # Decimals, since the product may pass 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")))
    lengths = F.explode(F.sequence(F.lit(2), size - 1)).alias("length")
    within = (candidates.where(size > 2).select("lang", "a", "words", lengths)
              .select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
              .groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    totals = found.where(F.col("phrase").isNull()).select("lang", F.col("n").alias("words"))
    # The best of every part of a language come first, so that no task ranks all phrases of a large one.
    order = (F.desc("score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    return (scored.join(within, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * WITHIN))
            .select("lang", "phrase", "a", "at.l", "at.r", F.col("at.score").cast("long").alias("score"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))
