"""The operators of this package over the text tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm import (alignment, byte_tokens, exact, main_text, mixing, neighbours, packing, phrases, pieces,
                           repeats, secrets, simhash, toxicity, warc)
from shopspark.llm.storage import Scratch
from shopspark.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    found = exact.exact_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    found = mixing.mix(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return found.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials; sources are the owners whose use tells live ones from examples."""
    found = secrets.secret_digest(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return found.select("row.doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "span_owners", "n_live")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model that never saw the held-out labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = toxicity.scores(docs, toxicity.train(docs, _table(spark, data_dir, "labels")))
    doc_id = F.col("row.doc_id")
    return found.select(doc_id, toxicity.held_out(doc_id).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to exactly its text."""
    model = pieces.read_model()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text",
                                                    F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    back = pieces.decode(pieces.encode(docs, model).select("row.*", "ids"), model)
    return back.select("row.doc_id", F.size("row.ids").alias("n_tokens"), "row.ids",
                       (F.xxhash64("text") == F.col("row.text_hash")).alias("round_trip"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC files and read back, in the order of sites and captures.

    The table has no capture times; pages count as captured one second apart in the order of their ids.
    """
    pages = _table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"), "url", F.timestamp_seconds(F.lit(1_735_689_600) + F.col("page_id")).alias("captured_at"),
        F.col("html").alias("payload"))
    archive = warc.write_archive(pages, Scratch(spark, "warc").path())
    found = warc.capture_histories(warc.read_archive(spark, archive))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return neighbours.neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = main_text.main_text(pages, main_text.train(pages))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats documents with smaller ids, and a digest of the rest."""
    return repeats.without_repeats(_table(spark, data_dir, "documents")).drop("kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence of 1,024 tokens, and the place in it, of every document or piece of a longer one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    pieces_ = packing.token_pieces(docs, byte_tokens.read_vocabulary()).select(
        "row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces_).select("row.*", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How byte-level tokens and SentencePiece pieces of every document line up, and how usual its links are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = alignment.align(docs, byte_tokens.read_vocabulary(), pieces.read_model(),
                            groups=lambda written: F.when(written == "", "").otherwise(F.sha2(written, 256)))
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))


def firm_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most firmly."""
    return phrases.collocations(_table(spark, data_dir, "documents").select("text", "lang"))
