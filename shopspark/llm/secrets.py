"""Credentials in texts, told from widely copied examples by who uses them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.llm.storage import Scratch

#: Each kind's pattern, the group that holds the value, and the fewest characters of that value.
#: Matches are sought from the left without overlaps; those with shorter values are dropped afterwards.
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Any long run of key characters is a candidate; it needs a digit and a letter, and only one owner's use makes it a span.
KEYLIKE = r"[A-Za-z0-9+/_-]{20,}"
#: A value that so many owners use is an example that was copied, not a credential.
EXAMPLE_OWNERS = 3
KINDS = [*BASE, "key"]


def _scan(text: Column, kind: str) -> Column:
    """Struct of the kind, the lengths of the text between matches, and the matches; null without a match."""
    pattern = BASE[kind][0] if kind in BASE else KEYLIKE
    found = F.struct(F.lit(KINDS.index(kind)).alias("kind"),
                     F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))
    return F.when(text.rlike(pattern), found)


def _value(match: Column, kind: Column) -> Column:
    """The credential in a match, or null if it is too short or, for the open kind, plainly a word or number."""
    value = F.when((kind == KINDS.index("key")) & match.rlike("[0-9]") & match.rlike("[A-Za-z]"), match)
    for name, (pattern, group, least) in BASE.items():
        own = F.regexp_extract(match, pattern, group) if group else match
        value = F.when(kind == KINDS.index(name), F.when(F.length(own) >= least, own)).otherwise(value)
    return value


def find_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> tuple[DataFrame, DataFrame]:
    """All candidate credentials of whole texts with how widely each value is used.

    Returns two tables. ``rows`` has ``row_no`` and ``row`` (the input's
    columns except the text). ``spans`` has ``row_no``, ``kind`` (position in
    ``KINDS``), ``start`` and ``stop`` (code points, end exclusive),
    ``value_hash``, ``repositories`` and ``owners`` (how many distinct ones
    use the value) and ``live`` (fewer than ``example_owners`` owners).
    Spans of the open kind are kept only where live and where no other span
    has the same place. Null texts are empty; a null owner is an owner of
    its own. Values are compared by hash and never stored.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    scanned = scratch.keep(docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct(*others).alias("row"),
                                       F.array_compact(F.array(*[_scan(body, k) for k in KINDS])).alias("found")))
    each = (scanned.select("row_no", F.col(f"row.`{owner}`").alias("owner"),
                           F.col(f"row.`{repository}`").alias("repository"), F.explode("found").alias("f"))
            .select("row_no", "owner", "repository", "f.kind",
                    F.posexplode(F.arrays_zip(F.col("f.gaps").alias("gap"), F.col("f.matches").alias("match")))
                    .alias("at", "m")))
    so_far = Window.partitionBy("row_no", "kind").orderBy("at")
    stop = F.sum(F.col("m.gap") + F.coalesce(F.length("m.match"), F.lit(0))).over(so_far)
    value = _value(F.col("m.match"), F.col("kind"))
    spans = scratch.keep(each.withColumn("stop", stop).withColumn("value", value).where("value is not null")
                         .select("row_no", "owner", "repository", "kind", "stop",
                                 (F.col("stop") - F.length("m.match")).alias("start"),
                                 F.xxhash64("value").alias("value_hash")))
    per_owner = (spans.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
                 .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories")))
    usage = scratch.keep(per_owner.groupBy("value_hash").agg(F.sum("repositories").alias("repositories"),
                                                             F.count("*").alias("owners")))
    judged = (spans.join(usage, "value_hash")
              .withColumn("live", F.col("owners") < example_owners)
              .groupBy("row_no", "start", "stop")
              .agg(F.collect_list(F.struct("kind", "value_hash", "repositories", "owners", "live")).alias("all"))
              .withColumn("base", F.filter("all", lambda s: s["kind"] < len(BASE)))
              .select("row_no", "start", "stop",
                      F.explode(F.when(F.size("base") > 0, F.col("base"))
                                .otherwise(F.filter("all", lambda s: s["live"]))).alias("s"))
              .select("row_no", "start", "stop", "s.*"))
    return scanned.select("row_no", "row"), judged


def secret_digest(docs: DataFrame, **options) -> DataFrame:
    """One row per text: ``row``, counts of each base kind, the base spans' SHA-256, all spans as text, and their use.

    Spans read ``kind:start:end``, by start and then in the order of ``KINDS``, joined by commas. In the same order,
    ``span_owners`` says how many owners use each span's value in the whole corpus, and ``n_live`` counts the spans
    whose value too few owners use to be a copied example.
    """
    rows, spans = find_secrets(docs, **options)
    names = F.array(*map(F.lit, KINDS))

    def written(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")

    listed = spans.groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "stop", "owners", "live")))
                                         .alias("all"))
    found = F.coalesce("all", F.array().cast("array<struct<start:bigint,kind:int,stop:bigint,owners:bigint,live:boolean>>"))
    base = F.filter("all", lambda s: s["kind"] < len(BASE))

    def count(kind: int) -> Column:
        return F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return (rows.join(listed, "row_no", "left").withColumn("all", found)
            .select("row", *[count(k) for k in range(len(BASE))],
                    F.sha2(written(base), 256).alias("base_sha256"), written(F.col("all")).alias("spans"),
                    F.array_join(F.transform("all", lambda s: s["owners"].cast("string")), ",").alias("span_owners"),
                    F.size(F.filter("all", lambda s: s["live"])).cast("long").alias("n_live")))
