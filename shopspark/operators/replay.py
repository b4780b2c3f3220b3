"""Answer every logged product-listing request in bulk.

A listing request is a query string: a category name, price bounds
(``price[gte|gt|lte|lt]``), a sort (``'-price'``, default ``'-created_at'``), a
page and a limit. Many requests share a query string, so each distinct
specification is answered once and the answers are joined back to the
requests.

No specification is paired with every product:

* products are ranked once per distinct sort order, both store-wide and inside
  each category (``global_rank`` / ``rank_within``);
* a page is found by joining rank positions: positions ``1..M`` of the
  specification's scope are looked up and filtered by its price bounds; when
  fewer than ``page x limit`` match, ``M`` grows fourfold for the
  specifications still open (at most ``log4(N)`` rounds; an unfiltered page is
  settled in the first round with ``M = 2 x page x limit``);
* totals come from prefix counts: products and specification bounds are sorted
  together by price inside each scope, and the count of products before each
  bound is a two-level running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions.text import fold
from shopspark.operators.listing import SpecError, sort_columns
from shopspark.operators.ordering import global_rank, rank_within
from shopspark.operators.sequential import running_sums
from shopspark.session import checkpoint_shared
from shopspark.sources import requests as R

# Query keys a listing request may carry; others make the request unsupported.
LISTING_KEYS = ("category", "sort", "page", "limit", "price[gte]", "price[gt]", "price[lte]", "price[lt]",
                "search", "fields", "is_active")
_NUM = r"^\s*-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
_ALL = "*"
# Price bounds in cents are clamped into this range so sort keys stay in a long.
_MAX_CENTS = 10 ** 12


def _param(pairs: Column, key: str) -> Column:
    """The last value given for ``key`` (URL-decoded), or null."""
    hits = F.filter(pairs, lambda p: p["k"] == F.lit(key))
    return F.when(F.size(hits) > 0, F.element_at(hits, -1)["v"])


def _count(text: Column, default: int) -> Column:
    """A positive integer of any length, else the default; numbers beyond 18 digits count as the largest such."""
    digits = F.trim(text)
    n = F.least(F.coalesce(digits.try_cast("decimal(38,0)"), F.lit(10 ** 18)), F.lit(10 ** 18)).cast("bigint")
    n = F.when(digits.rlike(r"^\+?[0-9]+\z"), n)
    return F.when(n > 0, n).otherwise(F.lit(default))


def _before_page() -> Column:
    """How many rows come before the page; exact for any page and limit."""
    return (F.col("page") - 1).cast("decimal(19,0)") * F.col("limit").cast("decimal(19,0)")


def listing_requests(api_requests: DataFrame) -> DataFrame:
    """Listing requests with their decoded specification and ``spec_id``; ``error`` names a bad request."""
    reqs = R.route_requests(api_requests, "GET", "/api/products")
    parts = F.filter(F.split(R.query_string(), "&"), lambda x: x != "")
    pairs = F.transform(parts, lambda kv: F.struct(
        F.try_url_decode(F.regexp_extract(kv, r"^([^=]*)", 1)).alias("k"),
        F.try_url_decode(F.regexp_extract(kv, r"^[^=]*=(.*)\z", 1)).alias("v")))
    rows = reqs.select("seq", "ts", pairs.alias("_p"))
    unknown = F.filter("_p", lambda p: ~p["k"].isin(*LISTING_KEYS))
    bounds = {op: _param(F.col("_p"), f"price[{op}]") for op in ("gte", "gt", "lte", "lt")}
    bad_value = F.lit(False)
    cents = {}
    for op, text in bounds.items():
        bad_value = bad_value | (text.isNotNull() & ~text.rlike(_NUM))
        x = F.when(text.rlike(_NUM), F.trim(text).cast("decimal(38,10)") * 100)
        cents[op] = {"gte": F.ceil(x), "gt": F.floor(x) + 1, "lte": F.floor(x), "lt": F.ceil(x) - 1}[op]
    lo = F.greatest(cents["gte"], cents["gt"], F.lit(-_MAX_CENTS))
    hi = F.least(cents["lte"], cents["lt"], F.lit(_MAX_CENTS))
    sort = F.coalesce(F.when(F.trim(_param(F.col("_p"), "sort")) != "", F.trim(_param(F.col("_p"), "sort"))),
                      F.lit("-created_at"))
    spec = rows.select(
        "seq", "ts", _param(F.col("_p"), "category").alias("category"), sort.alias("sort"),
        _count(_param(F.col("_p"), "page"), 1).alias("page"), _count(_param(F.col("_p"), "limit"), 10).alias("limit"),
        F.greatest(F.least(lo, F.lit(_MAX_CENTS)), F.lit(-_MAX_CENTS)).cast("bigint").alias("lo"),
        F.least(F.greatest(hi, F.lit(-_MAX_CENTS)), F.lit(_MAX_CENTS)).cast("bigint").alias("hi"),
        F.when(F.size(unknown) > 0, F.lit("unsupported_filter")).when(bad_value, F.lit("invalid_value"))
        .alias("error"))
    # The specification itself, as text that names each value given, so that no two can share an id.
    key = F.to_json(F.struct("category", "sort", "page", "limit", "lo", "hi", "error"))
    return spec.withColumn("spec_id", key)


def _catalogue(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products with category name, folded scope key and price in cents."""
    cats = categories.select(F.col("id").alias("_cid"), F.col("name").alias("category_name"),
                             fold("name").alias("_scope"))
    active = products.filter(F.col("is_active"))
    return (active.join(cats, active["category_id"] == cats["_cid"], "left")
            .withColumn("cents", (F.col("price") * 100).cast("bigint")).drop("_cid"))


def _ranked(view: DataFrame, sorts: list[str]) -> tuple[DataFrame, set[str]]:
    """Positions of every active product per sort order: store-wide (scope '*') and per category."""
    parts = []
    bad = set()
    keep = ["id", "name", "price", "category_id", "category_name", "cents"]
    for sort in sorts:
        try:
            cols = sort_columns(view, sort)
        except SpecError:
            bad.add(sort)
            continue
        store = global_rank(view, cols, "pos").select(F.lit(sort).alias("sort"), F.lit(_ALL).alias("scope"),
                                                     "pos", *keep)
        inside = rank_within(view.filter(F.col("_scope").isNotNull()), ["_scope"], cols, "pos").select(
            F.lit(sort).alias("sort"), F.col("_scope").alias("scope"), "pos", *keep)
        parts.extend([store, inside])
    if not parts:
        return None, bad
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return checkpoint_shared(out), bad


def _totals(specs: DataFrame, view: DataFrame) -> DataFrame:
    """Matching products per specification, by prefix counts over price within each scope."""
    prods = view.select(F.col("_scope").alias("scope"), "cents").filter(F.col("scope").isNotNull()).unionByName(
        view.select(F.lit(_ALL).alias("scope"), "cents"))
    rows = prods.select("scope", (F.col("cents") * 4 + 1).alias("order"), F.lit(1).alias("w"),
                        F.lit(None).cast("string").alias("spec_id"), F.lit(None).cast("string").alias("side"))
    bounds = (specs.select("scope", (F.col("lo") * 4).alias("order"), F.lit(0).alias("w"), "spec_id",
                           F.lit("lo").alias("side"))
              .unionByName(specs.select("scope", (F.col("hi") * 4 + 2).alias("order"), F.lit(0).alias("w"),
                                        "spec_id", F.lit("hi").alias("side"))))
    counted = running_sums(rows.unionByName(bounds), ["scope"], "order", {"before": F.col("w")})
    at = counted.filter(F.col("side").isNotNull()).groupBy("spec_id").pivot("side", ["lo", "hi"]).agg(
        F.first("before"))
    return at.select("spec_id", F.greatest(F.col("hi") - F.col("lo"), F.lit(0)).cast("bigint").alias("total_items"))


def _pages(specs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The page rows of every specification, widening the looked-up positions until each page is full."""
    sizes = ranked.groupBy("sort", "scope").agg(F.max("pos").alias("_size"))
    todo = (specs.join(sizes, ["sort", "scope"], "left")
            .withColumn("_size", F.coalesce("_size", F.lit(0)))
            .withColumn("_want", F.least(_before_page() + F.col("limit"), F.col("total_items")).cast("bigint"))
            .withColumn("_m", F.greatest(F.col("_want") * 2, F.lit(64))))
    done = []
    while True:
        probe = todo.withColumn("pos", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                            F.least(F.col("_m"), F.col("_size")))))
        hits = (probe.join(ranked, ["sort", "scope", "pos"])
                .filter((F.col("cents") >= F.col("lo")) & (F.col("cents") <= F.col("hi"))))
        found = hits.groupBy("spec_id").agg(F.count(F.lit(1)).alias("_found"))
        state = checkpoint_shared(todo.join(found, "spec_id", "left").withColumn(
            "_settled", (F.coalesce("_found", F.lit(0)) >= F.col("_want")) | (F.col("_m") >= F.col("_size"))))
        settled = state.filter("_settled").select("spec_id", "page", "limit", "_m", "_size", "sort", "scope", "lo",
                                                  "hi")
        done.append(settled)
        todo = state.filter(~F.col("_settled")).drop("_found", "_settled").withColumn("_m", F.col("_m") * 4)
        if todo.isEmpty():
            break
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    probe = out.withColumn("pos", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.col("_m"), F.col("_size")))))
    hits = (probe.join(ranked, ["sort", "scope", "pos"])
            .filter((F.col("cents") >= F.col("lo")) & (F.col("cents") <= F.col("hi"))))
    numbered = rank_within(hits, ["spec_id"], [F.col("pos").asc()], "rank")
    first = _before_page()
    return numbered.filter((F.col("rank") > first) & (F.col("rank") <= first + F.col("limit"))).select(
        "spec_id", "rank", "id", "name", "price", "category_id", "category_name")


def listing_request_replay(api_requests: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per (listing request, product on its page); a request with an empty page or an error gets one
    row with null product columns. ``total_items`` and ``total_pages`` describe the request's whole listing."""
    reqs = checkpoint_shared(listing_requests(api_requests))
    view = _catalogue(products, categories)
    names = categories.select(fold("name").alias("_named")).distinct()
    specs = (reqs.filter(F.col("error").isNull())
             .select("spec_id", "category", "sort", "page", "limit", "lo", "hi").distinct()
             .join(names, fold("category") == F.col("_named"), "left")
             .withColumn("scope", F.coalesce(F.col("_named"), F.lit(_ALL))).drop("_named"))
    # Sort texts name product columns and directions, a vocabulary bounded by the schema, not by the data;
    # each distinct one is ranked once.
    sorts = [r[0] for r in specs.select("sort").distinct().collect()]
    ranked, bad_sorts = _ranked(view, sorts)
    specs = checkpoint_shared(specs.withColumn(
        "error", F.when(F.col("sort").isin(*bad_sorts), F.lit("unknown_field")) if bad_sorts else F.lit(None)
        .cast("string")))
    good = specs.filter(F.col("error").isNull())
    totals = _totals(good, view)
    # Pages beyond the last match are empty; only the others look products up.
    filled = good.join(totals, "spec_id").filter(_before_page() < F.col("total_items"))
    pages = _pages(filled, ranked) if ranked is not None else None
    answers = good.join(totals, "spec_id", "left").select(
        "spec_id", F.coalesce("total_items", F.lit(0)).alias("total_items"),
        F.ceil(F.coalesce("total_items", F.lit(0)) / F.col("limit")).cast("bigint").alias("total_pages"))
    if pages is not None:
        answers = answers.join(pages, "spec_id", "left")
    answers = checkpoint_shared(answers)
    spec_errors = specs.filter(F.col("error").isNotNull()).select("spec_id", F.col("error").alias("_serr"))
    out = (reqs.join(spec_errors, "spec_id", "left")
           .join(answers, "spec_id", "left"))
    return out.select("seq", "category", "sort", "page", "limit",
                      F.coalesce("error", "_serr").alias("error"), "rank", "id", "name", "price", "category_id",
                      "category_name", "total_items", "total_pages")

