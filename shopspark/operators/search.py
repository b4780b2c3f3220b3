"""Product search: text match, filters, relevance, facets, suggestions and search history.

Matching ignores case and accents by comparing folded text (see
``functions.text.fold``); the search text is literal. One matched-products
DataFrame feeds the result page and the three facets. Category lookups are
semi-joins against the (small, non-growing) categories table, never collects.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import regex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions.text import contains_folded, fold, trim_ws
from shopspark.operators.analytics import realized_lines, review_stats_by_product, units_by_product
from shopspark.operators.ordering import global_rank, paginate, top_k
from shopspark.sources import requests as R

_TOKEN = r"[\p{L}\p{N}]+"
_MIN_TOKEN = 3


@dataclass(frozen=True)
class SearchFilters:
    """Optional narrowing of a search: category id or name fragment, price bounds, brand fragment, stock."""

    category: str | int | None = None
    min_price: float | str | None = None
    max_price: float | str | None = None
    brand: str | None = None
    in_stock: bool | None = None


def text_match(products: DataFrame, q: str | None) -> DataFrame:
    """Active products whose name, description or brand contains ``q`` (empty ``q``: all active)."""
    active = products.filter(F.col("is_active"))
    if not q:
        return active
    return active.filter(contains_folded("name", q) | contains_folded("description", q) | contains_folded("brand", q))


def search_text_match(products: DataFrame, q: str | None) -> DataFrame:
    return text_match(products, q).select(F.col("id").alias("product_id"))


def apply_filters(matches: DataFrame, categories: DataFrame, filters: SearchFilters | None) -> DataFrame:
    """Narrow matched products by the search filters.

    A category that is an integer selects that category id; otherwise the
    categories whose name contains it qualify, and when none does the
    category filter is dropped (decided by a one-row count, joined in).
    """
    if filters is None:
        return matches
    out = matches
    cat = filters.category
    if cat is not None and str(cat).strip() != "":
        text = str(cat).strip()
        if text.lstrip("-").isdigit():
            out = out.filter(F.col("category_id") == int(text))
        else:
            named = categories.filter(contains_folded("name", str(cat))).select(F.col("id").alias("_cid")).distinct()
            any_named = named.agg((F.count(F.lit(1)) > 0).alias("_has"))
            out = (out.crossJoin(F.broadcast(any_named))
                   .join(named, out["category_id"] == named["_cid"], "left")
                   .filter(~F.col("_has") | F.col("_cid").isNotNull())
                   .drop("_has", "_cid"))
    if filters.min_price is not None and str(filters.min_price) != "":
        out = out.filter(F.col("price") >= F.lit(str(filters.min_price)).cast("decimal(38,10)"))
    if filters.max_price is not None and str(filters.max_price) != "":
        out = out.filter(F.col("price") <= F.lit(str(filters.max_price)).cast("decimal(38,10)"))
    if filters.brand:
        out = out.filter(contains_folded("brand", filters.brand))
    if filters.in_stock:
        out = out.filter(F.col("stock") > 0)
    return out


def matched_products(products: DataFrame, categories: DataFrame, q: str | None,
                     filters: SearchFilters | None = None) -> DataFrame:
    return apply_filters(text_match(products, q), categories, filters)


def search_filters(products: DataFrame, categories: DataFrame, filters: SearchFilters) -> DataFrame:
    return apply_filters(products.filter(F.col("is_active")), categories, filters).select(
        F.col("id").alias("product_id"))


def query_tokens(q: str | None) -> list[str]:
    """Distinct lower-cased tokens of 3+ letters or digits, in first-seen order."""
    seen: list[str] = []
    for tok in regex.findall(_TOKEN, (q or "").lower()):
        if len(tok) >= _MIN_TOKEN and tok not in seen:
            seen.append(tok)
    return seen


def _doc_tokens() -> Column:
    text = F.concat_ws(" ", F.coalesce(F.col("name"), F.lit("")), F.coalesce(F.col("description"), F.lit("")))
    toks = F.regexp_extract_all(F.lower(text), F.lit(f"({_TOKEN})"), 1)
    return F.filter(toks, lambda t: F.length(t) >= _MIN_TOKEN)


def relevance(products: DataFrame, q: str | None) -> DataFrame:
    """TF-IDF score per product for ``q``: sum over query terms of tf x log10(N / df)^2.

    N and df are one aggregate over all products (one row, broadcast); terms
    absent from every product add nothing. Returns every product with
    ``product_id`` and ``score``.
    """
    terms = query_tokens(q)
    docs = products.select(F.col("id").alias("product_id"), F.col("is_active"), _doc_tokens().alias("_toks"))
    if not terms:
        return docs.select("product_id", "is_active", F.lit(0.0).alias("score"))
    stats = docs.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(F.array_contains("_toks", F.lit(t))).alias(f"_df{i}") for i, t in enumerate(terms)])
    scored = docs.crossJoin(F.broadcast(stats))
    score = F.lit(0.0)
    for i, t in enumerate(terms):
        tf = F.size(F.filter("_toks", _equals(t)))
        dfc = F.col(f"_df{i}")
        idf2 = F.when(dfc > 0, F.pow(F.log10(F.col("_n") / dfc), 2)).otherwise(F.lit(0.0))
        score = score + tf * idf2
    return scored.select("product_id", "is_active", score.alias("score"))


def _equals(term: str):
    return lambda x: x == F.lit(term)


def search_relevance(products: DataFrame, q: str | None) -> DataFrame:
    """Relevance score of every active product (0 when nothing matches)."""
    return relevance(products, q).filter(F.col("is_active")).select("product_id", "score")


SORTS = {
    "price_low": lambda: [F.col("price").asc_nulls_last()],
    "price_high": lambda: [F.col("price").desc_nulls_last()],
    "rating": lambda: [F.col("avg_rating").desc_nulls_last()],
    "newest": lambda: [F.col("created_at").desc_nulls_last()],
    "popularity": lambda: [F.col("total_sold").desc_nulls_last()],
}


def search_products(products: DataFrame, categories: DataFrame, reviews: DataFrame, lines: DataFrame,
                    orders: DataFrame, q: str | None = None, filters: SearchFilters | None = None,
                    min_rating: float | None = None, sort_by: str = "relevance", page=1, limit=20) -> DataFrame:
    """The search page: matches with category, rating, review count and realised units, sorted and paged."""
    matches = matched_products(products, categories, q, filters)
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category_name"))
    revs = review_stats_by_product(reviews).withColumnRenamed("product_id", "_rp")
    sold = units_by_product(realized_lines(lines, orders)).select(
        F.col("product_id").alias("_sp"), F.col("units").alias("total_sold"))
    rows = (matches.join(cats, matches["category_id"] == cats["_cat_id"], "left")
            .join(revs, F.col("id") == F.col("_rp"), "left")
            .join(sold, F.col("id") == F.col("_sp"), "left")
            .select("id", "name", "price", "created_at", "category_name", "avg_rating",
                    F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"), "total_sold"))
    if min_rating is not None:
        rows = rows.filter(F.col("avg_rating") >= F.lit(float(min_rating)))
    if sort_by in SORTS:
        keys = SORTS[sort_by]()
    else:
        rel = relevance(products, q).select(F.col("product_id").alias("_rel_id"), F.round("score", 9).alias("_score"))
        rows = rows.join(rel, F.col("id") == F.col("_rel_id"), "left")
        keys = [F.col("_score").desc_nulls_last()]
    page_rows = paginate(rows, keys + [F.col("id").asc()], page, limit, 20)
    return page_rows.select("rank", F.col("id").alias("product_id"), "name", "price", "category_name", "avg_rating",
                            "review_count", "total_sold", "total_items")


def facet_categories(products: DataFrame, categories: DataFrame, q: str | None = None,
                     filters: SearchFilters | None = None) -> DataFrame:
    """Matching products per active category; categories without matches are omitted."""
    counts = matched_products(products, categories, q, filters).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"))
    cats = categories.filter(F.col("is_active")).select(F.col("id").alias("category_id"), "name")
    return cats.join(counts, "category_id").select("category_id", "name", "product_count")


def facet_brands(products: DataFrame, categories: DataFrame, q: str | None = None,
                 filters: SearchFilters | None = None, k: int = 20) -> DataFrame:
    """Top ``k`` brand groups by matching products; brands equal after trimming and folding group together."""
    m = matched_products(products, categories, q, filters).filter(F.col("brand").isNotNull())
    groups = m.groupBy(fold(trim_ws("brand")).alias("_key")).agg(
        F.min("brand").alias("brand"), F.count(F.lit(1)).alias("product_count"))
    best = top_k(groups, [F.col("product_count").desc(), F.col("brand").asc()], k)
    return best.filter(F.col("_key") != "").select("brand", "rank", "product_count")


def facet_price_range(products: DataFrame, categories: DataFrame, q: str | None = None,
                      filters: SearchFilters | None = None) -> DataFrame:
    """Lowest and highest matching price; 0.00 and 0.00 when nothing matches."""
    m = matched_products(products, categories, q, filters)
    zero = F.lit(0).cast("decimal(10,2)")
    return m.agg(F.coalesce(F.min("price"), zero).alias("min_price"),
                 F.coalesce(F.max("price"), zero).alias("max_price"))


def search_suggestions(products: DataFrame, categories: DataFrame, q: str | None, k: int = 10,
                       pairs: int = 8, cats: int = 5) -> DataFrame:
    """Type-ahead: names of the first 8 matching (name, brand) pairs, then their brands, then 5 categories.

    Every intermediate is bounded (8, 8 and 5 rows), so the final de-duplication is tiny.
    """
    spark = products.sparkSession
    if q is None or len(q) < 2:
        return spark.createDataFrame([], "rank int, suggestion string")
    active = products.filter(F.col("is_active") & (contains_folded("name", q) | contains_folded("brand", q)))
    pair_rows = top_k(active.select("name", "brand").distinct(),
                      [F.col("name").asc_nulls_first(), F.col("brand").asc_nulls_first()], pairs, rank_col="_p")
    cat_rows = top_k(categories.filter(F.col("is_active") & contains_folded("name", q)).select("name", "id"),
                     [F.col("name").asc_nulls_first(), F.col("id").asc()], cats, rank_col="_p")
    entries = (pair_rows.select(F.col("name").alias("suggestion"), F.col("_p").cast("int").alias("_pos"))
               .unionByName(pair_rows.filter(F.col("brand").isNotNull())
                            .select(F.col("brand").alias("suggestion"), (F.col("_p") + 100).cast("int").alias("_pos")))
               .unionByName(cat_rows.select(F.col("name").alias("suggestion"),
                                            (F.col("_p") + 200).cast("int").alias("_pos"))))
    first = entries.filter(F.col("suggestion").isNotNull()).groupBy("suggestion").agg(F.min("_pos").alias("_pos"))
    return top_k(first, [F.col("_pos").asc()], k).select("rank", "suggestion")


def search_terms(api_requests: DataFrame) -> DataFrame:
    """Tracked search terms: (seq, ts, query) from POST /api/search/track, normalised.

    Requests whose body is not JSON, has no string ``query``, or whose query
    is under 2 characters before trimming are dropped; the term is trimmed and
    lower-cased.
    """
    reqs = R.route_requests(api_requests, "POST", "/api/search/track")
    raw = R.json_string(R.body(), "$.query")
    return (reqs.select("seq", "ts", raw.alias("_raw"))
            .filter(F.col("_raw").isNotNull() & (F.length("_raw") >= 2))
            .select("seq", "ts", F.lower(trim_ws("_raw")).alias("query")))


def track_searches(terms: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Add tracked terms to a history (query, search_count, last_searched_at); empty history by default."""
    new = terms.groupBy("query").agg(F.count(F.lit(1)).alias("search_count"), F.max("ts").alias("last_searched_at"))
    if history is None:
        return new
    old = history.select("query", F.col("search_count").cast("bigint").alias("_c0"),
                         F.col("last_searched_at").alias("_t0"))
    both = old.join(new, "query", "full_outer")
    return both.select("query",
                       (F.coalesce("_c0", F.lit(0)) + F.coalesce("search_count", F.lit(0))).alias("search_count"),
                       F.greatest("_t0", "last_searched_at").alias("last_searched_at"))


def prune_search_history(history: DataFrame, keep: int = 100) -> DataFrame:
    """Rank every term by count (desc) then term; ``kept`` marks the top ``keep``."""
    ranked = global_rank(history, [F.col("search_count").desc(), F.col("query").asc()])
    return ranked.select("query", "search_count", F.col("rank").cast("int").alias("rank"),
                         (F.col("rank") <= keep).alias("kept"))


def popular_searches(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched terms with count and last search time."""
    best = top_k(history, [F.col("search_count").desc(), F.col("query").asc()], k)
    return best.select("rank", F.col("query").alias("term"), F.col("search_count").alias("count"),
                       F.col("last_searched_at").alias("last_searched"))


def idf_weight(n: int, df: int) -> float:
    """log10(N / df)^2, the squared inverse document frequency (0 for df = 0)."""
    return math.log10(n / df) ** 2 if df else 0.0
