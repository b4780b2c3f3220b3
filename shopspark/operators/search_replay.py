"""Answer every logged product-search request in bulk: its page, total and facets.

A search request carries ``q``, ``category``, ``minPrice``, ``maxPrice``,
``brand``, ``inStock``, ``minRating``, ``sortBy``, ``page`` and ``limit``.
Distinct specifications are answered once and joined back to the requests.

Text matching never pairs a search text with every product. The folded
search texts are cut into n-grams (n = 3, or the whole text when shorter),
active products' folded name, description and brand into n-grams of the same
sizes, and the two meet in an equi-join on the gram. A product is a candidate for a text
when one of its fields holds all of the text's grams, and a containment test
confirms it. An empty text matches every active product; those specifications
meet products through an equi-join on the category ids they allow, so the work
is the match set. Categories (a small fixed table) are resolved per
specification with a broadcast. Relevance uses the TF-IDF of
``search.relevance``, with document frequencies from a token join over all
products. Pages are cut with a distributed per-specification rank.

Each request's answer is one row: ``total_items``, the page as an array of
products, and the three facets (categories, brands, price range).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions.text import fold, trim_ws
from shopspark.operators.analytics import realized_lines, review_stats_by_product, units_by_product
from shopspark.operators.ordering import rank_within
from shopspark.operators.replay import _before_page, _count
from shopspark.operators.search import _MIN_TOKEN, _TOKEN
from shopspark.session import checkpoint_shared
from shopspark.sources import requests as R

_NUM = r"^\s*-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
_GRAM = 3
#: Grams or words of search texts that joins send to every task at most, to spare a shuffle of all products' texts.
_SENT_KEYS = 500_000
_NO_CATEGORY = -(2 ** 62)
BRAND_FACET_SIZE = 20


def search_requests(api_requests: DataFrame) -> DataFrame:
    """Search requests with decoded parameters, ``match_id`` (what matches) and ``spec_id`` (the answer)."""
    reqs = R.route_requests(api_requests, "GET", "/api/search")
    p = {name: R.query_param(name) for name in ("q", "category", "minPrice", "maxPrice", "brand", "inStock",
                                               "minRating", "sortBy", "page", "limit")}

    def number(text):
        return F.when(text.rlike(_NUM), F.trim(text).cast("decimal(38,10)"))

    spec = reqs.select(
        "seq", F.coalesce(p["q"], F.lit("")).alias("q"),
        F.when(F.trim(p["category"]) != "", p["category"]).alias("f_category"),
        number(p["minPrice"]).alias("f_min"), number(p["maxPrice"]).alias("f_max"),
        F.when(p["brand"] != "", p["brand"]).alias("f_brand"),
        (F.lower(F.coalesce(p["inStock"], F.lit(""))) == "true").alias("f_in_stock"),
        number(p["minRating"]).cast("double").alias("min_rating"),
        F.coalesce(p["sortBy"], F.lit("relevance")).alias("sort_by"),
        _count(p["page"], 1).alias("page"), _count(p["limit"], 20).alias("limit"))
    spec = spec.withColumn("fq", fold("q"))
    # Ids are the values themselves, as text that names each one given, so that no two specifications can share one.
    spec = spec.withColumn("match_id", F.to_json(F.struct("fq", "f_category", "f_min", "f_max", "f_brand",
                                                                 "f_in_stock")))
    return spec.withColumn("spec_id", F.to_json(F.struct("match_id", "q", "min_rating", "sort_by", "page", "limit")))


def _grams(text: Column, n: Column) -> Column:
    """All substrings of length ``n`` of ``text``, repeats included (the whole text when it is shorter)."""
    # Looking ahead at each letter reads a text once; cutting by place would count from the start every time.
    every = F.regexp_extract_all(text, F.concat(F.lit("(?s)(?=(.{"), n.cast("string"), F.lit("})).")), F.lit(1))
    return F.when(F.length(text) < n, F.array(text)).otherwise(every)


def _looked_up(keys: DataFrame) -> DataFrame:
    """``keys`` stored for joins that keep the rows holding one; few of them go to every task, many are shuffled."""
    keys = checkpoint_shared(keys)
    return F.broadcast(keys) if keys.count() <= _SENT_KEYS else keys


def text_matches(texts: DataFrame, products: DataFrame) -> DataFrame:
    """(fq, id) for every non-empty folded text ``fq`` and active product whose name, description or
    brand contains it."""
    q = texts.filter(F.length("fq") > 0).select("fq").distinct().withColumn(
        "n", F.least(F.length("fq"), F.lit(_GRAM)))
    q_grams = q.select("fq", "n", F.explode(_grams(F.col("fq"), F.col("n"))).alias("gram")).distinct()
    need = q_grams.groupBy("fq").agg(F.count(F.lit(1)).alias("_need"))
    wanted = _looked_up(q_grams.select("n", "gram").distinct())
    sizes = sorted(r[0] for r in q.select("n").distinct().collect())
    if not sizes:
        return texts.sparkSession.createDataFrame([], "fq string, id long")
    active = products.filter(F.col("is_active"))
    docs = None
    for field in ("name", "description", "brand"):
        part = active.select(F.col("id"), F.lit(field).alias("field"), fold(F.col(field)).alias("text")).filter(
            F.col("text").isNotNull())
        docs = part if docs is None else docs.unionByName(part)
    # Stored, since every size of grams and the last test read the folded texts again.
    docs = checkpoint_shared(docs)
    doc_grams = None
    for n in sizes:
        part = docs.select("id", "field", F.lit(n).alias("n"),
                           F.explode(_grams(F.col("text"), F.lit(n))).alias("gram"))
        doc_grams = part if doc_grams is None else doc_grams.unionByName(part)
    # Repeats go only now, when few grams are left: within an array, each would be compared with all others.
    relevant = doc_grams.join(wanted, ["n", "gram"], "left_semi").distinct()
    hits = (relevant.join(q_grams, ["n", "gram"]).groupBy("fq", "id", "field")
            .agg(F.count(F.lit(1)).alias("_have")).join(need, "fq").filter(F.col("_have") == F.col("_need")))
    confirmed = hits.join(docs, ["id", "field"]).filter(F.instr(F.col("text"), F.col("fq")) > 0)
    return confirmed.select("fq", "id").distinct()


def relevance_scores(texts: DataFrame, products: DataFrame) -> DataFrame:
    """(q, id, score) for each distinct search text: sum over its distinct tokens of tf x log10(N / df)^2."""
    q_tokens = (texts.select("q").distinct()
                .select("q", F.explode(F.array_distinct(F.filter(
                    F.regexp_extract_all(F.lower("q"), F.lit(f"({_TOKEN})"), 1),
                    lambda t: F.length(t) >= _MIN_TOKEN))).alias("token")))
    doc_text = F.concat_ws(" ", F.coalesce(F.col("name"), F.lit("")), F.coalesce(F.col("description"), F.lit("")))
    doc_tokens = products.select("id", "is_active", F.explode(F.filter(
        F.regexp_extract_all(F.lower(doc_text), F.lit(f"({_TOKEN})"), 1),
        lambda t: F.length(t) >= _MIN_TOKEN)).alias("token"))
    # Stored, since the document frequencies and the scores both read it.
    tf = checkpoint_shared(doc_tokens.join(_looked_up(q_tokens.select("token").distinct()), "token", "left_semi")
                           .groupBy("id", "is_active", "token").agg(F.count(F.lit(1)).alias("tf")))
    n_docs = products.agg(F.count(F.lit(1)).alias("_n"))
    dfreq = tf.groupBy("token").agg(F.count(F.lit(1)).alias("_df")).crossJoin(F.broadcast(n_docs))
    return (tf.filter("is_active").join(dfreq, "token").join(q_tokens, "token")
            .groupBy("q", "id").agg(F.sum(F.col("tf") * F.pow(F.log10(F.col("_n") / F.col("_df")), 2)).alias("score")))


def _allowed_categories(keys: DataFrame, categories: DataFrame, product_keys: DataFrame) -> DataFrame:
    """(match_id, cid) of the category keys each match key allows (``_NO_CATEGORY`` stands for none).

    An integer selects that id; a text selects the categories whose name contains it; without a category,
    or when no name contains the text, every category key found on products is allowed (including ids
    with no category row).
    """
    cats = F.broadcast(categories.select(F.col("id").alias("cid"), fold("name").alias("_fname")))
    every = product_keys.select(F.col("cat_key").alias("cid")).distinct()
    k = keys.select("match_id", "f_category").withColumn(
        "_int", F.when(F.trim("f_category").rlike(r"^-?[0-9]+\z"), F.trim("f_category").cast("bigint")))
    named = (k.filter(F.col("f_category").isNotNull() & F.col("_int").isNull())
             .join(cats, F.instr(F.col("_fname"), fold("f_category")) > 0).select("match_id", "cid"))
    has_named = named.select("match_id").distinct()
    return (k.filter(F.col("_int").isNotNull()).select("match_id", F.col("_int").alias("cid"))
            .unionByName(named)
            .unionByName(k.filter(F.col("_int").isNull()).join(has_named, "match_id", "left_anti")
                         .select("match_id").crossJoin(every)))


def _matches(keys: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """(match_id, product columns) for every match key and active product satisfying it."""
    active = products.filter(F.col("is_active")).select(
        "id", "name", "brand", "price", "stock", "created_at", "category_id",
        F.coalesce(F.col("category_id"), F.lit(_NO_CATEGORY)).alias("cat_key"))
    allowed = _allowed_categories(keys, categories, active)
    texts = text_matches(keys, products)
    with_text = (keys.filter(F.length("fq") > 0).join(texts, "fq").join(active, "id")
                 .join(allowed, ["match_id"]).filter(F.col("cid") == F.col("cat_key")).drop("cid"))
    no_text = (keys.filter(F.length("fq") == 0).join(allowed, "match_id")
               .join(active, F.col("cid") == F.col("cat_key")).drop("cid"))
    cand = with_text.unionByName(no_text)
    keep = (F.coalesce(F.col("price") >= F.col("f_min"), F.col("f_min").isNull())
            & F.coalesce(F.col("price") <= F.col("f_max"), F.col("f_max").isNull())
            & (F.col("f_brand").isNull() | F.coalesce(F.instr(fold("brand"), fold("f_brand")) > 0, F.lit(False)))
            & (~F.col("f_in_stock") | (F.col("stock") > 0)))
    return cand.filter(keep).select("match_id", "id", "name", "brand", "price", "stock", "created_at", "category_id")


def _facets(matched: DataFrame, categories: DataFrame) -> DataFrame:
    """Per match key: category counts, the top brand groups, and the price range."""
    active_cats = categories.filter(F.col("is_active")).select(F.col("id").alias("category_id"), "name")
    per_cat = (matched.groupBy("match_id", "category_id").agg(F.count(F.lit(1)).alias("product_count"))
               .join(F.broadcast(active_cats), "category_id")
               .groupBy("match_id").agg(F.sort_array(F.collect_list(F.struct(
                   "category_id", "name", "product_count"))).alias("category_facet")))
    groups = (matched.filter(F.col("brand").isNotNull())
              .groupBy("match_id", fold(trim_ws("brand")).alias("_key"))
              .agg(F.min("brand").alias("brand"), F.count(F.lit(1)).alias("product_count")))
    ranked = rank_within(groups, ["match_id"], [F.col("product_count").desc(), F.col("brand").asc()], "rank")
    per_brand = (ranked.filter((F.col("rank") <= BRAND_FACET_SIZE) & (F.col("_key") != ""))
                 .groupBy("match_id").agg(F.sort_array(F.collect_list(F.struct(
                     F.col("rank").cast("int").alias("rank"), "brand", "product_count"))).alias("brand_facet")))
    prices = matched.groupBy("match_id").agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return per_cat.join(per_brand, "match_id", "full_outer").join(prices, "match_id", "full_outer")


_SORT_VALUE = {
    "price_low": lambda: F.col("price").cast("double"),
    "price_high": lambda: -F.col("price").cast("double"),
    "rating": lambda: -F.col("avg_rating"),
    "newest": lambda: -F.unix_micros("created_at").cast("double"),
    "popularity": lambda: -F.col("total_sold").cast("double"),
}


def _sort_value() -> Column:
    expr = None
    for name, make in _SORT_VALUE.items():
        cond = F.col("sort_by") == name
        expr = F.when(cond, make()) if expr is None else expr.when(cond, make())
    return expr.otherwise(-F.col("score"))


def search_request_replay(api_requests: DataFrame, products: DataFrame, categories: DataFrame, reviews: DataFrame,
                          lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per search request: total_items, its page of products and the facets of its matches."""
    reqs = checkpoint_shared(search_requests(api_requests))
    keys = reqs.select("match_id", "fq", "f_category", "f_min", "f_max", "f_brand", "f_in_stock").dropDuplicates(
        ["match_id"])
    matched = checkpoint_shared(_matches(keys, products, categories))
    specs = reqs.select("spec_id", "match_id", "q", "min_rating", "sort_by", "page", "limit").dropDuplicates(
        ["spec_id"])
    revs = review_stats_by_product(reviews).withColumnRenamed("product_id", "id")
    sold = units_by_product(realized_lines(lines, orders)).select(F.col("product_id").alias("id"),
                                                                  F.col("units").alias("total_sold"))
    cat_names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    scores = relevance_scores(reqs.select("q"), products)
    rows = (specs.join(matched, "match_id")
            .join(revs, "id", "left").join(sold, "id", "left")
            .join(F.broadcast(cat_names), "category_id", "left")
            .join(scores, ["q", "id"], "left")
            .withColumn("score", F.round(F.coalesce(F.col("score"), F.lit(0.0)), 9))
            .withColumn("review_count", F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint"))
            .filter(F.col("min_rating").isNull() | (F.col("avg_rating") >= F.col("min_rating"))))
    value = _sort_value()
    ranked = rank_within(rows.withColumn("_v", value).withColumn("_null", F.col("_v").isNull()), ["spec_id"],
                         [F.col("_null").asc(), F.col("_v").asc(), F.col("id").asc()], "rank")
    first = _before_page()
    on_page = (F.col("rank") > first) & (F.col("rank") <= first + F.col("limit"))
    pages = ranked.groupBy("spec_id").agg(
        F.max("rank").alias("total_items"),
        F.sort_array(F.collect_list(F.when(on_page, F.struct(
            "rank", F.col("id").alias("product_id"), "name", "price", "category_name", "avg_rating", "review_count",
            "total_sold")))).alias("products"))
    facets = _facets(matched, categories)
    answers = checkpoint_shared(
        specs.select("spec_id", "match_id").join(pages, "spec_id", "left")
        .join(facets, "match_id", "left").drop("match_id"))
    zero = F.lit(0).cast("decimal(10,2)")
    out = reqs.join(answers, "spec_id", "left")
    return out.select(
        "seq", "q", "sort_by", "page", "limit", F.coalesce("total_items", F.lit(0)).alias("total_items"),
        F.coalesce("products", F.array()).alias("products"),
        F.coalesce("category_facet", F.array()).alias("category_facet"),
        F.coalesce("brand_facet", F.array()).alias("brand_facet"),
        F.coalesce("min_price", zero).alias("min_price"), F.coalesce("max_price", zero).alias("max_price"))
