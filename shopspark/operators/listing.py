"""Listing specifications: filter, sort, project and page a table.

A specification is the decoded query string of a listing endpoint, a dict of
text pairs such as ``{'price[gte]': '100', 'brand': 'norvik', 'sort': '-price'}``.
Each term becomes one Column predicate; the AND of them is a single ``filter``,
so plain comparisons on plain columns reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopspark.functions.text import fold, fold_literal, fold_pattern
from shopspark.functions.times import period_start, ts_lit, to_utc
from shopspark.operators.ordering import global_rank, paginate, positive_int

# Specification keys that steer paging and projection rather than filter.
RESERVED_KEYS = ("page", "sort", "limit", "fields", "search", "is_active")

OPERATORS = ("eq", "ne", "gt", "gte", "lt", "lte", "in", "notIn", "between", "notBetween", "like", "notLike",
             "startsWith", "endsWith", "substring", "regexp", "notRegexp", "is", "not")

_KEY = re.compile(r"^([^\[\]]+)(?:\[([^\[\]]*)\])?$")


class SpecError(ValueError):
    """A specification names an unknown column or carries a value of the wrong type."""


def _field_type(df: DataFrame, name: str) -> T.DataType:
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    raise SpecError(f"unknown field: {name}")


def _typed(value: str, dtype: T.DataType):
    """Cast a text value to the column's type on the driver, raising on a bad value."""
    text = value.strip()
    try:
        if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return int(text)
        if isinstance(dtype, T.DecimalType):
            d = Decimal(text)
            if not d.is_finite():
                raise InvalidOperation
            return d
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return float(text)
        if isinstance(dtype, T.BooleanType):
            if text.lower() in ("true", "1"):
                return True
            if text.lower() in ("false", "0"):
                return False
            raise ValueError(text)
        if isinstance(dtype, T.TimestampType):
            return to_utc(datetime.fromisoformat(text.replace("Z", "+00:00")))
        if isinstance(dtype, T.StringType):
            return value
    except (ValueError, InvalidOperation) as exc:
        raise SpecError(f"value {value!r} does not fit {dtype.simpleString()}") from exc
    raise SpecError(f"cannot filter a {dtype.simpleString()} column")


def _like_to_regex(pattern: str) -> str:
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "(?s)^" + "".join(out) + r"\z"


def term_predicate(df: DataFrame, field: str, op: str, value: str) -> Column:
    """One ``field[op]=value`` term as a Column; null values never match except ``is null``."""
    dtype = _field_type(df, field)
    col = F.col(field)
    text = isinstance(dtype, T.StringType)
    key = fold(col) if text else col

    def lit(v: str):
        typed = _typed(v, dtype)
        if isinstance(typed, datetime):
            return ts_lit(typed)
        return F.lit(fold_literal(typed)) if text else F.lit(typed).cast(dtype)

    def items(v: str) -> list[str]:
        return [x for x in v.split(",")]

    if op == "eq":
        return key == lit(value)
    if op == "ne":
        return key != lit(value)
    if op in ("gt", "gte", "lt", "lte"):
        cmp = {"gt": key.__gt__, "gte": key.__ge__, "lt": key.__lt__, "lte": key.__le__}[op]
        return cmp(lit(value))
    if op in ("in", "notIn"):
        vals = [lit(v) for v in items(value)]
        pred = key.isin(*vals)
        return pred if op == "in" else (col.isNotNull() & ~pred)
    if op in ("between", "notBetween"):
        bounds = items(value)
        if len(bounds) != 2:
            raise SpecError(f"{field}[{op}] needs two bounds")
        pred = key.between(lit(bounds[0]), lit(bounds[1]))
        return pred if op == "between" else (col.isNotNull() & ~pred)
    if op in ("like", "notLike"):
        # Wildcards % and _ keep their meaning; the rest is literal and folded.
        pred = key.rlike(_like_to_regex(fold_literal(value))) if text else \
            col.cast("string").rlike(_like_to_regex(value))
        return pred if op == "like" else (col.isNotNull() & ~pred)
    if op in ("startsWith", "endsWith", "substring"):
        needle = F.lit(fold_literal(value)) if text else F.lit(value)
        target = key if text else col.cast("string")
        fn = {"startsWith": target.startswith, "endsWith": target.endswith, "substring": target.contains}[op]
        return fn(needle)
    if op in ("regexp", "notRegexp"):
        target = key if text else col.cast("string")
        pred = target.rlike("(?iu)" + (fold_pattern(value) if text else value))
        return pred if op == "regexp" else (col.isNotNull() & ~pred)
    if op in ("is", "not"):
        v = value.strip().lower()
        if v == "null":
            return col.isNull() if op == "is" else col.isNotNull()
        if v in ("true", "false"):
            b = F.lit(v == "true")
            return (col == b) if op == "is" else (col.isNotNull() & (col != b))
        raise SpecError(f"{field}[{op}] takes null, true or false")
    raise SpecError(f"unknown operator {op}")


def spec_predicate(df: DataFrame, spec: dict[str, str], skip: tuple[str, ...] = ()) -> Column:
    """AND of every filter term of ``spec``; reserved keys and unknown operators are skipped."""
    pred = F.lit(True)
    for raw_key, value in spec.items():
        m = _KEY.match(raw_key)
        if not m:
            raise SpecError(f"bad key {raw_key!r}")
        field, op = m.group(1), m.group(2)
        if field in RESERVED_KEYS or field in skip:
            continue
        if op is None:
            op = "eq"
        if op not in OPERATORS:
            continue
        pred = pred & term_predicate(df, field, op, str(value))
    return pred


def filter_by_spec(df: DataFrame, spec: dict[str, str], skip: tuple[str, ...] = ()) -> DataFrame:
    """Rows satisfying every ``field=value`` / ``field[op]=value`` term of ``spec``."""
    return df.filter(spec_predicate(df, spec, skip))


def sort_columns(df: DataFrame, sort: str | None, default: str = "-created_at",
                 tie_break: str = "id") -> list[Column]:
    """Sort keys from a ``'-price,name'`` text: '-' means descending; strings fold case and accents.

    Nulls come first ascending and last descending; ``tie_break`` ascending ends the order.
    """
    text = sort if sort and sort.strip() else default
    cols: list[Column] = []
    for part in text.split(","):
        part = part.strip()
        if not part:
            continue
        desc = part.startswith("-")
        name = part[1:].strip() if desc else part
        dtype = _field_type(df, name)
        key = fold(F.col(name)) if isinstance(dtype, T.StringType) else F.col(name)
        cols.append(key.desc_nulls_last() if desc else key.asc_nulls_first())
    if tie_break:
        cols.append(F.col(tie_break).asc())
    return cols


def sort_by_spec(df: DataFrame, sort: str | None = None, default: str = "-created_at") -> DataFrame:
    """Every row of ``df`` with ``rank`` 1..n in the specified order."""
    return global_rank(df, sort_columns(df, sort, default))


def select_fields(df: DataFrame, fields: str) -> DataFrame:
    """Project onto a comma-separated field list, in order, each name once."""
    names: list[str] = []
    for raw in fields.split(","):
        name = raw.strip()
        if not name:
            continue
        _field_type(df, name)
        if name not in names:
            names.append(name)
    return df.select(*names)


def filter_period(df: DataFrame, period: str | None = "7d", as_of=None, since=None,
                  column: str = "created_at") -> DataFrame:
    """Rows with ``column >= as_of - period`` (no upper bound); ``since`` replaces the bound."""
    return df.filter(F.col(column) >= ts_lit(period_start(period, as_of, since)))


def page_of(df: DataFrame, spec: dict[str, str], default_sort: str = "-created_at",
            default_limit: int = 10) -> DataFrame:
    """Apply a specification's sort and page to ``df``."""
    return paginate(df, sort_columns(df, spec.get("sort"), default_sort), spec.get("page", 1),
                    spec.get("limit", default_limit), default_limit)


def list_products(products: DataFrame, categories: DataFrame, spec: dict[str, str]) -> DataFrame:
    """The product listing: active products, optional category by name, spec filters, sort and page.

    The category name is resolved with a semi-join (no collect): when no
    category has that name, no category filter applies.
    """
    active = products.filter(F.col("is_active"))
    cat_name = spec.get("category")
    if cat_name is not None:
        named = categories.filter(fold("name") == F.lit(fold_literal(cat_name))).select(F.col("id").alias("_cid"))
        any_named = named.agg((F.count(F.lit(1)) > 0).alias("_has"))
        active = (active.crossJoin(F.broadcast(any_named))
                  .join(named, active["category_id"] == named["_cid"], "left")
                  .filter(~F.col("_has") | F.col("_cid").isNotNull())
                  .drop("_has", "_cid"))
    matched = filter_by_spec(active, spec, skip=("category",))
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category_name"))
    page = page_of(matched, spec)
    return (page.join(cats, page["category_id"] == cats["_cat_id"], "left")
            .select("rank", "id", "name", "price", "category_id", "category_name", "total_items", "total_pages"))


def product_detail(products: DataFrame, categories: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Active products by id (a DataFrame with column ``id``, or all) with category id and name."""
    active = products.filter(F.col("is_active"))
    if ids is not None:
        active = active.join(ids.select("id").distinct(), "id", "left_semi")
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category_name"))
    return (active.join(cats, active["category_id"] == cats["_cat_id"], "left")
            .select("id", "name", "price", "stock", "category_id", "category_name"))


def user_profiles(accounts: DataFrame, active_only: bool = False) -> DataFrame:
    """Accounts without the password column; optionally only active (true or null) accounts."""
    out = accounts.drop("password")
    if active_only:
        out = out.filter(F.coalesce(F.col("is_active"), F.lit(True)))
    return out.select("id", "name", "email", "role", "avatar", "is_active", "created_at", "updated_at")


__all__ = ["filter_by_spec", "sort_by_spec", "select_fields", "filter_period", "paginate", "list_products",
           "product_detail", "user_profiles", "spec_predicate", "sort_columns", "page_of", "SpecError",
           "positive_int"]
