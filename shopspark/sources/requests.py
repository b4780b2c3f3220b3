"""The shop's API request log as typed command tables.

Each logged request has a ``seq`` (arrival order), a ``ts``, a method, a path
(with ids and query string) and an optional JSON body. Helpers here select
the rows of one route (copies with the same ``seq`` count once), split the
route from its query string, and read body fields with a fixed shape using
Spark's VARIANT type: ``try_parse_json`` yields null for text that is not
JSON, so malformed bodies are told apart from missing fields.
"""

from __future__ import annotations

from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT_TEXT = r"^-?[0-9]+\z"
_NUM_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def route(col: Column | str = "path") -> Column:
    """The path before '?'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"^[^?]*", 0)


def query_string(col: Column | str = "path") -> Column:
    """The text after the first '?', or an empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract(c, r"\?(.*)\z", 1), F.lit(""))


def route_requests(api_requests: DataFrame, method: str, pattern: str) -> DataFrame:
    """Requests with ``method`` whose route fully matches ``pattern``, each ``seq`` once.

    The method and route filters run before the de-duplication, so only the
    route's rows are shuffled by ``seq``.
    """
    rows = api_requests.filter((F.col("method") == method) & route().rlike(f"^(?:{pattern})\\z"))
    return rows.dropDuplicates(["seq"])


def path_id(segment_from_end: int = 1) -> Column:
    """An integer id taken from the route's path segments (1 = the last one); null if not an integer."""
    seg = F.element_at(F.split(route(), "/"), -segment_from_end)
    return F.when(seg.rlike(_INT_TEXT), seg.try_cast("bigint"))


def body() -> Column:
    """The body as VARIANT; null when absent or not valid JSON."""
    return F.try_parse_json(F.col("body"))


def is_json_body() -> Column:
    return F.try_parse_json(F.col("body")).isNotNull()


def field_type(v: Column, path: str) -> Column:
    """Type name of a JSON field ('STRING', 'BIGINT', 'DECIMAL(..)', 'OBJECT', ...), null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_text(v: Column, path: str) -> Column:
    """A scalar field as text (numbers in their JSON spelling); null when absent, JSON null, or nested."""
    t = field_type(v, path)
    return F.when(~t.startswith("OBJECT") & ~t.startswith("ARRAY") & (t != "VOID"),
                  F.try_variant_get(v, path, "string"))


def json_string(v: Column, path: str) -> Column:
    """A field that is a JSON string; null for any other type."""
    return F.when(field_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_int(v: Column, path: str) -> Column:
    """An integer field (a JSON integer or a string of digits); null when not an integer."""
    text = F.trim(json_text(v, path))
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def json_number(v: Column, path: str, dtype: str = "decimal(38,10)") -> Column:
    """A numeric field (a JSON number or a numeric string); null when not a number."""
    text = F.trim(json_text(v, path))
    return F.when(text.rlike(_NUM_TEXT), text.try_cast(dtype))


def decode_query(text: str) -> dict[str, str]:
    """Decode a URL query string into a specification dict (last value wins)."""
    return dict(parse_qsl(text, keep_blank_values=True))


def query_param(name: str, col: Column | str = "path") -> Column:
    """One URL-decoded query-string parameter of the path, or null."""
    qs = query_string(col)
    raw = F.regexp_extract(F.concat(F.lit("&"), qs), r"&" + _re_escape(name) + r"=([^&]*)", 1)
    present = F.concat(F.lit("&"), qs).rlike(r"&" + _re_escape(name) + r"=")
    return F.when(present, F.try_url_decode(raw))


def _re_escape(name: str) -> str:
    out = []
    for ch in name:
        out.append("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch)
    return "".join(out)
