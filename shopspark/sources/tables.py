"""Declared schemas of the shop tables and readers that apply them.

Every job reads its tables through :func:`read_table`, which applies the
declared schema (never inferred), so Parquet column pruning and filter
pushdown work and a file with a missing column still reads (as nulls).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType()
MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_AUDIT = (("created_at", TS), ("updated_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("id", L), ("name", S), ("description", S), ("is_active", B), *_AUDIT),
    "accounts": _schema(("id", L), ("name", S), ("email", S), ("password", S), ("role", S), ("avatar", S),
                        ("is_active", B), *_AUDIT),
    "products": _schema(("id", L), ("name", S), ("description", S), ("price", MONEY), ("category_id", L),
                        ("brand", S), ("stock", I), ("images", T.ArrayType(S)), ("average_rating", RATING),
                        ("rating_count", I), ("is_active", B), *_AUDIT),
    "purchases": _schema(("id", L), ("user_id", L), ("total_amount", MONEY), ("status", S),
                         ("shipping_address_street", S), ("shipping_address_city", S),
                         ("shipping_address_state", S), ("shipping_address_zip_code", S),
                         ("shipping_address_country", S), ("payment_method", S), ("payment_status", S),
                         ("order_notes", S), *_AUDIT),
    "purchase_lines": _schema(("id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("price", MONEY),
                              *_AUDIT),
    "payments": _schema(("id", L), ("order_id", L), ("payment_method", S), ("transaction_id", S),
                        ("amount", MONEY), ("currency", S), ("status", S), ("gateway_response", S),
                        ("failure_reason", S), ("processed_at", TS), *_AUDIT),
    "reviews": _schema(("id", L), ("user_id", L), ("product_id", L), ("rating", I), ("title", S), ("comment", S),
                       ("is_verified_purchase", B), ("helpful_count", I), ("is_active", B), *_AUDIT),
    "carts": _schema(("id", L), ("user_id", L), ("session_id", S), ("expires_at", TS), ("total_amount", MONEY),
                     ("item_count", I), *_AUDIT),
    "cart_lines": _schema(("id", L), ("cart_id", L), ("product_id", L), ("quantity", I), ("price", MONEY),
                          ("added_at", TS), *_AUDIT),
    "wishlists": _schema(("id", L), ("user_id", L), ("product_id", L), ("added_at", TS), *_AUDIT),
    "api_requests": _schema(("seq", L), ("ts", TS), ("client_id", S), ("user_id", L), ("method", S), ("path", S),
                            ("status_code", I), ("user_agent", S), ("body", S)),
    "card_entries": _schema(("id", L), ("user_id", L), ("card_number", S), ("expiry_month", S), ("expiry_year", S),
                            ("cvv", S), ("created_at", TS)),
    "gateway_events": _schema(("seq", L), ("received_at", TS), ("event_id", S), ("payload", S)),
}

# Column defaults declared by the shop's models, applied where a value is null
# or the column is absent from the files.
MODEL_DEFAULTS: dict[str, dict[str, object]] = {
    "products": {"images": [], "stock": 0, "average_rating": 0, "rating_count": 0, "is_active": True},
}


def _default_column(value: object, dtype: T.DataType) -> Column:
    if isinstance(value, list) and not value:
        return F.array().cast(dtype)
    return F.lit(value).cast(dtype)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema, values as stored."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def apply_defaults(df: DataFrame, name: str) -> DataFrame:
    """Replace nulls by the model defaults of table ``name``; column order is the declared one."""
    defaults = MODEL_DEFAULTS.get(name, {})
    cols = []
    for field in SCHEMAS[name].fields:
        c = F.col(field.name)
        if field.name in defaults:
            c = F.coalesce(c, _default_column(defaults[field.name], field.dataType))
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its fixed schema and column order, filling model defaults.

    Extra file columns are dropped by the declared read schema; absent ones read
    as null and then take the default, if the model declares one.
    """
    return apply_defaults(read_table(spark, data_dir, name), name)


@dataclass
class Shop:
    """Lazily read shop tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def load_shop(spark: SparkSession, data_dir: str) -> Shop:
    return Shop(spark, data_dir)
