"""Request-log audits: rate limits, slow-down delays and suspicious content.

Windows are clock-aligned 15-minute UTC intervals. Request numbers inside a
(client, [class,] window) group come from a distributed whole-table rank minus
the group's first rank (``ordering.rank_within``), so no group, however busy,
is funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions.times import floor_minutes
from shopspark.operators.ordering import rank_within

# Requests allowed per client and 15-minute window, by route class.
RATE_LIMITS = {"auth": 5, "api": 100, "payment": 10}
WINDOW_MINUTES = 15

_WS = r"[\p{IsWhite_Space}]"
# Script, SQL-injection and command patterns the shop's security logger looks for (lower-case text).
SUSPICIOUS_PATTERNS = (
    r"<script[^>]*>.*?</script>",
    r"javascript:",
    rf"on[A-Za-z0-9_]+{_WS}*=",
    rf"union{_WS}+select",
    rf"drop{_WS}+table",
    rf"exec{_WS}*\(",
    r"xp_",
)


def route_class(path: Column | str = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return (F.when(p.startswith("/api/auth/"), "auth")
            .when(p.startswith("/api/payments/"), "payment")
            .otherwise("api"))


def requests_once(api_requests: DataFrame) -> DataFrame:
    """Each logged request once (rows equal in ``seq`` are copies)."""
    return api_requests.dropDuplicates(["seq"])


def rate_limit_audit(api_requests: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Number each client's requests per route class and window; flag those beyond the class limit."""
    lim = {**RATE_LIMITS, **(limits or {})}
    reqs = requests_once(api_requests).select(
        "seq", "ts", "client_id", route_class().alias("route_class"),
        floor_minutes("ts", WINDOW_MINUTES).alias("window_start"))
    limit_col = F.when(F.col("route_class") == "auth", lim["auth"]).when(
        F.col("route_class") == "payment", lim["payment"]).otherwise(lim["api"])
    numbered = rank_within(reqs, ["client_id", "route_class", "window_start"], [F.col("ts").asc(), F.col("seq").asc()],
                           "n")
    return numbered.select("seq", "client_id", "route_class", "window_start", F.col("n").cast("bigint").alias("n"),
                           (F.col("n") > limit_col).alias("limited"))


def throttle_delay_audit(api_requests: DataFrame, after: int = 50, step_ms: int = 500,
                         max_ms: int = 20_000) -> DataFrame:
    """Delay the slow-down rule adds: ``min(max(n - after, 0) x step, max)`` ms, n per client and window."""
    reqs = requests_once(api_requests).select(
        "seq", "ts", "client_id", floor_minutes("ts", WINDOW_MINUTES).alias("window_start"))
    numbered = rank_within(reqs, ["client_id", "window_start"], [F.col("ts").asc(), F.col("seq").asc()], "n")
    return (numbered.withColumn("n", F.col("n").cast("bigint"))
            .select("seq", "client_id", "window_start", "n",
                    F.least(F.greatest(F.col("n") - after, F.lit(0)) * step_ms, F.lit(max_ms))
                    .cast("bigint").alias("delay_ms")))


def suspicious(col: Column) -> Column:
    """True when the lower-cased value matches any suspicious pattern (null never matches)."""
    pattern = "|".join(f"(?:{p})" for p in SUSPICIOUS_PATTERNS)
    return F.coalesce(F.lower(col).rlike(pattern), F.lit(False))


def suspicious_requests(api_requests: DataFrame, columns: tuple[str, ...] = ("user_agent", "path", "body")) -> DataFrame:
    """Requests with a suspicious value in any scanned column, naming the matching columns."""
    matched = F.array_compact(F.array(*[F.when(suspicious(F.col(c)), F.lit(c)) for c in columns]))
    return (requests_once(api_requests)
            .select("seq", "client_id", matched.alias("matched_columns"))
            .filter(F.size("matched_columns") > 0))


# The shop's list of payment methods: id, display name, type, supported.
PAYMENT_METHODS = (
    ("credit_card", "Credit Card", "card", True),
    ("debit_card", "Debit Card", "card", True),
    ("paypal", "PayPal", "wallet", False),
    ("stripe", "Stripe", "gateway", True),
    ("cash_on_delivery", "Cash on Delivery", "cod", True),
)


def payment_method_list(spark) -> DataFrame:
    return spark.createDataFrame(list(PAYMENT_METHODS),
                                 "method_id string, method_name string, method_type string, supported boolean")


def label_payment_methods(payments: DataFrame) -> DataFrame:
    """Payments labelled from the five-entry method list (a fixed table, broadcast)."""
    methods = F.broadcast(payment_method_list(payments.sparkSession))
    return (payments.join(methods, payments["payment_method"] == methods["method_id"], "left")
            .select(F.col("id").alias("payment_id"), "payment_method", "method_name", "method_type", "supported"))
