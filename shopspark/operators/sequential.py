"""Order-dependent processing of request streams, without funnelling a key through one task.

Two tools:

* :func:`running_sum` - a per-key prefix sum in ``seq`` order, computed in two
  levels (inside ``seq`` buckets, then over bucket totals), so a key holding a
  large share of all rows is spread over many tasks.
* :func:`ordered_fold` - a per-key sequential fold for rules no window function
  expresses. Rows are hash-partitioned by key, sorted by (key, seq) inside each
  partition and streamed through ``mapInPandas`` in Arrow batches; the state of
  the current key is carried across batch boundaries, so memory stays bounded
  by the batch size, not by the size of a key.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the seq buckets used by the two-level prefix sum.
SEQ_BUCKET = 1 << 16


def running_sums(df: DataFrame, keys: list[str], order: str, values: dict[str, Column],
                 inclusive: bool = False, bucket: int = SEQ_BUCKET, agg: str = "sum", neutral=0) -> DataFrame:
    """Add one column per entry of ``values``: the sum of that value over earlier rows of the key.

    ``order`` must be unique within a key. With ``inclusive`` the row's own
    value is included. Computed as bucket-local running sums plus the totals
    of earlier buckets, so one hot key is split across ``order`` buckets.
    ``agg='max'`` gives running maxima instead; ``neutral`` stands for "no
    earlier value" (0 for sums, a value below every input for maxima).
    """
    fn = {"sum": F.sum, "max": F.max}[agg]
    combine = (lambda a, b: a + b) if agg == "sum" else F.greatest
    names = list(values)
    with_b = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket)))
    for i, n in enumerate(names):
        with_b = with_b.withColumn(f"_v{i}", F.coalesce(values[n], F.lit(neutral)))
    frame_end = Window.currentRow if inclusive else -1
    local = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    with_local = with_b
    for i in range(len(names)):
        with_local = with_local.withColumn(f"_l{i}", F.coalesce(fn(f"_v{i}").over(local), F.lit(neutral)))
    totals = with_b.groupBy(*keys, "_bucket").agg(*[fn(f"_v{i}").alias(f"_t{i}") for i in range(len(names))])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)], F.col("_bucket").alias("_kb"), *[
        F.coalesce(fn(f"_t{i}").over(before), F.lit(neutral)).alias(f"_o{i}") for i in range(len(names))])
    # Null-safe: rows whose key is null form one group of their own.
    cond = F.col("_bucket") == F.col("_kb")
    for j, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k{j}"))
    out = with_local.join(offsets, cond).drop("_kb", *[f"_k{j}" for j in range(len(keys))])
    for i, n in enumerate(names):
        out = out.withColumn(n, combine(F.col(f"_o{i}"), F.col(f"_l{i}")))
    drop = ["_bucket"] + [f"_{p}{i}" for i in range(len(names)) for p in ("v", "l", "o")]
    return out.drop(*drop)


def running_sum(df: DataFrame, keys: list[str], order: str, value: Column, out: str,
                inclusive: bool = False, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Add ``out`` = sum of ``value`` over earlier rows of the same key (``order`` ascending)."""
    return running_sums(df, keys, order, {out: value}, inclusive, bucket)


def _ship_by_value(*functions: Callable) -> None:
    """Let tasks carry the fold code itself.

    Executors need not have this package installed: the modules holding the
    fold's Python functions are pickled by value into each task.
    """
    for fn in (_ship_by_value, *functions):
        cloudpickle.register_pickle_by_value(sys.modules[fn.__module__])


def column_names(schema: str) -> list[str]:
    """Field names of a DDL schema string such as ``'a long, b decimal(10,2)'``."""
    names, depth, field = [], 0, ""
    for ch in schema + ",":
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(field.strip().split(" ")[0])
            field = ""
        else:
            field += ch
    return names


def ordered_fold(df: DataFrame, keys: list[str], order: list[str], schema: str,
                 step: Callable[[dict, object], tuple[object, dict]],
                 init: Callable[[dict], object]) -> DataFrame:
    """Fold each key's rows in ``order`` with ``step(row, state) -> (state, output_row)``.

    ``init(first_row)`` gives a key's starting state. Output rows must match
    ``schema``. Keys are independent, so partitions run in parallel.
    """
    _ship_by_value(step, init)
    parts = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    out_cols = column_names(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                key = tuple(rec[k] for k in keys)
                if key != current:
                    current, state = key, init(rec)
                state, row = step(rec, state)
                rows.append(row)
            yield pd.DataFrame(rows, columns=out_cols)

    return parts.mapInPandas(run, schema)


def keyed_fold(df: DataFrame, keys: list[str], order: list[str], schema: str,
               step: Callable[[dict, object], tuple[object, list[dict]]],
               init: Callable[[dict], object],
               finish: Callable[[tuple, object], list[dict]]) -> DataFrame:
    """Like :func:`ordered_fold`, but ``step`` may emit any number of rows and
    ``finish(key, state)`` emits closing rows (such as the key's final state)
    once a key's last row has been folded.
    """
    _ship_by_value(step, init, finish)
    parts = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    out_cols = column_names(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            rows: list[dict] = []
            for rec in pdf.to_dict("records"):
                key = tuple(rec[k] for k in keys)
                if key != current:
                    if current is not None:
                        rows.extend(finish(current, state))
                    current, state = key, init(rec)
                state, out = step(rec, state)
                rows.extend(out)
            if rows:
                yield pd.DataFrame(rows, columns=out_cols)
        if current is not None:
            yield pd.DataFrame(finish(current, state), columns=out_cols)

    return parts.mapInPandas(run, schema)
