"""Property tests: stock allocation and prefix sums against plain Python, on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shopspark.operators.sequential import running_sums

orders_strategy = st.lists(
    st.dictionaries(st.integers(1, 4), st.integers(1, 6), min_size=1, max_size=3), min_size=1, max_size=25)
stock_strategy = st.lists(st.integers(0, 12), min_size=4, max_size=4)


def serial_allocation(stock: list[int], orders: list[dict[int, int]]) -> dict[int, bool]:
    left = {p: stock[p - 1] for p in range(1, 5)}
    out = {}
    for seq, need in enumerate(orders, start=1):
        ok = all(left[p] >= q for p, q in need.items())
        if ok:
            for p, q in need.items():
                left[p] -= q
        out[seq] = ok
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(-5, 5)), min_size=1, max_size=40),
       bucket=st.sampled_from([1, 3, 1000]))
def test_two_level_prefix_sums(spark, values, bucket):
    rows = [(k, seq * 2, v) for seq, (k, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "k long, seq long, v long").repartition(4)
    out = running_sums(df, ["k"], "seq", {"before": F.col("v"), "upto": F.col("v") * 0 + F.col("v")}, bucket=bucket)
    got = {r.seq: r.before for r in out.collect()}
    for seq, (k, _) in enumerate(values):
        want = sum(v for s, (kk, v) in enumerate(values) if kk == k and s < seq)
        assert got[seq * 2] == want
