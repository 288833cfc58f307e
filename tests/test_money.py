"""Money helpers: exact sums that do not depend on partitioning, and half-up ratios of whole numbers."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellerlens.functions.money import int_ratio, money_sum, pct


def half_up(num: int, den: int, dp: int, scale: int) -> Decimal | None:
    if den == 0:
        return None
    return (Decimal(scale * num) / Decimal(den)).quantize(Decimal(1).scaleb(-dp), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 6, 10 ** 6), st.integers(-500, 500)), min_size=1, max_size=40))
def test_int_ratio_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", int_ratio("n", "d", 2).alias("r"), pct("n", "d", 1).alias("p")).collect()
    for r in got:
        assert r["r"] == half_up(r["n"], r["d"], 2, 1)
        assert r["p"] == half_up(r["n"], r["d"], 1, 100)


def test_ratio_on_exact_half_boundaries(spark):
    # 1/8 = 0.125 and -1/8 round away from zero; 5/2000 is 0.0025
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, -8), (5, 2000), (0, 3), (7, 0)], "n long, d long")
    got = [r["r"] for r in df.select(int_ratio("n", "d", 2).alias("r")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("-0.13"), Decimal("0.00"), Decimal("0.00"), None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 2))),
                min_size=1, max_size=60))
def test_money_sum_is_exact_whatever_the_partitioning(spark, values):
    expected = sum((Decimal(repr(v)) for v in values if v is not None), Decimal(0))
    expected = expected.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for parts in (1, 3, 7):
        got = df.repartition(parts).agg(money_sum("v").alias("s")).collect()[0]["s"]
        assert got == expected
    by_group = df.withColumn("g", F.lit(1)).repartition(5).groupBy("g").agg(money_sum("v").alias("s")).collect()
    assert by_group[0]["s"] == expected
