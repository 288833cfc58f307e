"""Growth gate jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import gates as G
from sellerlens.sources import Tables


def evaluate_gates(spark: SparkSession, root: str) -> DataFrame:
    """First failed growth gate of every listing and half month."""
    return G.evaluate_gates(Tables(spark, root).gates)


def gate_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Listings per owner, half month and failed gate."""
    return G.gate_distribution(evaluate_gates(spark, root))


def gate_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Scalers, high returns, worsening ranks, falling sessions, low CTR and fading champions."""
    return G.gate_watchlist(evaluate_gates(spark, root))


def gates_passed(spark: SparkSession, root: str) -> DataFrame:
    """Number and details of the gates each listing passed, from the stored results."""
    return G.gates_passed(Tables(spark, root).gates)


def gates_with_sales(spark: SparkSession, root: str) -> DataFrame:
    """The gate each listing fails per half month, beside its revenue, orders, sessions and return rate."""
    t = Tables(spark, root)
    return G.gates_with_sales(t.gates, t.order_lines)
