"""Sales, organic traffic, ads and returns of every listing and day, side by side.

Each source is summed to one row per listing and day before the sources meet,
and they meet by stacking rows, not by joining. So no source can multiply
another's figures, and a day that only one source knows is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.frames import pick_one
from sellerlens.functions.money import WIDE, exact_sum, money_sum
from sellerlens.operators.catalog import order_ref_id
from sellerlens.operators.sales import completed_lines

KEYS = {"day": "date", "channel": "int", "store": "bigint", "market_place": "string", "ref_id": "string"}
MEASURES = {"orders": "bigint", "units": "bigint", "revenue": WIDE, "impressions": "bigint", "clicks": "bigint",
            "ad_spend": "decimal(18,2)", "ad_sales": "decimal(18,2)", "returns": "bigint"}


def _keyed(rows: DataFrame, day: str, channel, store: str, market_place: str, ref_id) -> DataFrame:
    """Rows with the five key columns in front; rows without a listing id or a date are left out."""
    keys = [F.to_date(day), channel, F.col(store), F.col(market_place), ref_id]
    named = [k.cast(kind).alias(f"k_{name}") for k, (name, kind) in zip(keys, KEYS.items())]
    return rows.select(*named, "*").filter(F.col("k_ref_id").isNotNull() & F.col("k_day").isNotNull())


def _measured(rows: DataFrame, **sums) -> DataFrame:
    """One row per key with the given sums; measures that the source does not know are 0."""
    summed = rows.groupBy(*[F.col(f"k_{name}").alias(name) for name in KEYS]).agg(*[s.alias(name) for name, s in sums.items()])
    return summed.select(*KEYS, *[(F.coalesce(name, F.lit(0)) if name in sums else F.lit(0)).cast(kind).alias(name)
                                  for name, kind in MEASURES.items()])


def listing_day_facts(lines: DataFrame, traffic: DataFrame, ad_daily: DataFrame, amazon_returns: DataFrame,
                      ebay_returns: DataFrame) -> DataFrame:
    """One row per day, channel, store, marketplace and listing found in any of the sources.

    Sales are completed lines of the three shop channels, reloaded ones once. Of traffic rows stored twice the
    smallest id counts. A null store or marketplace is a group of its own.
    """
    sold = _keyed(completed_lines(lines, sources=[1, 2, 3]), "order_date", F.col("source"), "order_sub_source", "market_place", order_ref_id())
    seen = _keyed(traffic, "date", F.col("which_channel"), "sub_source", "market_place", F.col("ref_id"))
    seen = pick_one(seen, [f"k_{name}" for name in KEYS], [F.col("id").asc()])
    ads = ad_daily.filter((F.col("record_type") == "ad") & F.col("source").isin(1, 2) & (F.col("ref_id") != "0"))
    ads = _keyed(ads, "date", F.col("source"), "sub_source_id", "marketplace", F.col("ref_id"))
    amazon = _keyed(amazon_returns, "request_date", F.lit(1), "sub_source", "market_place", F.col("asin"))
    ebay = _keyed(ebay_returns.filter(F.col("res_his_order") == 0), "request_date", F.lit(2), "sub_source", "market_place_code", F.col("item_id"))
    parts = [
        _measured(sold, orders=F.countDistinct("order_id"), units=F.sum("quantity"), revenue=exact_sum("order_total")),
        _measured(seen, impressions=F.sum("impression"), clicks=F.sum("click")),
        _measured(ads, ad_spend=money_sum("spend"), ad_sales=money_sum("sales")),
        _measured(amazon, returns=F.count(F.lit(1))),
        _measured(ebay, returns=F.count(F.lit(1))),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    facts = stacked.groupBy(*KEYS).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in MEASURES.items()])
    return facts.withColumn("revenue", F.round("revenue", 2).cast("double"))
