"""Catalogue and SKU identity.

A listing is (ref_id, channel, marketplace, store); its SKU is the mapped SKU
when one is set, else the listing's own. Channel SKUs carry suffixes that
stock SKUs do not, so the bridge to inventory goes through the cleaning rules
in ``sellerlens.functions.skus`` and is checked against the stock table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions import skus as S
from sellerlens.functions.graph import connected_components

LISTING_KEY = ["ref_id", "which_channel", "market_place", "sub_source"]


def listing_sku(trim: bool = True) -> Column:
    """Listing SKU: the mapped SKU unless null or blank, else the listing's own SKU."""
    mapped = F.trim("mapped_sku") if trim else F.col("mapped_sku")
    own = F.trim("sku") if trim else F.col("sku")
    return F.when(mapped.isNull() | (mapped == ""), own).otherwise(mapped)


def seen_skus(listings: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct non-null SKU spellings found in listings and order lines."""
    return (listings.select("sku").unionByName(lines.select("sku"))
            .filter(F.col("sku").isNotNull()).distinct())


def strip_sku_suffixes(skus: DataFrame, col: str = "sku") -> DataFrame:
    """Each SKU with its candidate base SKU by the suffix rule."""
    return skus.select(F.col(col).alias("sku"), S.strip_sku_suffixes(col).alias("base_sku"))


def strip_sku_segments(skus: DataFrame, col: str = "sku") -> DataFrame:
    """Each SKU with its inventory SKU by the segment rule."""
    return skus.select(F.col(col).alias("sku"), S.strip_sku_segments(col).alias("base_sku"))


def sku_candidates(col: str = "sku") -> Column:
    """Candidate base SKUs in order of preference, as an array (nulls included)."""
    two = S.strip_sku_suffixes(col, passes=2)
    return F.array(
        S.clean_sku(col),
        S.strip_sku_suffixes(col, passes=1),
        two,
        S.strip_sku_segments(col),
        S.strip_sku_segments(two),
    )


def verify_base_skus(skus: DataFrame, stock: DataFrame, col: str = "sku") -> DataFrame:
    """The first candidate base SKU that exists in stock; verified, ambiguous or unresolved.

    Candidates are exploded with their position and semi-matched against the
    distinct stock SKUs; the distinct stock SKU set is what gets joined, so
    stock rows are never multiplied.
    """
    src = skus.select(F.col(col).alias("sku")).filter(F.col("sku").isNotNull()).distinct()
    cands = src.select("sku", F.posexplode(sku_candidates("sku")).alias("pos", "candidate")) \
               .filter(F.col("candidate").isNotNull())
    stocked = stock.select(F.col("sku").alias("candidate")).distinct()
    hits = cands.join(stocked, "candidate", "left_semi")
    picked = hits.groupBy("sku").agg(
        F.min_by("candidate", "pos").alias("base_sku"),
        F.countDistinct("candidate").cast("int").alias("candidates_stocked"),
    )
    out = src.join(picked, "sku", "left")
    n = F.coalesce("candidates_stocked", F.lit(0)).cast("int")
    status = F.when(n == 1, "verified").when(n > 1, "ambiguous").otherwise("unresolved")
    return out.select("sku", "base_sku", status.alias("status"), n.alias("candidates_stocked"))


def sku_kinds(stock: DataFrame) -> DataFrame:
    """Inventory SKUs classed as combo (``+``), pack (ends ``PK``) or single."""
    kind = F.when(F.col("sku").contains("+"), "combo") \
            .when(F.trim("sku").endswith("PK"), "pack").otherwise("single")
    return stock.groupBy("sku").agg(
        F.countDistinct("location").alias("locations"),
        F.sum("stock").cast("bigint").alias("total_stock"),
    ).select("sku", kind.alias("kind"), "locations", "total_stock")


def sku_variants(stock: DataFrame, base_sku: str) -> DataFrame:
    """Stock SKUs that are variants of ``base_sku`` (packs and combos that contain it)."""
    s = F.col("sku")
    return stock.filter((s == base_sku) | s.startswith(base_sku + "-") | s.contains(base_sku + "+")
                        | s.endswith("+" + base_sku))


def find_listings(listings: DataFrame, keyword: str) -> DataFrame:
    """Listing rows whose title contains ``keyword``, ignoring case."""
    hit = F.lower("title").contains(keyword.lower())
    return listings.filter(F.coalesce(hit, F.lit(False))).select(
        "id", "ref_id", "sku", "which_channel", "market_place", "sub_source",
        "is_parent", "is_child", "wrong_sku", "price", "title")


def listing_coverage(listings: DataFrame) -> DataFrame:
    """Catalogue size per channel and marketplace."""
    child = F.when(F.col("is_child") == 1, F.struct("ref_id", "sub_source"))
    return listings.groupBy("which_channel", "market_place").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.countDistinct(child).alias("child_listings"),
        F.count_if(F.col("wrong_sku") == 0).alias("valid_rows"),
        F.countDistinct("sub_source").alias("stores"),
    )


def order_ref_id() -> Column:
    """The channel's listing id on an order line: ASIN, eBay item or Shopify product."""
    src = F.col("source")
    return F.when(src == 1, F.col("asin")).when(src == 2, F.col("item_id")).when(src == 3, F.col("product_id"))


def identifier_map(lines: DataFrame, channels=(1, 2, 3)) -> DataFrame:
    """Distinct listing-id to SKU pairs seen in orders, with line counts and first/last dates."""
    rows = lines.filter(F.col("source").isin(*channels)).select(
        F.col("source").alias("channel"), order_ref_id().alias("ref_id"), "sku", "order_item_info", "order_date")
    rows = rows.filter(F.col("ref_id").isNotNull() & F.col("sku").isNotNull())
    return rows.groupBy("channel", "ref_id", "sku").agg(
        F.countDistinct("order_item_info").alias("lines"),
        F.min("order_date").alias("first_seen"),
        F.max("order_date").alias("last_seen"),
    )


def bridge_issues(listings: DataFrame) -> DataFrame:
    """Listing keys whose SKU bridge is unsafe: several valid rows, conflicting maps, aliases."""
    valid = F.col("wrong_sku") == 0

    def blank_null(c):
        t = F.trim(c)
        return F.when(valid & (t != ""), t)

    agg = listings.groupBy(*LISTING_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(F.col("wrong_sku") == 1).alias("flagged_rows"),
        F.countDistinct(blank_null("sku")).alias("distinct_skus"),
        F.countDistinct(blank_null("mapped_sku")).alias("distinct_mapped"),
        F.count_if(F.col("sku").startswith(S.ALIAS_PREFIX)).alias("alias_rows"),
    )
    return agg.filter((F.col("valid_rows") > 1) | (F.col("distinct_mapped") > 1) | (F.col("alias_rows") > 0))


# ---------------------------------------------------------------- SKU identity groups

def sku_identity_groups(listings: DataFrame) -> DataFrame:
    """Group every SKU spelling the catalogue links, transitively, into one identity.

    Links are a row's SKU with its mapped SKU, and the SKUs of rows sharing a
    listing key. Rows of one key are linked to the key's smallest SKU rather
    than pairwise, which gives the same groups with one edge per row.
    """
    valid = listings.filter(F.col("wrong_sku") == 0)

    def norm(c):
        t = F.trim(c)
        return F.when(t != "", t)

    rows = valid.select(*LISTING_KEY, norm("sku").alias("s"), norm("mapped_sku").alias("m"))
    nodes = rows.select(F.col("s").alias("node")).unionByName(rows.select(F.col("m").alias("node"))) \
                .filter(F.col("node").isNotNull()).distinct()
    mapped = rows.filter(F.col("s").isNotNull() & F.col("m").isNotNull()).select(F.col("s").alias("a"), F.col("m").alias("b"))
    keyed = rows.filter(F.col("s").isNotNull())
    hub = keyed.groupBy(*LISTING_KEY).agg(F.min("s").alias("hub"))
    shared = keyed.join(hub, LISTING_KEY).select(F.col("s").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(mapped.unionByName(shared), nodes)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("node").alias("sku"), "group_id", "group_size")


# ---------------------------------------------------------------- display titles

#: What text in UTF-8 looks like when read one byte at a time; Ã before other letters is a capital like any other.
GARBLED = r"(Ã[\x{80}-\x{BF}]|â€|�)"


def clean_title() -> Column:
    """A usable display title: set, not blank and without broken encoding."""
    t = F.trim("title")
    return t.isNotNull() & (t != "") & ~t.rlike(GARBLED)


def resolve_titles(listings: DataFrame) -> DataFrame:
    """Best display title for each listing's SKU, by source priority.

    Per listing key and SKU, the first available of: (1) a clean title on that
    listing; (2) a clean title on an Amazon UK listing of the same SKU; (3) a
    clean title of a sibling, i.e. any listing whose SKU has the same base
    SKU; (4) any Amazon title of the SKU; (5) the listing's own title even if
    garbled. Every source is reduced to one row per join key (lowest listing
    id wins) before it is joined, so no key ever pairs rows with each other.
    """
    rows = listings.filter(F.col("wrong_sku") == 0).select(
        *LISTING_KEY, listing_sku().alias("sku"), "id",
        F.trim("title").alias("title"), clean_title().alias("clean"))
    rows = rows.filter(F.col("sku").isNotNull() & (F.col("sku") != ""))
    rows = rows.withColumn("base", F.coalesce(S.strip_sku_suffixes("sku"), F.col("sku")))
    has = F.col("title").isNotNull() & (F.col("title") != "")
    amazon = F.col("which_channel") == 1
    uk = amazon & (F.col("market_place") == "Amazon.co.uk")

    def best(df, keys, name):
        return df.groupBy(*keys).agg(F.min_by("title", "id").alias(name))

    keys = LISTING_KEY + ["sku"]
    own_clean = best(rows.filter(F.col("clean")), keys, "t1")
    uk_clean = best(rows.filter(uk & F.col("clean")), ["sku"], "t2")
    sibling = best(rows.filter(F.col("clean")), ["base"], "t3")
    any_amazon = best(rows.filter(amazon & has), ["sku"], "t4")
    own_any = best(rows.filter(has), keys, "t5")
    out = (rows.select(*keys, "base").distinct()
           .join(own_clean, keys, "left").join(uk_clean, ["sku"], "left")
           .join(sibling, ["base"], "left").join(any_amazon, ["sku"], "left")
           .join(own_any, keys, "left"))
    title = F.coalesce("t1", "t2", "t3", "t4", "t5")
    source = (F.when(F.col("t1").isNotNull(), "own").when(F.col("t2").isNotNull(), "amazon_uk")
              .when(F.col("t3").isNotNull(), "sibling").when(F.col("t4").isNotNull(), "amazon_any")
              .when(F.col("t5").isNotNull(), "own_garbled"))
    return out.select(*keys, title.alias("title"), source.alias("title_source"))
