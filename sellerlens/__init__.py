"""Seller analytics on Spark.

Operators for a seller trading on several marketplaces: return and refund
reports, SKU resolution, revenue and fee profit, stock cover, advertising,
organic traffic funnels and segments, buyer-message support reporting, and
data-quality checks with versioned publishing.

Layout:
    sources    declared schemas of the raw tables and checked readers
    functions  column expressions shared by operators (money, ratios, SKU rules)
    operators  DataFrame -> DataFrame transforms, one module per domain
    plans      ready-made jobs of (spark, tables_root) over the standard layout
    streaming  Structured Streaming versions of running totals
"""

__version__ = "0.1.0"
