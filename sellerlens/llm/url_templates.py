"""Web addresses allowed or blocked by host and path template.

Explicit rules decide the addresses they fit. Those decisions are the labels
from which the rest is judged. The paths of each host form a tree: segments
that vary become wildcards, and branches whose share of blocked pages does not
differ from that of their siblings are merged. A template is blocked when the
share of blocked pages under it, drawn towards that of its host, is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.session import work_dir

#: Segments beyond this depth are one wildcard together.
DEPTH = 5
#: A segment is kept as it is if this share of the host's pages at its depth, and this number, have it.
FIXED_SHARE, FIXED_PAGES = 0.05, 5
#: Branches are merged if they differ from their siblings by fewer standard errors.
SIMILAR = 2.0
#: The host's share counts like so many labelled pages, and so does the general share for a host.
PRIOR_PAGES = 5.0
BLOCK_ABOVE = 0.6


def host(url: str) -> Column:
    """Lower-cased (A-Z) host between ``://`` and the path; empty if there is none."""
    raw = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str) -> Column:
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """``(verdict, rule)`` of the longest rule that fits columns ``host`` and ``path``, else null.

    A rule is a host and the beginning of a path, like ``example.org/es/``; it
    holds for the host and all its subdomains.
    """
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(out)
    return out


def path_templates(paths: DataFrame) -> DataFrame:
    """Template of each ``host, path`` from its ``pages``, ``labelled`` and ``blocked`` counts.

    Returns the rows with an array ``template``. Works on distinct paths, so
    a page repeated a million times weighs on no task.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", DEPTH + 1)
    rows = paths.withColumn("segments", F.slice(segments, 1, DEPTH)).withColumn("deeper", F.size(segments) > DEPTH)
    parts = rows.select("host", "path", "pages", F.posexplode("segments").alias("depth", "segment"))
    seen = parts.groupBy("host", "depth", "segment").agg(F.sum("pages").alias("n"))
    level = seen.groupBy("host", "depth").agg(F.sum("n").alias("total"))
    fixed = seen.join(level, ["host", "depth"]).filter((F.col("n") >= FIXED_PAGES) & (F.col("n") >= FIXED_SHARE * F.col("total")))
    kept = parts.join(fixed.select("host", "depth", "segment", F.lit(True).alias("fixed")), ["host", "depth", "segment"], "left")
    value = F.when(F.col("fixed"), F.col("segment")).otherwise("*")
    templates = kept.groupBy("host", "path").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("depth", value.alias("s")))), lambda x: x["s"]).alias("template"))
    rows = rows.join(templates, ["host", "path"])
    rows = rows.withColumn("template", F.when(F.col("deeper"), F.concat("template", F.array(F.lit("**")))).otherwise(F.col("template")))
    return rows.drop("segments", "deeper")


def merge_branches(templates: DataFrame) -> DataFrame:
    """``host, template, merged``: templates after similar siblings became one, from the deepest level up."""
    sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    tree = templates.groupBy("host", "template").agg(*sums).withColumn("merged", F.col("template"))
    for depth in reversed(range(DEPTH)):
        open_ = F.transform("merged", lambda s, i: F.when(i == depth, F.lit("*")).otherwise(s))
        tree = tree.withColumn("siblings", open_)
        branch = tree.groupBy("host", "merged", "siblings").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
        whole = branch.groupBy("host", "siblings").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
        share = (F.col("all_k") + 1) / (F.col("all_n") + 2)
        apart = F.abs(F.col("k") - F.col("n") * share) > SIMILAR * F.sqrt(F.col("n") * share * (1 - share))
        decided = branch.join(whole, ["host", "siblings"]).select("host", "merged", apart.alias("apart"))
        tree = tree.join(decided, ["host", "merged"]).withColumn("merged", F.when(F.col("apart"), F.col("merged")).otherwise(F.col("siblings")))
        tree = tree.select("host", "template", "labelled", "blocked", "merged").checkpoint()
    return tree


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every address: the id, ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    ``rule`` is the explicit rule that decided, else null. Null addresses and
    those without ``://`` have an empty host and path. Other columns are
    ignored; an empty table gives an empty result.
    """
    parsed = pages.select(F.col(id_col), host(url_col).alias("host"), path(url_col).alias("path"))
    rule = matching_rule(rules)
    blocked = rule["verdict"] == "block"
    paths = (parsed.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages")).withColumn("labelled", F.when(rule.isNull(), 0).otherwise(F.col("pages")))
             .withColumn("blocked", F.when(blocked, F.col("pages")).otherwise(0)))
    work_dir(pages.sparkSession)
    templates = path_templates(paths.checkpoint()).checkpoint()
    tree = merge_branches(templates)
    overall = tree.agg(F.sum("blocked").alias("a"), F.sum("labelled").alias("b")).select(((F.col("a") + 1) / (F.col("b") + 4)).alias("overall"))
    hosts = tree.groupBy("host").agg(F.sum("blocked").alias("host_blocked"), F.sum("labelled").alias("host_labelled"))
    usual = (F.col("host_blocked") + PRIOR_PAGES * F.coalesce("overall", F.lit(0.0))) / (F.col("host_labelled") + PRIOR_PAGES)
    merged = tree.groupBy("host", "merged").agg(F.sum("blocked").alias("k"), F.sum("labelled").alias("n"))
    # The general share is a single row.
    share = merged.join(hosts, "host").join(F.broadcast(overall)).withColumn(
        "share", (F.col("k") + PRIOR_PAGES * usual) / (F.col("n") + PRIOR_PAGES)).select("host", "merged", "share")
    judged = (templates.select("host", "path", "template").join(tree.select("host", "template", "merged"), ["host", "template"])
              .join(share, ["host", "merged"]).select("host", "path", "share", F.concat_ws("/", F.lit(""), "merged").alias("template")))
    found = F.when(F.col("share") > BLOCK_ABOVE, "block").otherwise("allow")
    return parsed.join(judged, ["host", "path"]).withColumn("r", rule).select(
        id_col, "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", found).alias("verdict"), "template")
