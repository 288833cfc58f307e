"""Mixing sources to token targets by entropy balancing.

Every source gets a target number of words. Among all document rates between
0 and ``most`` that meet the targets, the one of greatest entropy is taken: it
departs least from using each document once. Its dual has one multiplier per
source, which tilts the odds of a document exponentially with its length, and
is solved by Newton steps over counts of documents by source and length. The
rates are then rounded into whole copies along each source's documents from
long to short, so the rounding errors of neighbours cancel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.ordering import hand_out, running_total
from sellerlens.session import work_dir

#: Rates are summed as whole multiples of this fraction, so that totals do not depend on the order of addition.
UNIT = 2 ** -24
TOLERANCE = 1e-7


def word_count(text: str = "text"):
    """Number of runs of anything but ASCII white space; 0 for null."""
    words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words per source: ``source, source_no, source_size, target``.

    ``weights`` repeat along the sources in code point order, null last. All
    targets add up to ``share`` of all words. A target above ``most`` times
    its source is cut to that, and the rest goes to the others by weight.
    The windows here see one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    no = F.row_number().over(order).cast("long") - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = (sources.withColumn("source_no", no).withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    # Sources reach their limits in this order as the words given per unit of weight rise to a common level.
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / left)
    open_ = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    common = F.max(open_).over(everything)
    return levels.withColumn("common", common).select(
        "source", "source_no", "source_size",
        F.least(F.col("limit"), F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target"))


def _rate(most: float):
    """Rate of a document: between 0 and ``most``, 1/2 of it at tilt 0; whole sources at their limit get ``most``."""
    odds = F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.col("tilt") * F.col("size") / F.col("scale"))))
    return F.when(F.col("full"), F.lit(float(most))).when(F.col("size") == 0, F.lit(1.0)).otherwise(most / (1 + odds))


def tilts(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Multiplier of every source, found by Newton steps kept inside a shrinking bracket.

    Each step is one aggregation over the counts of documents by source and
    length. The loop ends when every source is within ``TOLERANCE`` of its target.
    """
    lengths = (sizes.groupBy("source_no", "size").agg(F.count(F.lit(1)).alias("documents"))
               .filter(F.col("size") > 0).checkpoint())
    scale = lengths.groupBy("source_no").agg(
        (F.sum(F.col("size") * F.col("size") * F.col("documents")) / F.sum(F.col("size") * F.col("documents"))).alias("scale"))
    part = F.col("target") / (F.col("source_size") * most)
    state = (targets.join(scale, "source_no").withColumn("full", part >= 1 - TOLERANCE)
             .withColumn("tilt", F.when(F.col("full"), 0.0).otherwise(F.log(part / (1 - part))))
             .withColumns({"low": F.lit(-1e9), "high": F.lit(1e9)}).checkpoint())
    columns = ["source_no", "source_size", "target", "scale", "full", "tilt", "low", "high"]
    state = state.select(columns)
    while True:
        rate, words = _rate(most), F.col("size") * F.col("documents")
        slope = rate * (1 - rate / most) * F.col("size") / F.col("scale")
        sums = lengths.join(state, "source_no").groupBy("source_no").agg(
            F.sum(rate * words).alias("taken"), F.sum(slope * words).alias("slope"))
        moved = state.join(sums, "source_no").withColumn("excess", F.col("taken") - F.col("target"))
        off = moved.withColumn("off", ~F.col("full") & (F.abs("excess") > TOLERANCE * F.col("target")))
        off = (off.withColumn("high", F.when(F.col("excess") > 0, F.col("tilt")).otherwise(F.col("high")))
               .withColumn("low", F.when(F.col("excess") < 0, F.col("tilt")).otherwise(F.col("low"))))
        newton = F.col("tilt") - F.try_divide("excess", "slope")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        step = F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        off = off.withColumn("tilt", F.when(F.col("off"), step).otherwise(F.col("tilt"))).checkpoint()
        state = off.select(columns)
        if off.filter("off").isEmpty():
            return state.withColumn("tilt", F.round("tilt", 7))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many copies of each document the mix uses.

    Returns one row per input row: the id, ``size`` (words), ``source_size``,
    ``target`` (words wanted from its source) and ``copies`` (0 to ``most``).
    Null texts have no words; documents without words are used once and change
    nothing. A null source is a source of its own, last in order. Other
    columns are ignored; an empty table gives an empty result.
    """
    work_dir(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most).checkpoint()
    named = targets.select(F.col("source").alias("__source"), "source_no")
    sized = sizes.join(named, F.col("source").eqNullSafe(F.col("__source"))).select("id", "source_no", "size")
    rated = sized.join(tilts(sized, targets, most), "source_no", "left")
    rated = rated.withColumn("rate", F.round(F.coalesce(_rate(most), F.lit(1.0)) / UNIT).cast("long"))
    order = [F.col("size").desc(), F.col("id")]
    summed = running_total(rated.select("id", "source_no", "size", "rate"), "source_no", order, F.col("rate"), "before")
    rounded = lambda total: F.floor(total * F.lit(UNIT) + 0.5)
    copies = rounded(F.col("before") + F.col("rate")) - rounded(F.col("before"))
    return (summed.withColumn("copies", copies).join(targets.drop("source"), "source_no")
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **how) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`plan_mix` says, all columns kept."""
    plan = plan_mix(docs, id_col, text_col, source_col, **how).select(id_col, F.col("copies").alias("__copies"))
    out = hand_out(docs, plan, id_col, [text_col, source_col])
    return (out.filter(F.col("__copies") > 0)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))).select(*docs.columns))
