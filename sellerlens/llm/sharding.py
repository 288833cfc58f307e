"""Uniformly shuffled shards of exact size by a hypergeometric communication matrix.

Dealing shuffled rows into shards sends a random number of rows from each
input block to each shard, and those numbers follow a multivariate
hypergeometric law. Here the numbers are drawn first: the table of blocks is
halved again and again, and each half gets its share of every shard. Each
block then shuffles its own rows and deals them out by its numbers, and every
shard shuffles what it received. The result is a uniformly random order with
shard sizes that differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.ordering import hand_out, running_total
from sellerlens.session import work_dir


def _chance(*parts) -> Column:
    """A number from 0 to 1 that the given values decide."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0 ** -53)


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` rows, taken blindly from ``total``, are among the ``marked`` ones.

    ``chance`` picks the value from the distribution. The weights of the
    values are built outwards from the likeliest one by their exact ratios, 12
    standard deviations far, and are added up once to scale ``chance`` and once
    to find the value that it falls on.
    """
    total, marked, drawn = (c.cast("double") for c in (total, marked, drawn))
    top = F.floor((drawn + 1) * (marked + 1) / (total + 2)).cast("double")
    spread = F.sqrt(drawn * marked / total * (1 - marked / total) * (total - drawn) / F.greatest(total - 1, F.lit(1.0)))
    steps = F.sequence(F.lit(1), F.ceil(12 * spread).cast("int") + 12)

    def outwards(s, i):
        up, down = top + i - 1, top - i + 1
        return (s["up"] * (marked - up) * (drawn - up) / ((up + 1) * (total - marked - drawn + up + 1)),
                s["down"] * down * (total - marked - drawn + down) / ((marked - down + 1) * (drawn - down + 1)))

    def add(s, i):
        up, down = outwards(s, i)
        return F.struct(up.alias("up"), down.alias("down"), (s["sum"] + up + down).alias("sum"))

    one = F.lit(1.0)
    weight = F.aggregate(steps, F.struct(one.alias("up"), one.alias("down"), one.alias("sum")), add, lambda s: s["sum"])

    def find(s, i):
        up, down = outwards(s, i)
        found = (F.when(s["left"] < 0, s["found"]).when(s["left"] < up, top + i)
                 .when(s["left"] < up + down, top - i).otherwise(s["found"]))
        left = F.when(s["left"] < up + down, F.lit(-1.0)).otherwise(s["left"] - up - down)
        return F.struct(up.alias("up"), down.alias("down"), left.alias("left"), found.alias("found"))

    left = chance * weight - 1
    start = F.struct(one.alias("up"), one.alias("down"), left.alias("left"), top.alias("found"))
    value = F.aggregate(steps, start, find, lambda s: s["found"])
    return F.when(total == 0, F.lit(0.0)).otherwise(value).cast("long")


def communication_matrix(spark, rows: int, shards: int, block_rows: int, seed: int) -> DataFrame:
    """Rows that each block of ``block_rows`` sends to each shard: ``block, counts``."""
    blocks = max(1, -(-rows // block_rows))
    depth = (blocks - 1).bit_length()
    sizes = F.array(*[F.lit(rows // shards + (s < rows % shards)).cast("long") for s in range(shards)])
    nodes = spark.range(1).select(F.lit(0).cast("long").alias("block"), F.lit(rows).cast("long").alias("rows"), sizes.alias("counts"))
    for level in range(depth):
        half = 2 ** (depth - level - 1)
        first = F.least(F.col("rows"), F.lit(half * block_rows).cast("long"))

        def draw(s, i):
            marked = F.col("counts")[i]
            n = hypergeometric(s["total"], marked, s["drawn"], _chance(F.lit(seed), F.lit(level), F.col("block"), i))
            return F.struct((s["total"] - marked).alias("total"), (s["drawn"] - n).alias("drawn"), F.concat(s["out"], F.array(n)).alias("out"))

        start = F.struct(F.col("rows").alias("total"), first.alias("drawn"), F.array().cast("array<long>").alias("out"))
        taken = F.aggregate(F.sequence(F.lit(0), F.lit(shards - 1)), start, draw, lambda s: s["out"])
        nodes = nodes.withColumn("first", first).withColumn("taken", taken)
        rest = F.zip_with("counts", "taken", lambda a, b: a - b)
        halves = F.array(F.struct("block", F.col("first").alias("rows"), F.col("taken").alias("counts")),
                         F.struct((F.col("block") + half).alias("block"), (F.col("rows") - F.col("first")).alias("rows"), rest.alias("counts")))
        nodes = nodes.select(F.explode(halves).alias("h")).select("h.*").filter(F.col("rows") > 0)
        if level == depth // 2:
            nodes = nodes.repartition("block")
    return nodes.select("block", "counts")


def plan_shards(docs: DataFrame, id_col: str = "doc_id", shards: int = 16, seed: int = 7,
                extra: dict[str, Column] | None = None) -> DataFrame:
    """Shard and place of every row: the id, ``extra`` columns, ``shard`` and ``slot``.

    Shards are numbered from 0, slots of a shard from 0 without gaps, and
    shard sizes differ by one row at most. The same table and seed give the
    same result. Rows may repeat ids or have null ones; each gets a slot of
    its own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work_dir(spark)
    rows = docs.select(F.col(id_col).alias("id"), *[c.alias(n) for n, c in (extra or {}).items()])
    rows = rows.withColumn("all", F.lit(0))
    placed = running_total(rows, "all", [F.col("id")], F.lit(1).cast("long"), "place").checkpoint()
    n = placed.count()
    # At most 4,096 blocks, so the matrix stays small enough to send to every task.
    block_rows = max(4096, -(-n // 4096))
    matrix = communication_matrix(spark, n, shards, block_rows, seed).checkpoint()
    upto = F.transform(F.sequence(F.lit(1), F.lit(shards)),
                       lambda i: F.aggregate(F.slice("counts", F.lit(1), i), F.lit(0).cast("long"), lambda a, b: a + b))
    dealt = (placed.withColumn("block", F.floor(F.col("place") / block_rows))
             .withColumn("rank", F.row_number().over(
                 Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), F.lit("deal"), "place"), "place")))
             .join(F.broadcast(matrix.select("block", upto.alias("upto"))), "block")
             .withColumn("shard", F.size(F.filter("upto", lambda last: last < F.col("rank")))))
    order = [F.xxhash64(F.lit(seed), F.lit("settle"), "place"), F.col("place")]
    slots = running_total(dealt, "shard", order, F.lit(1).cast("long"), "slot")
    return slots.select(F.col("id").alias(id_col), *(extra or {}), "shard", "slot")


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16, seed: int = 7) -> DataFrame:
    """All rows of ``docs`` with their ``shard`` and ``slot``, in order of both.

    Columns of these names in ``docs`` are replaced. A shard is spread over
    as many files as its size asks for.
    """
    rows = docs.drop("shard", "slot")
    placed = hand_out(rows, plan_shards(rows, id_col, shards, seed), id_col, [text_col])
    return placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
