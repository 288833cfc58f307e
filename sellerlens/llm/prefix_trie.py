"""The trie of shared beginnings of conversations.

Every distinct sequence of first turns is a node. A node is known by a digest
over the positions and contents of its turns, so a conversation of n turns is
a chain of n + 1 small rows and no text is compared or moved.

Conversations are first grouped by whole blocks of turns: those that enter a
block at the same node and leave it at the same node take the same way through
it and are one class with one representative. Single turns are looked at only
for the representatives, and their counts are added up only inside blocks
where several classes set out from one node.

Sums over subtrees need no recursion. The smallest id that passes a node owns
it, and a conversation owns an unbroken stretch up to its end. What sharing
saves below a node is therefore the bytes that its members spend between that
node and the start of their own stretch, a plain sum over members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.frames import join_null_safe
from sellerlens.session import work_dir

#: Turns in a block.
BLOCK = 8
#: Ids joined into one piece of a node's list of ends.
PIECE = 50_000


def _slice_starts(parts: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Sums of a conversation's earlier slices, for the few conversations that span slices.

    Slices are cut from one sorted order, so at most one conversation of a
    slice began before it: the result has no more rows than there are slices.
    """
    earlier = Window.partitionBy("conv").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("conv", "slice").agg(*[v.alias(k) for k, v in totals.items()])
    combine = {k: F.bit_xor(k) if k in ("p", "q") else F.sum(k) for k in totals}
    return (sums.select("conv", "slice", F.lag("slice").over(Window.partitionBy("conv").orderBy("slice")).alias("before"),
                        *[v.over(earlier).alias(f"{k}_0") for k, v in combine.items()])
            .filter("before IS NOT NULL").drop("before"))


def _paths(turns: DataFrame, ids: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv, node, parent, size, upto``: each conversation's way down the trie, the root included.

    ``node`` and ``parent`` start with their depth; ``upto`` has the bytes of
    all turns down to the node. The turns are cut into slices of one sorted
    order, so a conversation of any length is spread over many tasks.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(F.col(id_col).alias("conv"), F.lit(1).alias("kind"), F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("t"),
                        F.xxhash64(F.lit(1), role, text).alias("u"), F.octet_length(text).cast("long").alias("size")).filter("conv IS NOT NULL")
    zero = F.lit(0).cast("long")
    roots = (rows.select("conv").union(ids.select(id_col)).filter("conv IS NOT NULL").distinct()
             .select("conv", F.lit(0), F.lit(None), zero, zero, zero))
    order = [F.col("conv"), F.col("kind"), F.col("turn").asc_nulls_first(), F.col("t")]
    slices = (rows.union(roots).repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv", "t", "u", "size", F.monotonically_increasing_id().alias("place")).checkpoint()
              .withColumn("slice", F.shiftrightunsigned("place", 33)))

    inside = Window.partitionBy("conv", "slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.broadcast(_slice_starts(slices, {"n": F.count(F.lit(1))}))
    deep = slices.join(starts, ["conv", "slice"], "left").withColumn("depth", F.coalesce("n_0", zero) + F.row_number().over(inside) - 1)
    deep = deep.withColumn("p", F.xxhash64("depth", "t", "u")).withColumn("q", F.xxhash64(F.lit(1), "depth", "t", "u")).drop("n_0").checkpoint()

    starts = F.broadcast(_slice_starts(deep, {"p": F.bit_xor("p"), "q": F.bit_xor("q"), "size": F.sum("size")}))
    before = lambda c: F.coalesce(F.col(f"{c}_0"), zero)
    p, q = (F.bit_xor(c).over(inside).bitwiseXOR(before(c)) for c in ("p", "q"))
    sums = deep.join(starts, ["conv", "slice"], "left").select(
        "conv", "depth", "size", F.col("p").alias("own_p"), F.col("q").alias("own_q"), p.alias("p"), q.alias("q"),
        (F.sum("size").over(inside) + before("size")).alias("upto"))
    parent = F.struct((F.col("depth") - 1).alias("depth"), F.col("p").bitwiseXOR(F.col("own_p")).alias("p"), F.col("q").bitwiseXOR(F.col("own_q")).alias("q"))
    return sums.select("conv", F.struct("depth", "p", "q").alias("node"), parent.alias("parent"), "size", "upto",
                       F.floor(F.col("depth") / BLOCK).alias("block")).checkpoint()


def _end_digests(ends: DataFrame) -> DataFrame:
    """``depth, p, q, ends_sha256``: digest of the comma-joined ids that end at each node.

    Many tasks join sorted ids into pieces; only the pieces of a node meet in
    one task, which passes them through the digest one after the other.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = zip(*(batch[c].to_pylist() for c in ("depth", "p", "q")))
            out, at, texts = [], 0, batch["text"].to_pylist()
            for node, same in groupby(nodes):
                stop = at + sum(1 for _ in same)
                out += [(*node, batch["place"][i].as_py(), ",".join(texts[i:min(stop, i + PIECE)])) for i in range(at, stop, PIECE)]
                at = stop
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["depth", "p", "q", "place", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch[c].to_pylist() for c in ("depth", "p", "q", "piece"))))
        done = []
        for node, pieces in groupby(rows, lambda r: r[:3]):
            sha = hashlib.sha256()
            for i, (*_, piece) in enumerate(pieces):
                sha.update(("," if i else "").encode() + piece.encode())
            done.append((*node, sha.hexdigest()))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["depth", "p", "q", "ends_sha256"])
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["depth", "p", "q", "ends_sha256"])

    order = ["depth", "p", "q", "conv"]
    sorted_ids = (ends.select("node.*", "conv").repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("depth", "p", "q", F.monotonically_increasing_id().alias("place"), F.col("conv").cast("string").alias("text")))
    pieces = sorted_ids.mapInArrow(join_ids, "depth long, p long, q long, place long, piece string")
    return (pieces.repartition("p", "q").sortWithinPartitions("depth", "p", "q", "place")
            .mapInArrow(digest, "depth long, p long, q long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``conv_id`` is the smallest id that begins so, ``parent_conv_id`` that of
    the beginning one turn shorter, ``n_convs`` counts the conversations,
    ``n_children`` the ways they go on and ``n_leaves`` the beginnings below
    that nobody continues. ``saved_tokens`` has the bytes that the subtree
    saves by storing each node's text once. ``ends_sha256`` is the digest of
    the ids of the conversations that end there.

    Turns count in the order of ``turn``, null first; null roles and texts are
    empty. Rows without a conversation id belong to none and are left out.
    ``ids`` may add conversations that have no turns. Other columns are
    ignored; without any conversation the result is empty.
    """
    work_dir(turns.sparkSession)
    ids = turns.select(id_col).limit(0) if ids is None else ids
    paths = _paths(turns, ids, id_col, turn_col, role_col, text_col)

    # Whole blocks first: a class enters and leaves its block at the same nodes.
    blocks = paths.groupBy("conv", "block").agg(F.min("parent").alias("start"), F.max(F.struct("node", "upto")).alias("last")).checkpoint()
    way = [F.col("block"), F.col("start"), F.col("last.node").alias("end")]
    classes = blocks.groupBy(*way).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n"))
    forks = classes.groupBy("start").agg((F.count(F.lit(1)) > 1).alias("forked"))
    taken = paths.join(classes.join(forks, "start").select("conv", "block", "n", "forked"), ["conv", "block"]).checkpoint()

    # Single turns only where siblings part.
    place = ["node", "parent", "size", "upto"]
    refined = taken.filter("forked").groupBy(*place).agg(F.min("conv").alias("conv"), F.sum("n").alias("n"))
    nodes = taken.filter("NOT forked").select(*place, "conv", "n").unionByName(refined)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(above, "parent", "left").join(children, "node", "left").fillna(0, ["n_children"]).checkpoint()

    # Bytes before each conversation's own stretch; all of its bytes if it owns nothing.
    begins = ~F.col("conv").eqNullSafe(F.col("parent_conv"))
    own = nodes.groupBy("conv").agg(F.min(F.when(begins, F.col("upto") - F.col("size"))).alias("begin"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    ends = blocks.groupBy("conv").agg(F.max("last").alias("last")).select("conv", F.col("last.node").alias("node"), F.col("last.upto").alias("all_bytes"))
    shares = ends.join(own, "conv", "left").select("conv", F.coalesce("begin", "all_bytes").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = blocks.join(shares, "conv").groupBy(*way).agg(F.min("conv").alias("conv"), F.sum("shared").alias("shared"), F.min("shared").alias("least"),
                                                         F.sum("leaf").alias("leaves")).drop("start", "end")
    # Only the smallest id of a class can have begun its own stretch inside the block.
    passed = F.col("upto") - F.col("size")
    saved = F.col("shared") - F.col("n") * passed + F.greatest(F.lit(0), passed - F.col("least"))
    below = taken.join(sums, ["conv", "block"]).groupBy("node").agg(F.sum(saved).alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    whole = nodes.join(below, "node").select("node.*", "conv", "parent_conv", "n", "n_children", "n_leaves", "saved_tokens")
    return (join_null_safe(whole, _end_digests(ends), ["depth", "p", "q"])
            .select(F.col("conv").alias(id_col), "depth", F.col("parent_conv").alias(f"parent_{id_col}"), F.col("n").alias("n_convs"), "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
