import numpy as np
from pyspark.sql import functions as F

from sellerlens.llm import mixing, ordering, sharding

SCHEMA = "doc_id long, text string, source string, f string"


def made_documents(spark, n=1500):
    r = np.random.default_rng(2)
    sources = ["b", "a", None, "c", "a"]
    rows = [(i, "w " * int(r.lognormal(3, 1)), sources[i % 5], "x") for i in range(n)]
    return spark.createDataFrame(rows + [(n, None, "a", None), (n + 1, "", None, None)], SCHEMA)


def filled(sizes, weights, total, most):
    """Targets by giving out what is left again and again."""
    given, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_ and total - sum(given) > 1e-9:
        left, share = total - sum(given), sum(weights[i] for i in open_)
        for i in list(open_):
            given[i] += left * weights[i] / share
            if given[i] >= most * sizes[i]:
                given[i] = most * sizes[i]
                open_.discard(i)
    return given


def test_mix_meets_targets(spark):
    docs = made_documents(spark)
    plan = mixing.plan_mix(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    assert len(plan) == docs.count() and plan.copies.between(0, 2).all()
    by = plan.assign(taken=plan.copies * plan["size"], source=plan.source.fillna("~")).groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert np.allclose(by.target, filled(list(by["size"]), [5, 2, 1, 5], 1.5 * by["size"].sum(), 2))
    assert (abs(by.taken / by.target - 1) < 0.02).all()
    assert mixing.plan_mix(docs).toPandas().sort_values("doc_id").copies.tolist() == plan.sort_values("doc_id").copies.tolist()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()


def test_hypergeometric_law(spark):
    got = spark.range(20_000).select(sharding.hypergeometric(F.lit(300), F.lit(100), F.lit(60), F.rand(1)).alias("n")).toPandas().n
    want = np.random.default_rng(1).hypergeometric(100, 200, 60, 200_000)
    assert abs(got.mean() - want.mean()) < 0.1 and abs(got.std() - want.std()) < 0.1


def test_matrix_has_exact_margins(spark):
    rows = {r.block: r.counts for r in sharding.communication_matrix(spark, 1030, 4, 100, 1).collect()}
    assert [sum(rows[b]) for b in range(11)] == [100] * 10 + [30]
    assert [sum(c) for c in zip(*rows.values())] == [258, 258, 257, 257]


def test_shards_are_exact_and_gapless(spark):
    docs = made_documents(spark).unionByName(made_documents(spark, 20)).withColumn("slot", F.lit("clash"))
    out = sharding.shard_documents(docs, shards=7).toPandas()
    assert len(out) == docs.count() and sorted(out.doc_id) == sorted(r.doc_id for r in docs.collect())
    for _, shard in out.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert out.groupby("shard").size().agg(["min", "max"]).diff().iloc[1] <= 1
    assert sharding.plan_shards(docs.limit(0)).count() == 0


def test_a_third_of_all_rows_may_share_an_id(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TOGETHER", 100)
    rows = [(7 if i % 3 == 0 else None if i % 10 == 1 else i, f"text {i}", "s" if i % 2 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sharded = sharding.shard_documents(docs, shards=4)
    assert sorted((r.shard, r.slot) for r in sharded.collect()) == [(s, i) for s in range(4) for i in range(225)]
    assert sorted(r.text for r in sharded.collect()) == sorted(t for _, t, _ in rows)
    mixed = [r.text for r in mixing.mix_sources(docs).collect()]
    assert 1300 <= len(mixed) <= 1400 and max(map(mixed.count, set(mixed))) <= 2
