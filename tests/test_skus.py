"""SKU cleaning rules against a plain-Python statement of the same rules."""

import os
import re

import pytest
from pyspark.sql import functions as F

from sellerlens.functions import skus as S
from tests.conftest import data_root

SUF = re.compile(r"(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2})")


def py_clean(s):
    if s is None:
        return None
    t = s.strip(" ")
    return None if t == "" or t.startswith("amzn.gr.") else t


def py_suffixes(s, passes=2):
    x = py_clean(s)
    if x is None:
        return None
    for _ in range(passes):
        for sep in ("_", "-", " "):
            if sep in x:
                i = x.rindex(sep)
                if SUF.fullmatch(x[i + 1:].strip(" ")):
                    x = x[:i].rstrip("_ ")
                    break
    x = x.rstrip("_ ")
    return x or None


def py_segments(s):
    x = py_clean(s)
    if x is None:
        return None
    x = re.sub(r"-(IDE|CA|IFR|NL)$", "", x).strip(" ")
    for sep in ("__", "_"):
        if sep in x:
            x = x[:x.rindex(sep)].strip(" ")
    return x or None


CASES = [
    # (input, suffix rule, segment rule)
    ("AB12-UK", "AB12", "AB12-UK"),
    ("AB12__AMZ", "AB12", "AB12"),
    ("AB12-IDE", "AB12-IDE", "AB12"),
    ("AB12-IDE-FBA", "AB12-IDE", "AB12-IDE-FBA"),
    ("AB12-JK_AMZ", "AB12", "AB12-JK"),
    ("A1+B2_AMD", "A1+B2", "A1+B2"),
    ("amzn.gr.AB12-VG", None, None),
    ("   ", None, None),
    ("PLAIN", "PLAIN", "PLAIN"),
    ("AB - UK", "AB", "AB - UK"),
    ("AB_ UK", "AB", "AB"),
    ("X1 AMDE", "X1", "X1 AMDE"),
    ("A___B", "A", "A"),
    ("_UK", None, None),
    ("AB12-uk", "AB12-uk", "AB12-uk"),
]


def test_documented_examples(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "sku string")
    got = df.select("sku", S.strip_sku_suffixes("sku").alias("a"), S.strip_sku_segments("sku").alias("b")).collect()
    by = {r.sku: (r.a, r.b) for r in got}
    for raw, suf, seg in CASES:
        assert by[raw] == (suf, seg), raw
        assert (py_suffixes(raw), py_segments(raw)) == (suf, seg), raw


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_rules_match_plain_python_on_every_sku(spark, dataset):
    root = os.path.join(data_root(), dataset)
    skus = (spark.read.parquet(os.path.join(root, "listings.parquet")).select("sku")
            .unionByName(spark.read.parquet(os.path.join(root, "order_lines.parquet")).select("sku"))
            .unionByName(spark.read.parquet(os.path.join(root, "listings.parquet")).select(F.col("mapped_sku").alias("sku")))
            .filter("sku is not null").distinct())
    rows = skus.select("sku", S.strip_sku_suffixes("sku", 1).alias("p1"), S.strip_sku_suffixes("sku").alias("p2"),
                       S.strip_sku_segments("sku").alias("seg")).collect()
    assert rows
    for r in rows:
        assert r.p1 == py_suffixes(r.sku, 1), r.sku
        assert r.p2 == py_suffixes(r.sku, 2), r.sku
        assert r.seg == py_segments(r.sku), r.sku
