"""Near duplicates and benchmark passages against brute force, on rows made up for the tests."""
import glob
import random
import re
import tempfile
import time

import corpus_pipeline
from sellerlens.functions.graph import connected_components
from sellerlens.llm import decontamination, near_duplicates

SCHEMA = "doc_id long, text string, source string, f string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_texts(seed=3, n=60):
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Éclair", "<|", "Ünder"]
    texts = []
    for i in range(n):
        base = texts[r.randrange(len(texts))].split(" ") if texts and r.random() < 0.6 else r.choices(vocabulary, k=r.choice([3, 40, 120]))
        base = list(base)
        for _ in range(r.choice([0, 1, 1, 2])):
            base[r.randrange(len(base))] = r.choice(vocabulary)
        texts.append(" ".join(base))
    return texts + [None, "", " \n", "one two", "One  two", "x " * 30_000]


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected_groups(rows):
    sets, group = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = sets[a] & sets[b]
                if both and 100 * len(both) >= 85 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicate_groups_equal_brute_force(spark):
    rows = list(enumerate(made_texts()))
    df = spark.createDataFrame([(i, t, None, "extra") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(df).collect()}
    assert got == expected_groups(rows)
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {i for i, g in got.items() if g[2]}


def test_the_pipeline_drops_copies_at_four_fifths(spark):
    rows = []
    for i in range(0, 600, 2):
        words = [f"{i}w{k}" for k in range(94)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:84] + [f"{i}v{k}" for k in range(10)]))]
    a, b = shingle_set(rows[0][1]), shingle_set(rows[1][1])
    assert 0.8 <= len(a & b) / len(a | b) < 0.81
    df = spark.createDataFrame([(i, t, None, "x") for i, t in rows], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.drop_copies(spark, df, "").collect()} == set(range(0, 600, 2))


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    words = " ".join(f"w{i}" for i in range(100))
    rows = [(1, words), (1, words), (2, words), (None, words), (None, words), (None, words + " end"), (None, "else"), (None, "else"), (7, "x"), (7, "y")]
    df = spark.createDataFrame([(i, t, None, "x") for i, t in rows], SCHEMA)
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, len(r.text)) for r in kept.collect()) == [(0, 4), (1, len(words)), (7, 1)]


def test_a_large_family_of_similar_texts(spark):
    # Every text changes other words of one base, so some pairs are linked and many just miss it.
    r, base = random.Random(1), [f"w{i}" for i in range(150)]
    rows = []
    for i in range(300):
        words = list(base)
        for _ in range(r.choice([0, 1, 2, 3, 5, 6])):
            words[r.randrange(150)] = f"v{r.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame([(i, t, None, "x") for i, t in rows], SCHEMA)
    got = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in near_duplicates.near_duplicate_groups(df).collect()}
    assert got == expected_groups(rows)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def test_contamination_equals_brute_force(spark):
    r = random.Random(5)
    items = [(i, " ".join(r.choices("abcdefghij", k=k))) for i, k in enumerate([10, 14, 30, 3, 1, 0])] + [(7, None), (1, "Zz top!")]
    texts = [None, "", "a, b", "zz-TOP", "éa"]
    for i in range(40):
        words = r.choices("abcdefghijklmn", k=r.choice([2, 9, 50]))
        item = items[r.randrange(len(items))][1] or ""
        at = r.randrange(len(words))
        texts.append(" ".join(words[:at]) + ". " + item.upper() + "\n" + " ".join(words[at:]))
    windows = {}
    for i, t in items:
        w = plain_words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    expected = {}
    for i, t in enumerate(texts):
        w, hit, found = plain_words(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        expected[i] = (len(w), len(hit), sorted(found))
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {x.doc_id: (x.n_words, x.n_hit, x["items"]) for x in decontamination.contamination(docs, benchmark).collect()}
    assert got == expected
    clean = decontamination.decontaminate(docs, benchmark)
    assert {x.doc_id for x in clean.collect()} == {i for i, e in expected.items() if not e[1]}
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_grouping_leaves_no_shuffle_files(spark):
    """Every round of the grouping shuffles; the files of finished rounds must not pile up on the disks."""
    folder = spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    files = lambda: set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*"))
    base = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i in range(8)], "doc_id long, text string")
    before = files()
    groups = near_duplicates.near_duplicate_groups(docs)
    # Spark removes the files in the background.
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before
    assert {r.component_id for r in groups.collect()} == {0}


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i + 1, i) for i in range(20, 60)] + [(100, i) for i in range(101, 110)] + [(100, 105), (7, 7), (110, 109), (3, 2), (2, 3)]
    nodes = spark.range(120).withColumnRenamed("id", "node")
    got = dict(connected_components(spark.createDataFrame(pairs, "a long, b long"), nodes).collect())
    assert got == {i: 20 if 20 <= i <= 60 else 100 if 100 <= i <= 110 else 2 if i == 3 else i for i in range(120)}
