"""Common lines, conversation tries and importance draws against brute force, on rows made up for the tests."""
import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from sellerlens.llm import common_lines, prefix_trie, resampling

DOCS = "doc_id long, text string, n string, hash string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


# ---------------------------------------------------------------- lines

def line_key(line):
    return line.strip(" \t\n\x0b\f\r").translate(ASCII_LOWER)


def without_common(rows, least):
    lines = [(i, (t or "").split("\n")) for i, t in rows]
    held = Counter(k for _, ls in lines for k in set(map(line_key, ls)) if k)
    return sorted((i or -1, len(ls), sum(held[line_key(x)] >= least for x in ls), "\n".join(x for x in ls if held[line_key(x)] < least)) for i, ls in lines)


def test_common_lines_equal_brute_force(spark):
    r = random.Random(2)
    pool = ["Alle Rechte", " alle RECHTE\t", "É", "é", "", " ", "a", "b\r", "c c", " a", "x" * 9]
    rows = [(i, "\n".join(r.choices(pool, k=r.choice([1, 2, 5])) + [str(r.randrange(40))])) for i in range(60)]
    # null and empty texts, repeated ids, a null id, a third of all rows with one text, and a very long text
    rows += [(60, None), (61, ""), (1, "a\nb"), (1, "a\nb"), (None, "a\n\n"), (62, "\n".join(["Alle Rechte", "own"] * 30_000))]
    rows += [(100 + i, "same\ntext") for i in range(30)]
    got = common_lines.drop_common_lines(frame(spark, rows), least=4)
    assert sorted((x.doc_id or -1, x.n_lines, x.n_dropped, x.kept) for x in got.collect()) == without_common(rows, 4)
    assert common_lines.drop_common_lines(frame(spark, [])).count() == 0


def test_line_runs_are_merged_and_take_no_batch_twice(spark, scratch):
    r = random.Random(4)
    held = Counter()
    for batch in range(8):
        rows = [[r.randrange(300) for _ in range(6)] + [None] for _ in range(20)]
        held.update(k for row in rows for k in set(row) - {None})
        store = common_lines.LineRuns(spark, scratch, least=5, fan=2)
        for _ in range(2):
            store.add(spark.createDataFrame([(row,) for row in rows], "hashes array<long>"), f"day {batch}")
    assert [len(level) for level in store.levels] == [0, 0, 0, 1] and store.settled
    assert {x.hash for x in store.common().collect()} == {k for k, n in held.items() if n >= 5}


# ---------------------------------------------------------------- tries

def expected_trie(convs):
    """``convs`` maps an id to its list of (role, text)."""
    nodes = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    children = Counter(k[:-1] for k in nodes if k)
    out = []
    for k, members in nodes.items():
        below = [x for x in nodes if x[:len(k)] == k]
        ends = ",".join(map(str, sorted(c for c in members if len(convs[c]) == len(k))))
        out.append((min(members), len(k), min(nodes[k[:-1]]) if k else None, len(members), children[k], sum(not children[x] for x in below),
                    sum((len(nodes[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_conversations(seed, letters, longest, n):
    """Chat turns made up of repeated letters."""
    r, convs = random.Random(seed), {}
    for c in range(n):
        start = convs[r.choice(list(convs))][:r.randrange(longest)] if convs and r.random() < 0.7 else []
        convs[3 * c] = start + [(r.choice(["user", "assistant"]), "é" * r.randrange(letters + 1)) for _ in range(r.choice([0, 0, 1, r.randrange(longest)]))]
    return convs


def test_conversation_trie_equals_brute_force(spark):
    schema = "conv_id long, turn long, role string, text string, node string"
    for made in [(0, 2, 5, 40), (1, 3, 20, 30)]:
        convs = made_conversations(*made)
        convs |= {1000 + i: [("user", "hello"), ("assistant", "")] for i in range(20)}
        rows = [(c, i or None, role, text or None, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
        random.Random(9).shuffle(rows)
        ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
        got = prefix_trie.prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], schema), ids)
        assert sorted(map(tuple, got.collect()), key=str) == expected_trie(convs)
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_one_conversation_may_span_many_tasks(spark):
    # One conversation of 4,000 turns, a second that leaves it after 3,000; range partitions cut both.
    turn = F.when((F.col("c") == 1) & (F.col("id") >= 3000), "b").otherwise("a")
    turns = spark.range(4000).crossJoin(spark.createDataFrame([(0,), (1,)], "c long")).select(
        F.col("c").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), turn.alias("text"))
    got = prefix_trie.prefix_trie(turns)
    assert got.count() == 5001
    top, fork = got.filter("depth = 0").first(), got.filter("depth = 3000").first()
    assert (top.n_convs, top.n_leaves, top.saved_tokens) == (2, 2, 3000) and (fork.n_children, fork.saved_tokens) == (2, 1)


# ---------------------------------------------------------------- draws

def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def expected_draw(rows, target, percent, min_words, buckets, longest):
    def features(text):
        w = words_of(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    s, t = (Counter(b for x in texts for b in features(x)) for texts in ([x for _, x in rows], target))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets))))
    out = {}
    for i, text in rows:
        f = features(text)
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    long_enough = sorted((i for i, text in rows if len(words_of(text)) >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(long_enough[:len(long_enough) * percent // 100]):
        out[i][3] = rank + 1
    return {i: tuple(v) for i, v in out.items()}


def test_draws_equal_brute_force(spark):
    r = random.Random(6)
    rows = [(i, " ".join(r.choices(["Apfel", "é", "the", "a1", "_", "Zug"] + [f"w{k}" for k in range(50)], k=r.choice([3, 30])))) for i in range(500)]
    rows += [(500, None), (501, ""), (502, "- -"), (503, "the " * 50_000)]
    target = ["The apfel, the ZUG.", None, "é é w1 w2"]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        got = resampling.resample(frame(spark, rows), benchmark, percent=30, buckets=97, longest=longest)
        assert {x.doc_id: tuple(x)[1:] for x in got.collect()} == expected_draw(rows, target, 30, 20, 97, longest)


def test_draws_from_odd_tables(spark):
    benchmark = spark.createDataFrame([("a b",)], "text string")
    assert resampling.resample(frame(spark, []), benchmark).count() == 0
    # A third of the rows share an id, some have none: each row keeps a rank of its own.
    rows = [(7 if i % 3 else None if i % 2 else i, "a b c " * 10) for i in range(300)]
    got = resampling.resample(frame(spark, rows), benchmark.limit(0), percent=50).collect()
    assert len(got) == 300 and sorted(x["rank"] for x in got if x["rank"]) == list(range(1, 151))
