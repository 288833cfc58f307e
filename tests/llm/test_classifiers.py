"""Held-out accuracy of the fitted operators on texts made up for the tests."""
import random
import re
from collections import Counter

from sellerlens.llm import languages, quality, toxicity, url_templates


def made(r, syllables, n):
    return " ".join("".join(r.choices(syllables, k=r.choice([1, 2, 3]))) for _ in range(n))


def test_toxicity_on_held_out_texts(spark):
    r, rows = random.Random(1), []
    for i in range(400):
        words = made(r, ["the", "an", "ti", "on", "re", "sh"], 60).split()
        toxic = i % 4 == 0
        for _ in range(4 * toxic):
            words.insert(r.randrange(len(words)), r.choice(["idiot", "worthless", "pathetic"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.filter("doc_id < 300").select("doc_id", "toxic"))
    got = {x.doc_id: x.s for x in docs.select("doc_id", toxicity.toxicity_score(model).alias("s")).collect()}
    wrong = sum((got[i] >= 0.3) != bool(t) for i, _, t in rows[300:])
    assert wrong <= 2 and got[1000] == got[1001] < 0.3
    nothing = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.limit(0).select("doc_id", "toxic"))
    assert docs.filter(toxicity.toxicity_score(nothing) >= 0.3).count() == 0


def test_stems_of_built_words_count_as_toxic(spark):
    r, rows = random.Random(5), []
    for i in range(600):
        words = made(r, ["lich", "ung", "ein", "ver", "che", "na"], 50).split()
        if i % 4 == 0:  # a made-up stem with another ending each time
            for _ in range(5):
                words.insert(r.randrange(len(words)), "zorkel" + "".join(r.choices(["lich", "ung", "ein", "ver", "che"], k=3)))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.filter("doc_id < 450").select("doc_id", "toxic"))
    got = {x.doc_id: x.s for x in docs.select("doc_id", toxicity.toxicity_score(model).alias("s")).collect()}
    assert sum((got[i] >= 0.3) != bool(t) for i, _, t in rows[450:]) <= 3


def test_best_window_equals_compressing_every_window():
    model = toxicity.ToxicityModel(b" some plain words ", b" some plain words  idiot  pathetic ", (0.0,))
    savings = toxicity._savings(model.ordinary, model.toxic)
    r = random.Random(7)
    texts = [None, "", "?!", "idiot", "IDIOT " * 100_000] + [" ".join(r.choices(["some", "words", "idiot", "pathetic"], (20, 20, 1, 1), k=n)) for n in (5, 31, 32, 33, 300)]
    for text in texts:
        saved = [savings[w.encode()] for w in re.findall("[a-z]+", (text or "").lower())][:2_000]
        best = max((sum(saved[i:i + toxicity.WINDOW]) for i in range(len(saved))), default=0)
        assert toxicity._best_window(text, savings) == min(best, toxicity.MOST_SAVED)


def test_languages_on_held_out_texts(spark):
    kinds = {"aa": ["lo", "ki", "ma"], "bb": ["che", "ung", "ver"], "cc": ["ção", "ena", "lo"]}
    r = random.Random(2)
    rows = [(lang, made(r, kinds[lang], 40)) for lang in kinds for _ in range(60)]
    r.shuffle(rows)
    filters = languages.fit_languages(spark.createDataFrame(rows[:120] + [(None, "x"), ("aa", None)], "lang string, text string"))
    assert filters.languages == ("aa", "bb", "cc")
    assert sum(filters.identify(t)[0] == lang for lang, t in rows[120:]) >= 59
    odd = spark.createDataFrame([(None,), ("",), ("12 %%",)], "text string")
    assert {tuple(x.l) for x in odd.select(languages.language(filters, spark).alias("l")).collect()} == {("und", 0.0)}


def test_copies_of_a_text_count_once_in_the_language_sample(spark, monkeypatch):
    r, seen, grams = random.Random(6), [], languages._grams
    texts = [made(r, ["lo", "ki", "ma"], 20) for _ in range(50)]
    docs = spark.createDataFrame([("aa", t) for t in texts + texts[:1] * 2000], "lang string, text string")
    monkeypatch.setattr(languages, "_grams", lambda text: seen.append(text) or grams(text))
    languages.fit_languages(docs)
    assert sorted(seen) == sorted(texts)


def test_measures_equal_brute_force():
    model = quality.QualityModel(quality.np.zeros(quality.FEATURES), 0.0, 0.0)
    r = random.Random(3)
    texts = [None, "", "é", "a b c a b c", "#x |\n#x |\n\n\n x"] + ["".join(r.choices("ab é#|\n\t", k=80)) for _ in range(60)]
    for text in texts:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times, seen, dup = Counter(windows), set(), 0
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        for line in t.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                dup += line in seen
                seen.add(line)
        assert quality.measure(text, model)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), dup, len(inside))


def test_quality_on_held_out_texts(spark):
    r, rows = random.Random(4), []
    for i in range(400):
        text = made(r, ["the", "an", "ti", "on", "re", "sh"], 80)
        rows.append((i, text.upper().replace(" ", "!! ") if i % 5 == 0 else text, int(i % 5 != 0)))
    docs = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.filter("doc_id < 300").select("doc_id", "quality"))
    got = {x.doc_id: x for x in quality.judge_quality(docs.drop("quality"), model).collect()}
    assert sum(got[i].kept != bool(q) for i, _, q in rows[300:]) <= 1
    assert got[999].base_failed and not got[999].kept


def test_url_rules_and_templates(spark):
    rules = [("allow", "org/"), ("block", "bad.org/x"), ("block", "com/de/")]
    urls = [(1, "http://A.bad.org/xy?q=/"), (2, "https://bad.org/X"), (3, "http://notorg/"), (4, "http://org"), (5, None), (6, "no address"),
            (7, "s://q.com/fr/1#://")] + [(100 + i, f"http://q.com/de/{i}") for i in range(40)] + [(7, "s://q.com/fr/1#://")]
    got = url_templates.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()
    assert len(got) == len(urls)
    by = {r.page_id: (r.host, r.path, r.rule) for r in got}
    assert by[1] == ("a.bad.org", "/xy", "bad.org/x") and by[2] == ("bad.org", "/X", "org/")
    assert by[3] == ("notorg", "/", None) and by[4] == ("org", "", None) and by[5] == by[6] == ("", "", None)
    assert by[7] == ("q.com", "/fr/1", None) and all(r.verdict == "block" for r in got if r.page_id >= 100)
