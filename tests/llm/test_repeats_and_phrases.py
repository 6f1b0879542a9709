"""Periodic runs, collocations and weighted fingerprints against brute-force versions."""

import os
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from mintwatch.llm import periodic_runs, phrases, weighted_fingerprints

# Invented rows: no text, no words, punctuation alone, repeated rows and other white space.
ODD = [None, "", " \n\t", "!!", "one", "Two two two two two TWO", "a b a b a b a b\x0bc", "x " * 3000,
       "same text here", "same text here", "déjà vu, DÉJÀ VU; déjà vu"]


def _runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_and_what_is_left_equal_brute_force(spark):
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(300):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcd") for _ in range(rng.randrange(50))]
        texts.append(" ".join(words + words[-rng.randrange(1, 9):] * rng.randrange(6)))
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = periodic_runs.with_periodic_runs(rows.withColumn("runs", F.lit(1)), F.col("id"))
    best = periodic_runs.strongest_run(F.col("runs"))
    assert got.count() == len(texts)
    for row in got.withColumn("best", best).collect():
        words = re.findall("[^\x20\x09-\x0d]+", texts[row.id] or "")
        runs = _runs(words)
        assert [tuple(r) for r in row.runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.n_words == len(words)
        if runs:
            most = max(n / p for _, n, p in runs)
            assert row.best.length / row.best.period == most
        else:
            assert row.best is None


def _collocations(rows, least):
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(
                    tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, times in counts.items():
        frequent = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p))
                  for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= frequent[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min(
                    (1000 * a * words_of[lang] // (times[p[:k]] * times[p[k:]]), k, times[p[:k]],
                     times[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored), 1):
            yield lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score


def test_collocations_equal_brute_force(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    # "en" is a word and a language, and the sample can't have all phrases of one long text.
    odd = spark.createDataFrame([(t, None) for t in ODD] + [("en en es en", "es")],
                                "text string, lang string")
    rows = docs.select("text", "lang").unionByName(odd)
    got = phrases.collocations(rows, least=8, most=10 ** 6)
    assert sorted(map(tuple, got.collect())) == sorted(_collocations(
        [tuple(r) for r in rows.collect()], 8))
    assert phrases.collocations(rows.limit(0), 8, 10).count() == 0


def test_words_of_a_phrase_are_read_from_one_text(spark, monkeypatch):
    made, count = [], phrases._count
    monkeypatch.setattr(phrases, "_count", lambda *given: made.append(count(*given)) or made[-1])
    rows = spark.createDataFrame([(f"one two three four five {i}", "en") for i in range(40)],
                                 "text string, lang string").repartition(40)
    frequent, totals = phrases.frequent_phrases(rows, least=40)
    assert {r.times for r in frequent.collect()} == {40} and frequent.count() == 15
    assert totals.collect() == [("en", 240)]
    named = made[-1].groupBy(F.col("n_words") > 0).count().collect()
    assert dict(map(tuple, named))[True] == 15


def test_likeness_is_near_the_generalised_jaccard_similarity(spark):
    rng = random.Random(7)
    texts = list(ODD)
    for _ in range(60):
        base = [f"w{int(rng.paretovariate(1))}" for _ in range(200)]
        texts += [" ".join(base), " ".join(base[:130] + [f"v{i}" for i in range(rng.randrange(90))])]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    common = weighted_fingerprints.common_costs(rows.limit(40), ["id"])
    made = weighted_fingerprints.fingerprints(rows, ["id"], common)
    none = weighted_fingerprints.fingerprints(rows, ["id"], common.limit(0))
    prints = {r.id: r.fingerprint for r in made.collect()}
    assert prints == {r.id: r.fingerprint for r in none.collect()}
    assert prints[8] == prints[9] != prints[4] and len(prints[0]) == 128
    assert prints[0] == prints[1] == prints[2] != prints[3]
    pairs = spark.createDataFrame([(i, prints[i], prints[i + 1]) for i in range(len(ODD), len(texts), 2)],
                                  "id long, a string, b string")
    errors = []
    for row in pairs.select("id", weighted_fingerprints.likeness(F.col("a"), F.col("b")).alias("s")
                            ).collect():
        a, b = Counter(texts[row.id].split()), Counter(texts[row.id + 1].split())
        errors.append(row.s - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(errors) / len(errors)) < 0.07 and max(map(abs, errors)) < 0.4
