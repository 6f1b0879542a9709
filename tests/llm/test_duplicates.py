import os
import random
import re

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from mintwatch.llm import line_dedup, near_duplicates, repeated_spans

ROWS = "doc_id long, text string, set_id string, key string"


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def _brute_force(rows):
    """Group of each row by comparing all texts with each other."""
    sets = [(i, _shingles(t)) for i, t in rows]
    group = list(range(len(rows)))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 75 * max(len(x), len(y)) <= 100 * min(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= 75 * (len(x) + len(y) - both):
                    group[root(a)] = root(b)
    least = {}
    for a, (i, _) in enumerate(sets):
        least[root(a)] = min(least.get(root(a), i), i)
    return sorted((i, len(s), least[root(a)]) for a, (i, s) in enumerate(sets))


def test_groups_equal_brute_force_on_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
        got = near_duplicates.near_duplicate_groups(docs).collect()
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _brute_force(
            [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_groups_of_many_borderline_copies(spark):
    # Invented texts: copies of a few originals, each with some words changed,
    # so that many pairs lie just above or below the threshold.
    rng = random.Random(4)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "a b c d"), (6, "w " * 9000)]
    for _ in range(4):
        words = [f"w{rng.randrange(10_000)}" for _ in range(80)]
        for _ in range(60):
            copy = list(words)
            for at in rng.sample(range(80), rng.choice([0, 1, 2, 2, 3])):
                copy[at] = f"x{rng.randrange(10_000)}"
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in rows], ROWS)
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _brute_force(rows)


def test_no_documents_and_null_ids(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], ROWS)).count() == 0
    rows = [(None, "a b c d e f g h", None, None), (7, "a b c d e f g h", None, None),
            (None, "alone here", None, None)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, ROWS)).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {
        (None, 7, False), (7, 7, True), (None, None, True)}


def _passage(rng, n):
    return " ".join(" ".join(f"v{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(4, 20)))
                    .capitalize() + "." for _ in range(n))


def test_repeated_passages_stay_in_the_first_document_only(spark):
    rng = random.Random(9)
    shared = _passage(rng, 8)
    own = [_passage(rng, 12) for _ in range(8)]
    rows = [(i, f"{t} and then {shared} so it was. {own[-1 - i]}" if i in (1, 2) else t)
            for i, t in enumerate(own[:4])]
    rows += [(10, rows[1][1]), (11, None), (12, ""), (13, "Short line."), (14, "Short line.")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], ROWS)
    got = {r.doc_id: r for r in repeated_spans.without_repeated_spans(docs).collect()}
    texts = dict(rows)
    for i in (0, 1, 3, 11, 12, 13, 14):
        assert got[i].text == texts[i] and got[i].n_removed == 0
    assert shared not in got[2].text and len(set(shared.split()) & set(got[2].text.split())) == 0
    assert set(own[2].split()) <= set(got[2].text.split())
    assert got[10].text == ""
    assert repeated_spans.without_repeated_spans(docs.limit(0)).count() == 0


def test_passages_inside_long_sentences_go(spark):
    # Invented words without any punctuation or capitals: each text is one sentence.
    rng = random.Random(2)
    words = lambda n: [f"v{rng.randrange(10 ** 9)}" for _ in range(n)]
    rows, shared = [], []
    for i in range(0, 200, 2):
        shared.append(words(rng.randrange(41, 90)))
        rows += [(i + j, words(rng.randrange(40)), shared[-1], words(rng.randrange(40)))
                 for j in range(2)]
    docs = spark.createDataFrame(
        [(i, " ".join(a + b + c), None, None) for i, a, b, c in rows], ROWS)
    got = {r.doc_id: r for r in repeated_spans.without_repeated_spans(docs).collect()}
    for i, before, passage, after in rows:
        left = got[i].text.split()
        if i % 2 == 0:
            assert left == before + passage + after and got[i].n_removed == 0
        else:
            assert [w for w in left if w not in passage] == before + after
            assert len(left) - len(before + after) < 32
            assert got[i].n_removed == 1


def _segment_ends(text):
    """Words of a text, where its segments end and where its sentences do, word by word."""
    words, ends, whole, mask = [], [0], [], 2 ** 64 - 1
    for sentence in repeated_spans.sentences(text):
        own = sentence.lower().split()
        hashes = [xxhash.xxh3_64_intdigest(w.encode()) for w in own]
        for i in range(1, len(own)):
            pair = (hashes[i - 1] * repeated_spans._BASE & mask) ^ hashes[i]
            if len(own) > repeated_spans.LONG and (
                    own[i - 1] == own[i] or (pair * repeated_spans._BASE & mask) // 2 ** 32 % 3 == 0):
                ends.append(len(words) + i)
        words += own
        ends.append(len(words))
        whole.append(len(words))
    return words, sorted(set(ends)), whole


def _without_repeats(rows):
    """Words left of each text, by comparing the words of all runs of segments."""
    places, least = {}, repeated_spans.LEAST_WORDS
    for doc, text in sorted(rows):
        words, ends, whole = _segment_ends(text or "")
        found = {(a, next(b for b in ends if b >= a + least)) for a in ends if a + least <= len(words)}
        found |= {(max(a for a in ends if a <= b - least), b) for b in whole if b >= least}
        for a, b in sorted(found):
            places.setdefault(tuple(words[a:b]), []).append((doc, a))
    gone = {}
    for run, ((first_doc, first), *later) in places.items():
        for doc, a in later:
            start = max(a, first + len(run)) if doc == first_doc else a
            gone.setdefault(doc, set()).update(range(start, a + len(run)))
    return {doc: [w for i, w in enumerate((text or "").split()) if i not in gone.get(doc, ())]
            for doc, text in rows}


def test_repeated_passages_equal_brute_force(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rng = random.Random(3)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    # Invented texts of few words, which repeat each other and themselves.
    rows += [(10 ** 9 + i, " ".join(rng.choice(["a", "b", "c.", "D"]) * rng.randrange(1, 3)
                                    for _ in range(rng.randrange(300)))) for i in range(40)]
    rows += [(2 * 10 ** 9 + i, "x y z " * 40 + "end") for i in range(3)]
    got = repeated_spans.without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text or "").split() for r in got.collect()} == _without_repeats(rows)


def test_a_text_that_repeats_itself_keeps_its_start(spark):
    docs = spark.createDataFrame([(1, "la " * 500, None, None)], ROWS)
    assert repeated_spans.without_repeated_spans(docs).first().text == "la " * 25


def test_sentences_join_to_the_text():
    for text in ("", "a", "A b. C d!\n\nE f? g", "x\n", "no End here. Yes\n\n"):
        assert "".join(repeated_spans.sentences(text)) == text


def test_site_lines_above_the_ratio_go(spark):
    rows = [(i, f"http://Big.example/p{i}", f"menu\nbody {i}\n menu \n" + ("rare" if i < 2 else ""))
            for i in range(10)]
    rows += [(20, "http://small.example:80/", "menu\nmine"), (21, None, "menu\nx"), (22, "bad", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, text string")
    cleaned = line_dedup.without_boilerplate(pages, line_dedup.host_of(F.col("url")), F.col("text"))
    got = {r.row.page_id: (r.host, r.text, r.n_lines, r.n_dropped) for r in cleaned.collect()}
    assert got[0] == ("big.example", "body 0\nrare", 4, 2)
    assert got[5] == ("big.example", "body 5", 3, 2)
    assert got[20] == ("small.example", "menu\nmine", 2, 0)
    assert got[21] == (None, "menu\nx", 2, 0) and got[22] == (None, "", 0, 0)


def test_lines_on_a_tenth_of_a_large_site_go(spark):
    rows = [(i, "http://large.example/", f"body {i}" + "\nsection menu" * (i % 10 == 0)
             + "\nquoted" * (i % 12 == 0)) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, text string")
    cleaned = line_dedup.without_boilerplate(pages, line_dedup.host_of(F.col("url")), F.col("text"))
    assert {r.row.page_id: r.text for r in cleaned.collect()} == {
        i: f"body {i}" + "\nquoted" * (i % 12 == 0) for i in range(300)}


def test_lines_on_all_pages_of_a_small_site_go(spark):
    rows = [(i, f"http://site{n}.example/", f"menu\nbody {i}" + "\ntwice" * (i % 10 < 2 < n))
            for n in (1, 2, 3) for i in range(10 * n, 11 * n)]
    pages = spark.createDataFrame(rows, "page_id long, url string, text string")
    cleaned = line_dedup.without_boilerplate(pages, line_dedup.host_of(F.col("url")), F.col("text"))
    assert {r.row.page_id: r.text for r in cleaned.collect()} == {
        10: "menu\nbody 10", 20: "body 20", 21: "body 21",
        30: "body 30\ntwice", 31: "body 31\ntwice", 32: "body 32"}


def test_html_becomes_lines(spark):
    page = "<html><style>p{}</style><nav><ul><li>One</li><li>Two &amp; 3</li></ul></nav><b>x</b>y"
    text = spark.createDataFrame([(page,)], "h string").select(
        line_dedup.html_lines(F.col("h")).alias("t")).first().t
    assert [x.strip() for x in text.split("\n") if x.strip()] == ["One", "Two & 3", "xy"]


def test_full_sets_are_made_for_a_few_texts_at_a_time():
    texts = pa.RecordBatch.from_pydict({
        "set_id": list(range(1000)), "text": [f"a b c d e f {i}" for i in range(1000)]})
    made = list(near_duplicates._shingled(iter([texts])))
    assert max(b.num_rows for b in made) <= 256
    assert [i for b in made for i in b.column("set_id").to_pylist()] == list(range(1000))
