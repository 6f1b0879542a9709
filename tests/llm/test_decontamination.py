import os
import re

from mintwatch.llm import decontamination

_WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return _WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(docs, items):
    """Compares every window of every document with every item's windows."""
    windows = {}
    for i, text in items:
        words = _words(text)
        for s in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[s:s + 13]), set()).add(i)
    lengths = {len(w) for w in windows}
    out = []
    for i, text in docs:
        words, hit, found = _words(text), set(), set()
        for n in lengths:
            for s in range(len(words) - n + 1):
                if items_ := windows.get(tuple(words[s:s + n])):
                    hit.update(range(s, s + n))
                    found |= items_
        found = sorted(str(x) for x in found if x is not None)
        out.append((i, len(words), len(hit), found, bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


def _found(docs, items):
    return sorted(((r.row.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated)
                   for r in decontamination.with_contamination(docs, items).collect()), key=str)


def test_equals_brute_force_on_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs, items = (spark.read.parquet(os.path.join(data_root, folder, f"{t}.parquet"))
                       for t in ("documents", "benchmark"))
        got = _found(docs, items)
        assert got == _brute_force([(r.doc_id, r.text) for r in docs.collect()],
                                   [(r.item_id, r.text) for r in items.collect()])
        assert any(r[-1] for r in got)


def test_odd_texts_and_short_items(spark):
    run = " ".join(f"t{i}" for i in range(30))
    items = [(1, run), (2, run), (3, "Two Words"), (4, ""), (5, None), (None, "null ID item"),
             (6, "a " * 40), (6, "a " * 40), (7, "ÉCOLE Ärger x"), (8, "one two three")]
    docs = [(1, None), (2, ""), (3, "... !!"), (4, "T0 t1-t2"), (5, f"x {run} y"),
            (6, " ".join(run.split()[3:17])), (7, "two. WORDS two words"), (8, "a " * 5000),
            (9, "école Ärger x"), (9, "ÉCOLE Ärger X"), (None, "has null id item inside"),
            (10, "one two " * 3 + "three one two three"), (10, "one two " * 3 + "three one two three"),
            (11, " ".join(run.split()[5:17]))]
    got = _found(spark.createDataFrame(docs, "doc_id long, text string"),
                 spark.createDataFrame(items, "item_id long, text string"))
    assert got == _brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert _found(docs, items) == [(1, 2, 0, [], False)]
    assert _found(docs.limit(0), items) == []
