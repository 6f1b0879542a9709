"""Property tests: set-based merges equal their one-record-at-a-time models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mintwatch.operators import feeds, merge

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

claims = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]),
                            st.one_of(st.none(), st.sampled_from(["r1", "r2", "r3"]))),
                  min_size=1, max_size=12)


def _sequential(rows):
    syms, rids, out = set(), set(), set()
    for i, (sym, rid) in enumerate(rows):
        if sym in syms or (rid is not None and rid in rids):
            continue
        out.add(i)
        syms.add(sym)
        if rid is not None:
            rids.add(rid)
    return out


@SETTINGS
@given(rows=claims)
def test_first_claims_equal_sequential(spark, rows):
    df = spark.createDataFrame([(i, s, r) for i, (s, r) in enumerate(rows)],
                               "seq int, nft_symbol string, remote_id string")
    got = {r.seq for r in merge.first_claims(spark, df, ["nft_symbol", "remote_id"],
                                             ["seq"]).collect()}
    assert got == _sequential(rows)


groups = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 50)),
                  min_size=1, max_size=30, unique=True)


@SETTINGS
@given(rows=groups, start=st.integers(0, 1000))
def test_sequence_numbers_equal_sorted_rank(spark, rows, start):
    df = spark.createDataFrame(rows, "run int, seq int, pos int")
    got = {(r.run, r.seq, r.pos): r.n for r in
           feeds.sequence_numbers(df, ["run", "seq"], ["pos"], "n", start).collect()}
    want = {k: start + i + 1 for i, k in enumerate(sorted(rows))}
    assert got == want
