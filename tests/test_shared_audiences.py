"""Collections with shared buyers against a comparison of each with each."""

import random
from itertools import combinations

import pytest

from mintwatch.operators import trades


@pytest.fixture(scope="module")
def audiences():
    """Made-up buyers: some wallets buy nearly everything, and collections copy others' buyers."""
    rng, found = random.Random(3), {}
    for i in range(90):
        base = found[f"c{rng.randrange(i)}"] if i and rng.random() < 0.5 else set()
        kept = {b for b in base if rng.random() < 0.85}
        wanted = max(len(kept), rng.choice([3, 5, 8, 20, 40])) + rng.randrange(3)
        while len(kept) < wanted:
            kept.add(f"w{min(int(rng.paretovariate(0.5)), 5000)}")
        found[f"c{i}"] = kept
    return found


@pytest.mark.parametrize("listed", [0, 9, 24, 128])
def test_pairs_equal_brute_force_whichever_way_they_are_found(spark, audiences, listed):
    rows = [("buyNow", s, b, "seller") for s, buyers in audiences.items() for b in buyers]
    sold = spark.createDataFrame(rows + rows[:50], "type string, nft_symbol string, buyer string,"
                                                   " seller string")
    wanted = [(a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
              for (a, x), (b, y) in combinations(sorted(audiences.items()), 2)
              if min(len(x), len(y)) >= 5 and 2 * len(x & y) >= len(x | y)]
    got = trades.shared_audiences(sold, listed=listed)
    assert len(wanted) > 20 and sorted(map(tuple, got.collect())) == wanted


def test_wallets_of_many_collections_leave_only_similar_pairs(spark):
    """All collections share three wallets of five, too few for a pair, and no pair is passed on."""
    rows = [(f"c{i:03}", 5, 2, w) for i in range(200) for w in (1, 2, 3)]
    members = spark.createDataFrame(rows, "nft_symbol string, buyers long, spread long, wallet long")
    assert trades._listed_pairs(members).count() == 0
