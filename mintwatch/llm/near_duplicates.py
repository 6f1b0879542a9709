"""Near-duplicate texts by MinHash signatures and a multi-index Hamming join.

A text is the set of its five-word shingles. Texts whose sets have a Jaccard
similarity of 0.75 or more are linked, and linked texts form groups.

A signature keeps 16 bits of each of 84 minimum hashes, in 14 chunks of six.
Signatures that differ in 27 places or fewer have, by the pigeonhole
principle, a chunk with one difference at most. Each chunk is therefore
indexed under six keys, each leaving one place out, so one of them is equal.
At a similarity of exactly 0.75 a pair shares no key with a chance of 2 in
100,000, and far less above. Candidates are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.operators.graph import connected_components
from mintwatch.session import stored

SHINGLE = 5
CHUNKS, PLACES = 14, 6
PARTNERS = 3
# Words of 64 bits in the outline of a set.
OUTLINE = 16
_HASHES = CHUNKS * PLACES
_SPREAD = np.random.default_rng(7)
_FACTORS = _SPREAD.integers(1, 1 << 62, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = _SPREAD.integers(1, 1 << 62, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Texts whose full sets are held at a time.
_AT_ONCE = 256
# Rows up to which the sampled texts are broadcast instead of shuffled.
_SMALL = 2_000_000


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct five-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Fewer than five words are one shingle; no words are the empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b"\n".join(words), 1)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    joined = np.zeros(n, np.uint64)
    for j in range(SHINGLE):
        joined += _mixed(hashes[j:j + n] + np.uint64(j)) * _WORD_FACTORS[j]
    return np.unique(_mixed(joined))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the least hash under each of the hash functions."""
    least = np.full(_HASHES, ~np.uint64(0))
    for start in range(0, len(shingles), 512):
        part = shingles[start:start + 512, None] * _FACTORS
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0), out=least)
    return (least & np.uint64(0xFFFF)).astype(np.uint16)


def _set_id(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


_SIGNED = "doc_id long, text_hash long, set_id long, n_shingles long, signature binary"


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, signs, counts = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            counts.append(len(shingles))
            ids.append(_set_id(shingles) if len(shingles) else None)
            signs.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(ids, pa.int64()),
             pa.array(counts, pa.int64()), pa.array(signs, pa.binary())],
            ["doc_id", "text_hash", "set_id", "n_shingles", "signature"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's keys: its places hashed with one of them left out."""
    places = np.arange(_HASHES, dtype=np.uint64)
    for batch in batches:
        sets = batch.column("set_id").to_numpy()
        signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        terms = _mixed(signs.reshape(-1, _HASHES).astype(np.uint64) | (places << np.uint64(16)))
        chunks = terms.reshape(-1, CHUNKS, PLACES)
        keys = _mixed(chunks.sum(axis=2, dtype=np.uint64)[:, :, None] - chunks)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(sets, _HASHES))],
            ["key", "set_id"])


def outline(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """A bitmap in which each shingle sets one of ``64 * OUTLINE`` bits, and how
    many more shingles than bits there are."""
    bits = np.zeros(64 * OUTLINE, bool)
    bits[(shingles % np.uint64(64 * OUTLINE)).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64), len(shingles) - int(bits.sum())


_SHINGLED = "set_id long, shingles binary, size int, spare int, outline array<long>"


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, _AT_ONCE) for b in batches for i in range(0, b.num_rows, _AT_ONCE)):
        sets = [shingle_set(t.as_py()) for t in batch.column("text")]
        outlines = [outline(s) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_id"), pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([len(s) for s in sets], pa.int32()),
             pa.array([spare for _, spare in outlines], pa.int32()),
             pa.array([bits for bits, _ in outlines], pa.list_(pa.int64()))],
            ["set_id", "shingles", "size", "spare", "outline"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            one, two = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            if len(one) > len(two):
                one, two = two, one
            shared = 0
            if 100 * len(one) >= 75 * len(two):
                at = np.searchsorted(two, one)
                shared = int((two[np.minimum(at, len(two) - 1)] == one).sum())
            linked.append(100 * shared >= 75 * (len(one) + len(two) - shared))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
            ["a", "b", "linked"])


def _narrowed(df: DataFrame) -> DataFrame:
    """Marks a side for broadcast if its counted rows are few enough."""
    return F.broadcast(df) if df.count() <= _SMALL else df


def _confirmed(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` with ``linked``, decided on their full sets."""
    one = shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    two = shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    return stored(pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y")
                  .mapInArrow(_similar, "a long, b long, linked boolean"), "near-verified")


_BITS = [f"bits_{i}" for i in range(OUTLINE)]
# Two sets in different groups that may have a similarity of 0.75: they share
# no more shingles than bits of their outlines, and those without a bit.
_MAY_LINK = ("component != other_component"
             " AND 3 * greatest(size, other_size) <= 4 * least(size, other_size)"
             " AND 7 * (least(spare, other_spare) + "
             + " + ".join(f"bit_count({b} & other_{b})" for b in _BITS)
             + ") >= 3 * (size + other_size)")
_SIDE = ("size", "spare", *_BITS, "component")


def _groups(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """``(node, component)`` of the sets that are linked with another one.

    ``members`` holds ``(key, set_id)`` of keys that several sets share. Each
    set is first compared with ``PARTNERS`` others per key, which joins the
    members of a usual group without comparing each with each. Where a key's
    sets are still in different groups, all pairs from different groups are
    compared whose sizes and outlines allow a link. So no link between groups
    is missed.
    """
    ranks = [F.min_by("set_id", F.xxhash64(F.lit(turn), "set_id")) for turn in range(PARTNERS)]
    partners = members.groupBy("key").agg(F.array_distinct(F.array(*ranks)).alias("others"))
    first = members.join(partners, "key").select("set_id", F.explode("others").alias("other"))
    tested = _confirmed(_ordered(first), shingles)
    components = stored(connected_components(tested.where("linked")), "near-groups")
    words = [F.coalesce(F.col("outline")[i], F.lit(0)).alias(b) for i, b in enumerate(_BITS)]
    sizes = shingles.select("set_id", "size", "spare", *words).dropDuplicates(["set_id"])
    open_keys = _open_keys(members, components, sizes)
    others = open_keys.select("key", *[F.col(c).alias(f"other_{c}")
                                       for c in (*_SIDE, "keys")],
                              F.col("set_id").alias("other"))
    rest = open_keys.join(others, "key").where(
        f"component < other_component AND {_MAY_LINK}"
        " AND array_min(array_intersect(keys, other_keys)) = key")
    found = _confirmed(_ordered(rest).join(tested.select("a", "b"), ["a", "b"], "left_anti"),
                       shingles).where("linked").select("a", "b")
    return components if found.isEmpty() else connected_components(
        components.toDF("a", "b").unionByName(found))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair of different sets once, the larger id first."""
    return pairs.where("set_id != other").select(
        F.greatest("set_id", "other").alias("a"), F.least("set_id", "other").alias("b")).distinct()


def _open_keys(members: DataFrame, components: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members of keys whose sets aren't all in one group yet.

    Of several keys with the same members, one is left. ``keys`` lists those
    left for a set, so that a pair can be met under its least common key only.
    """
    placed = members.join(sizes, "set_id").join(
        components, F.col("set_id") == F.col("node"), "left").select(
        "key", "set_id", "size", "spare", *_BITS,
        F.coalesce("component", "set_id").alias("component"))
    split = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("all"),
        F.bit_xor(F.xxhash64(F.lit(1), "set_id")).alias("again")).where("low < high")
    chosen = split.groupBy("n", "all", "again").agg(F.min("key").alias("key")).select("key")
    left = stored(placed.join(chosen, "key"), "near-open")
    return left.join(left.groupBy("set_id").agg(F.collect_list("key").alias("keys")), "set_id")


def _members(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash`` and ``n_shingles`` with its group:
    the ``component`` and its smallest id, ``component_id``. Both are NULL for
    a text without words.

    Texts with equal sets are one node from the start, however many they are.
    """
    narrow = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.col(text).alias("text"))
    signed = stored(narrow.select("doc_id", "text_hash", "text").mapInArrow(_signed, _SIGNED),
                    "near-signed")
    sets = stored(signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"),
        F.min_by("signature", F.struct("doc_id", "text_hash")).alias("signature"),
        F.min(F.struct("doc_id", "text_hash")).alias("sample")), "near-sets")
    keys = stored(sets.select("set_id", "signature").mapInArrow(_keys, "key long, set_id long"),
                  "near-keys")
    shared = stored(keys.groupBy("key").agg(
        F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
        .select("key"), "near-shared")
    members = stored(keys.join(_narrowed(shared), "key"), "near-members")
    wanted = stored(sets.join(members.select("set_id").distinct(), "set_id").select(
        "set_id", "sample.*"), "near-samples")
    sampled = narrow.withColumnRenamed("doc_id", "id").join(
        _narrowed(wanted), F.col("id").eqNullSafe(F.col("doc_id"))
        & (narrow["text_hash"] == wanted["text_hash"]))
    shingles = stored(sampled.select("set_id", "text").mapInArrow(
        _shingled, _SHINGLED), "near-shingles")
    groups = stored(_groups(members, shingles), "near-components")
    grouped = sets.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(firsts, "component").select("set_id", "component", "component_id")
    return signed.select("doc_id", "text_hash", "set_id", "n_shingles").join(named, "set_id", "left")


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text"
                          ) -> DataFrame:
    """Each document's group of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, the smallest id in
    the group, and ``kept``, whether the document is that one. A text without
    words is linked with nothing and kept. Rows with equal ids in one group
    are kept alike, and a NULL id is kept only in a group without other ids.
    """
    result = _members(documents, doc_id, text)
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text"
                            ) -> DataFrame:
    """The documents with exactly one row of each group of near duplicates.

    The row with the smallest id stays, a NULL id only in a group without
    other ids. Rows are told apart by id and text, so ids may be NULL or in
    use for several texts; of rows equal in both, one stays. Texts without
    words all stay.
    """
    rows = stored(_members(documents, doc_id, text).where("component IS NOT NULL").groupBy(
        "component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")), "near-rows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = rows.groupBy("component").agg(F.min(place).alias("first"))
    marked = stored(rows.join(firsts, "component").select(
        F.col("doc_id").alias("marked_id"), F.col("text_hash").alias("marked_hash"), "n",
        place.eqNullSafe(F.col("first")).alias("stays")).where("n > 1 OR NOT stays"), "near-marked")
    same = (F.col(doc_id).cast("long").eqNullSafe(F.col("marked_id"))
            & (F.xxhash64(text) == F.col("marked_hash")))
    single = documents.join(marked, same, "left_anti")
    repeated = marked.where("stays")
    if repeated.isEmpty():
        return single
    # The rows travel as one column, so that the number can't clash with theirs.
    copies = Window.partitionBy("key").orderBy(F.xxhash64("row"))
    numbered = documents.join(repeated, same, "left_semi").select(
        F.struct("*").alias("row"), F.struct(doc_id, F.xxhash64(text)).alias("key")).select(
        "row", F.row_number().over(copies).alias("copy"))
    return single.unionByName(numbered.where("copy = 1").select("row.*"))
