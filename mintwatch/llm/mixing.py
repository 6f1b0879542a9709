"""Mixing sources to target token totals by entropy balancing.

Everything runs in DataFrame operations; the driver only sees one row per
source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.llm.ranking import slices_for, unit_interval, with_rank
from mintwatch.session import stored

_TOLERANCE = 1e-9
_CORRECTIONS = 16


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; NULL has none."""
    words = F.split(text, "[\\x20\\x09-\\x0D]+")
    edges = (F.when(F.get(words, F.lit(0)) == "", 1).otherwise(0)
             + F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0))
    return F.coalesce(F.size(words) - edges, F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """The source as text in which NULL has a value of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def capped_targets(sizes: dict[str, int], weights: dict[str, float],
                   most: float) -> dict[str, float]:
    """Shares the total size out by weight, up to ``most`` times each size.

    What a capped source can't take is shared among the others by weight
    until no source is above its limit.
    """
    left, open_, out = float(sum(sizes.values())), set(sizes), {}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= most * sizes[s]}
        if not full:
            return out | {s: unit * weights[s] for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def balanced_tilts(histogram: DataFrame, targets: dict[str, float], most: int) -> DataFrame:
    """Solves the dual of entropy balancing: one tilt for each source.

    Among all document rates between 0 and ``most`` that meet the sources'
    token totals, those nearest to 1 in relative entropy have the form
    ``min(most, exp(tilt * size / mean size))``. Each Newton step evaluates
    the totals and their slopes over the ``(source, size, n)`` histogram on
    the cluster; a bracket keeps the steps safe where the limit bends the
    curve. Sums are decimals, so that reruns agree to the last digit.
    """
    spark = histogram.sparkSession
    means = {r.source: (r.words / r.n, r.words) for r in histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("words"), F.sum("n").alias("n")).collect()}
    tilt, low, high = dict.fromkeys(means, 0.0), {}, {}
    for s, (_, words) in means.items():
        if targets.get(s, 0) >= most * words * (1 - _TOLERANCE):
            tilt[s] = math.inf
        elif targets.get(s, 0) <= 0:
            tilt[s] = -math.inf

    def table() -> DataFrame:
        rows = [(s, tilt[s], max(means[s][0], 1e-9)) for s in means]
        return spark.createDataFrame(rows, "source string, tilt double, mean double")

    unsettled = {s for s in means if math.isfinite(tilt[s])}
    while unsettled:
        exponent = F.col("tilt") * F.col("size") / F.col("mean")
        words = (F.col("n") * F.col("size") * _rate(most)).cast("decimal(38,6)")
        slope = F.when(exponent < math.log(most), words * (F.col("size") / F.col("mean"))
                       .cast("decimal(20,6)")).otherwise(0)
        at = (histogram.join(F.broadcast(table()), "source").groupBy("source")
              .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")).collect())
        for r in (r for r in at if r.source in unsettled):
            s, gap = r.source, targets[r.source] - float(r.words)
            (low if gap > 0 else high)[s] = tilt[s]
            step = tilt[s] + gap / float(r.slope) if r.slope else math.inf
            if not low.get(s, -math.inf) < step < high.get(s, math.inf):
                step = ((low[s] + high[s]) / 2 if s in low and s in high
                        else 2 * tilt[s] + math.copysign(1, gap))
            if abs(gap) <= 1e-6 * targets[s] or step == tilt[s]:
                unsettled.discard(s)
            else:
                tilt[s] = step
    return table()


def _rate(most: int) -> Column:
    exponent = F.col("tilt") * F.col("size") / F.col("mean")
    return F.when(F.col("size") == 0, 1.0).otherwise(
        F.exp(F.least(exponent, F.lit(math.log(most)))))


def copy_plan(sized: DataFrame, targets: dict[str, float], most: int = 3) -> DataFrame:
    """How often the mix takes the documents of each source and size.

    ``sized`` has ``source`` (see ``source_key``), ``size`` in words and
    ``draw``, a seeded 64-bit hash of the document. Returns ``source``,
    ``size``, ``copies`` for every document and ``bar``: documents that drew
    less than ``bar`` or just that are taken once more.

    Documents of one source and size are alike to the mix, so expected rates
    become whole copies on the histogram: running totals are rounded from the
    longest size down, which keeps the error within one document, and then a
    few sizes get one copy more or less, each nearest to what is missing.
    """
    histogram = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")),
                       "mix-histogram")
    tilts = balanced_tilts(histogram, targets, most)
    down = Window.partitionBy("source").orderBy(F.desc("size"))
    running = F.floor(F.sum("expected").over(
        down.rowsBetween(Window.unboundedPreceding, 0)) + 0.5)
    rounded = stored(
        histogram.join(F.broadcast(tilts), "source")
        .withColumn("expected", F.col("n") * _rate(most))
        .withColumn("running", running)
        .select("source", "size", "n",
                (F.col("running") - F.lag("running", 1, 0).over(down)).alias("m")), "mix-rounded")
    wanted = sized.sparkSession.createDataFrame(
        [(s, float(t)) for s, t in targets.items()], "source string, target double")
    fixes = (rounded.where("size > 0").groupBy("source")
             .agg(F.collect_list(F.struct("size", "n", "m")).alias("sizes"),
                  F.sum(F.col("size") * F.col("m")).alias("taken"))
             .join(F.broadcast(wanted), "source")
             .select("source", F.explode(F.expr(_corrections(most))).alias("fix"))
             .select("source", "fix.size", F.col("fix.change").alias("change")))
    whole = rounded.join(fixes, ["source", "size"], "left").select(
        "source", "size", "n", (F.col("m") + F.coalesce("change", F.lit(0))).alias("m"))
    classes = stored(whole.select("source", "size", "n", F.expr("m div n").alias("copies"),
                                  F.expr("m % n").alias("extra")), "mix-classes")
    return classes.join(_bars(sized, classes), ["source", "size"], "left").select(
        "source", "size", "copies", "bar")


def _corrections(most: int) -> str:
    """SQL that picks sizes, one at a time, whose copies close the gap."""
    usable = (f"(if(s.gap > 0, c.m < {most} * c.n, c.m > 0)"
              " AND NOT exists(s.fixes, f -> f.size = c.size))")
    best = (f"array_min(transform(filter(sizes, c -> {usable}),"
            " c -> struct(abs(abs(s.gap) - c.size) AS off, c.size AS size)))")
    return f"""aggregate(sequence(1, {_CORRECTIONS}),
        struct(CAST(round(target) AS BIGINT) - taken AS gap,
               CAST(array() AS ARRAY<STRUCT<size: BIGINT, change: BIGINT>>) AS fixes),
        (s, i) -> element_at(transform(array({best}), b -> if(b.off < abs(s.gap),
            struct(s.gap - CAST(sign(s.gap) AS BIGINT) * b.size AS gap,
                   concat(s.fixes, array(struct(b.size AS size,
                          CAST(sign(s.gap) AS BIGINT) AS change))) AS fixes), s)), 1),
        s -> s.fixes)"""


def _bars(sized: DataFrame, classes: DataFrame) -> DataFrame:
    """For each source and size, the draw up to which documents get one more."""
    rivals = sized.select("source", "size", "draw").join(
        classes.where("extra > 0").select("source", "size", "n", "extra"), ["source", "size"])
    per_slice = slices_for(sized.count())
    ranked = with_rank(rivals.withColumn("position", unit_interval(F.col("draw"))),
                       ["source", "size"], "position", ["draw"], "rank",
                       F.ceil(F.col("n") / F.lit(per_slice)))
    return ranked.where("rank = extra").select("source", "size", F.col("position").alias("bar"))


def with_copies(documents: DataFrame, targets: dict[str, float], text: str = "text",
                source: str = "source", identity: list[str] | None = None, most: int = 3,
                seed: int = 29) -> DataFrame:
    """Each document with the number of times that the mix takes it.

    ``targets`` gives the words to take from each source, by ``source_key``.
    Returns ``row`` (the whole document), ``source`` (its key), ``size`` (words)
    and ``copies``, 0 to ``most``. Empty and NULL texts have no words and are
    taken once. Rows equal in ``identity`` share their draw and so their
    copies. The same table and seed always give the same mix.
    """
    drawn = documents.select(
        F.struct("*").alias("row"), source_key(F.col(source)).alias("source"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), *(identity or [text])).alias("draw"))
    sized = stored(drawn.select("source", "size", "draw"), "mix-sizes")
    plan = copy_plan(sized, targets, most)
    once_more = F.coalesce(unit_interval(F.col("draw")) <= F.col("bar"), F.lit(False))
    return drawn.join(plan, ["source", "size"]).select(
        "row", "source", "size", (F.col("copies") + once_more.cast("int")).alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document's row as often as it is taken."""
    return (mixed.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))


def source_sizes(documents: DataFrame, text: str = "text", source: str = "source"
                 ) -> dict[str, int]:
    """Words of each source, by ``source_key``: one row per source."""
    return {r.source: r.words for r in documents.groupBy(
        source_key(F.col(source)).alias("source")).agg(
        F.sum(word_count(F.col(text))).alias("words")).collect()}
