"""Drops lines that a site repeats on many of its pages.

Everything runs in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintwatch.session import stored

_BLOCK_TAGS = "p|div|br|li|ul|ol|nav|h[1-6]|tr|table|article|section|header|footer|title|body"


def host_of(url: Column) -> Column:
    """The URL's host in lower case; NULL if it has none."""
    return F.nullif(F.lower(F.regexp_extract(
        url, "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def html_lines(html: Column) -> Column:
    """The page's visible text, one line for each block element."""
    bare = F.regexp_replace(
        html, "(?is)<!--.*?-->|<(script|style)\\b[^>]*>.*?</\\1\\s*>", " ")
    broken = F.regexp_replace(bare, f"(?i)</?(?:{_BLOCK_TAGS})\\b[^>]*>", "\n")
    text = F.regexp_replace(broken, "<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                         ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def without_boilerplate(pages: DataFrame, host: Column, text: Column, ratio: float = 0.1,
                        least_pages: int = 4) -> DataFrame:
    """Removes lines that stand on ``ratio`` of their host's pages or more.

    The ratio is a tenth because a site's menus, notices and teasers often
    belong to one of its sections or templates, not to all pages, while a
    sentence of an article hardly recurs on every tenth page.

    Returns ``row`` (the whole page), ``host``, ``text`` without those lines,
    ``n_lines`` and ``n_dropped``. Lines compare without outer white space;
    blank lines are left out and not counted. A line counts once per page and
    is boilerplate only if ``least_pages`` pages have it, or all pages of a
    smaller site; a site with a single page keeps its text. A NULL host is a
    site of its own; a NULL or empty page keeps its row with an empty text.
    Repeated rows count as pages.

    A line is counted by partial sums, and as each boilerplate line stands on
    a fixed share of a host's pages, a host has at most its mean number of
    lines per page divided by ``ratio`` of them; they travel as one array.
    """
    split = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\\R"),
                                 lambda x: F.trim(x)), lambda x: x != "")
    lined = pages.select(F.struct("*").alias("row"), host.alias("host"),
                         F.coalesce(F.concat(F.lit("="), host), F.lit("")).alias("site"),
                         split.alias("lines"))
    totals = lined.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    seen = (lined.select("site", F.explode(F.array_distinct(F.transform(
        "lines", lambda x: F.xxhash64(x)))).alias("line"))
        .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1"))
    common = stored(seen.join(totals, "site").where(
        (F.col("n") / F.col("pages") >= ratio)
        & (F.col("n") >= F.least(F.lit(least_pages), F.col("pages"))))
                    .groupBy("site").agg(F.collect_list("line").alias("common")),
                    "site-boilerplate")
    joined = lined.join(common, "site", "left").withColumn(
        "common", F.coalesce("common", F.array().cast("array<bigint>")))
    kept = F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x)))
    return joined.select("row", "host", F.size("lines").alias("n_lines"), kept.alias("kept")).select(
        "row", "host", F.array_join("kept", "\n").alias("text"), "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"))
