"""Landed API responses: deduplication, JSON parsing with declared schemas,
rejects, and assembly of paged feeds.

A landed row is one HTTP response: ``feed, run_id, request_key, request_seq,
page_offset, ok, fetched_at, body``. Rows equal in ``(feed, run_id,
request_seq)`` are redeliveries of one response; the earliest copy is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.schemas import (ACTIVITY_MAX_OFFSET, ACTIVITY_PAGE_SIZE, COLLECTIONS_PAGE_SIZE,
                               FEED_RECORDS, OBJECT_FEEDS)

RESPONSE_KEY = ["feed", "run_id", "request_seq"]
ENVELOPE = ["feed", "run_id", "request_key", "request_seq", "page_offset", "ok", "fetched_at",
            "body"]


def responses(raw: DataFrame, feeds: str | list[str]) -> DataFrame:
    """One row per response of the given feeds, keeping the earliest copy.

    The filter on ``feed`` reaches the Parquet scan. Keys that landed more than
    once are found on the narrow key columns; they are few. All other rows
    pass straight through, and bodies are only compared for those keys, by an
    aggregation that combines copies before the shuffle.
    """
    feeds = [feeds] if isinstance(feeds, str) else list(feeds)
    rows = raw.where(F.col("feed").isin(feeds)).select(*ENVELOPE)
    repeated = (rows.groupBy(*RESPONSE_KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select(*[F.col(c).alias("_" + c) for c in RESPONSE_KEY]))
    again = F.lit(True)
    for c in RESPONSE_KEY:
        again = again & F.col(c).eqNullSafe(F.col("_" + c))
    first = F.min_by(F.struct(*[F.col(c) for c in ENVELOPE if c not in RESPONSE_KEY]),
                     F.struct(*_COPY_ORDER))
    resolved = (rows.join(repeated, again, "left_semi").groupBy(*RESPONSE_KEY)
                .agg(first.alias("r")).select("feed", "run_id", "r.request_key", "request_seq",
                                              "r.page_offset", "r.ok", "r.fetched_at", "r.body"))
    return rows.join(repeated, again, "left_anti").unionByName(resolved)


# Among copies of one response, the earliest landed one wins; the rest of
# the order only makes the pick deterministic.
_COPY_ORDER = ["fetched_at", "page_offset", "ok", "body"]


def is_json_array(body: Column) -> Column:
    """True when the whole text is one JSON array (NULL-safe)."""
    return _is_one_value(body, r"^\s*\[")


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object (NULL-safe)."""
    return _is_one_value(body, r"^\s*\{")


def _is_one_value(body: Column, start: str) -> Column:
    """Inside brackets, text after a complete value makes the array invalid or longer."""
    length = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.coalesce(body.rlike(start) & (length == 1), F.lit(False))


def with_array_records(resp: DataFrame, feed: str) -> DataFrame:
    """Adds ``records``: the parsed array of objects, NULL for any other body.

    ``from_json`` with an array schema would wrap a lone object into a
    one-element array, so the body must also be a complete JSON array.
    """
    arr = F.from_json("body", _array_schema(feed))
    return resp.withColumn("records", F.when(F.col("ok") & is_json_array(F.col("body")), arr))


def with_object_record(resp: DataFrame, feed: str) -> DataFrame:
    """Adds ``record``: the parsed object, NULL for any other body."""
    obj = F.from_json("body", FEED_RECORDS[feed])
    return resp.withColumn("record", F.when(F.col("ok") & is_json_object(F.col("body")), obj))


def _array_schema(feed: str) -> str:
    from pyspark.sql.types import ArrayType, StructType
    return ArrayType(StructType.fromDDL(FEED_RECORDS[feed])).simpleString()


def explode_records(resp_with_records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element: ``keep`` columns, ``position`` and ``rec``."""
    return (resp_with_records.where(F.col("records").isNotNull())
            .select(*keep, F.posexplode("records").alias("position", "rec")))


def parsed_array_feed(raw: DataFrame, feed: str) -> DataFrame:
    """Responses of an array feed with their parsed ``records`` column."""
    return with_array_records(responses(raw, feed), feed)


def parsed_object_feed(raw: DataFrame, feed: str) -> DataFrame:
    """Responses of an object feed with their parsed ``record`` column."""
    return with_object_record(responses(raw, feed), feed)


def _reason(shape_ok: Column) -> Column:
    return F.when(~F.col("ok"), F.lit("failed")).when(~shape_ok, F.lit("unparsable"))


def rejects(resp: DataFrame, feed: str) -> DataFrame:
    """Failed and unparsable responses of one feed with a reason.

    ``failed``: the request failed. ``unparsable``: an ok response whose body
    is not JSON of the feed's shape (empty, HTML, truncated, wrong type).
    """
    shape_ok = (is_json_object(F.col("body")) if feed in OBJECT_FEEDS
                else is_json_array(F.col("body")))
    return (resp.withColumn("reason", _reason(shape_ok)).where(F.col("reason").isNotNull())
            .select("feed", "run_id", "request_key", "request_seq", "page_offset", "fetched_at",
                    "reason"))


def landing_rejects(raw: DataFrame) -> DataFrame:
    """All responses that no ingest can use, and whether a later one made up for it.

    ``made_good`` is true if the same request (feed, key and page) has a usable
    response in a later run, or later in the same one. Only the last usable
    response of each request is needed for that, found by partial aggregation.
    """
    shape_ok = F.when(F.col("feed").isin(list(OBJECT_FEEDS)), is_json_object(F.col("body"))
                      ).otherwise(is_json_array(F.col("body")))
    judged = responses(raw, list(FEED_RECORDS)).withColumn("reason", _reason(shape_ok)).drop("body")
    order = F.struct("run_id", "request_seq")
    usable = judged.where(F.col("reason").isNull()).groupBy(
        F.col("feed").alias("_feed"), F.col("request_key").alias("_key"),
        F.col("page_offset").alias("_offset")).agg(F.max(order).alias("_last"))
    same = ((F.col("feed") == F.col("_feed")) & F.col("request_key").eqNullSafe(F.col("_key"))
            & (F.col("page_offset") == F.col("_offset")))
    return judged.where(F.col("reason").isNotNull()).join(usable, same, "left").select(
        *RESPONSE_KEY, "request_key", "page_offset", "fetched_at", "reason",
        F.coalesce(F.col("_last") > order, F.lit(False)).alias("made_good"))


def assemble_pages(raw: DataFrame, feed: str, page_size: int,
                   max_offset: int | None = None) -> DataFrame:
    """Keep the pages a paging client would have read, per run and request.

    Pages of one ``(run_id, request_key)`` are read in offset order (then
    request order, should one offset have been requested twice). A page
    fails if the request failed or its body is not a JSON array; reading
    stops before the first failed page and after the first page shorter
    than ``page_size``. Pages beyond ``max_offset`` are never requested.

    Returns kept pages with ``records`` (parsed array), ``page_len`` and
    ``first_index``: the index of the page's first record in the
    concatenation of kept pages. The window runs over page rows (one per
    response), partitioned by request, never over records.
    """
    resp = responses(raw, feed)
    if max_offset is not None:
        resp = resp.where(F.col("page_offset") <= F.lit(max_offset))
    per_request = Window.partitionBy("run_id", "request_key")
    pages = with_array_records(resp, feed).withColumn("page_len", F.size("records"))
    failed = F.col("records").isNull()
    short = ~failed & (F.col("page_len") < F.lit(page_size))
    ordered = per_request.orderBy("page_offset", "request_seq")
    kept = (pages
            .withColumn("_page", F.row_number().over(ordered))
            .withColumn("_stop_fail", F.min(F.when(failed, F.col("_page"))).over(per_request))
            .withColumn("_stop_short", F.min(F.when(short, F.col("_page"))).over(per_request))
            .where(~failed
                   & (F.col("_stop_fail").isNull() | (F.col("_page") < F.col("_stop_fail")))
                   & (F.col("_stop_short").isNull() | (F.col("_page") <= F.col("_stop_short"))))
            .withColumn("first_index",
                        F.coalesce(F.sum("page_len").over(
                            ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                        .cast("bigint"))
            .drop("_page", "_stop_fail", "_stop_short"))
    return kept


def collection_pages(raw: DataFrame) -> DataFrame:
    return assemble_pages(raw, "collections", COLLECTIONS_PAGE_SIZE)


def activity_pages(raw: DataFrame) -> DataFrame:
    return assemble_pages(raw, "activity", ACTIVITY_PAGE_SIZE, ACTIVITY_MAX_OFFSET)


# Reference SQL (DuckDB dialect) stating the same result, used as a test oracle.

LANDING_REJECTS_SQL = """
WITH r AS (SELECT * FROM api_responses
           QUALIFY row_number() OVER (PARTITION BY feed, run_id, request_seq
                                      ORDER BY fetched_at) = 1),
j AS (SELECT *, CASE WHEN NOT ok THEN 'failed'
                     WHEN NOT coalesce(json_valid(body), false) THEN 'unparsable'
                     WHEN json_type(body) <> CASE WHEN feed IN ('market', 'discord')
                                                  THEN 'OBJECT' ELSE 'ARRAY' END
                     THEN 'unparsable' END AS reason FROM r)
SELECT feed, run_id, request_seq, request_key, page_offset, fetched_at, reason,
       EXISTS (SELECT 1 FROM j u WHERE u.reason IS NULL AND u.feed = j.feed
               AND u.request_key IS NOT DISTINCT FROM j.request_key
               AND u.page_offset = j.page_offset
               AND (u.run_id > j.run_id OR u.run_id = j.run_id AND u.request_seq > j.request_seq))
       AS made_good
FROM j WHERE reason IS NOT NULL
"""
