"""Constraint checks of the stored tables, as a data-quality job.

Each row of a table gets the list of declared constraints (NOT NULL, UNIQUE,
foreign keys) that it breaks. Rows with an empty list are accepted; every
entry of the others is one violation ``(table_name, row_ref, reason)``. A NULL
passes unique and foreign-key checks, as in SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = {
    "nft_activity": ["signature", "nft_symbol"],
    "discord_stats": ["discord_id"],
    "twitter_stats": ["twitter_id"],
    "discord_nfts": ["discord_id", "nft_symbol"],
    "twitter_nfts": ["twitter_id", "nft_symbol"],
}
FIRST_COLUMN = {"nfts": "nft_id", "discord": "discord_id", "twitter": "twitter_id",
                "nft_activity": "activity_id"}
# Columns that no two rows share; of several rows, the one with the smallest first column stays.
UNIQUE = {
    "nfts": [["nft_id"], ["nft_symbol"]],
    "discord": [["discord_id"]],
    "twitter": [["twitter_id"]],
    "nft_activity": [["activity_id"], ["signature", "type"]],
}
# Columns whose values must be in the column of that name in another table.
REFERENCES = {
    "nft_market": {"nft_symbol": "nfts"},
    "nft_activity": {"nft_symbol": "nfts"},
    "discord_nfts": {"nft_symbol": "nfts", "discord_id": "discord"},
    "twitter_nfts": {"nft_symbol": "nfts", "twitter_id": "twitter"},
    "discord_stats": {"discord_id": "discord"},
    "twitter_stats": {"twitter_id": "twitter"},
}
CHECKED = ["nfts", "discord", "twitter", *REFERENCES]


def row_ref(table: str) -> F.Column:
    if table in ("nft_market", "discord_stats", "twitter_stats"):
        return F.col("ingest_seq").cast("string")
    if table == "discord_nfts":
        return F.concat_ws("|", F.col("discord_id").cast("string"), F.col("nft_symbol"))
    if table == "twitter_nfts":
        return F.concat_ws("|", F.col("twitter_id").cast("string"), F.col("nft_symbol"))
    return F.col(FIRST_COLUMN[table]).cast("string")


def judged(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The rows of a table with ``reasons``, one for each constraint that a row breaks.

    Only keys that occur more than once are joined back to the rows, with the
    place of their first row. A row id breaks ties, so of several identical
    first rows exactly one passes.
    """
    table = tables[name]
    rows = placed = table.withColumn("_at", F.monotonically_increasing_id())
    reasons = [F.when(F.col(c).isNull(), F.lit("not_null")) for c in NOT_NULL.get(name, [])]
    for i, key in enumerate(UNIQUE.get(name, [])):
        place = F.struct(F.col(FIRST_COLUMN[name]).isNull(), FIRST_COLUMN[name], "_at")
        repeated = (placed.dropna(subset=key).groupBy(*key)
                    .agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias(f"_first{i}"))
                    .where("_n > 1").drop("_n"))
        rows = rows.join(repeated, key, "left")
        reasons.append(F.when(place != F.col(f"_first{i}"), F.lit("unique")))
    for column, other in REFERENCES.get(name, {}).items():
        known = tables[other].select(column).dropna().distinct().withColumn(
            f"_has_{column}", F.lit(True))
        rows = rows.join(known, column, "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(),
                              F.lit("foreign_key")))
    if name == "nfts":
        # There is no table of marketplaces.
        reasons.append(F.when(F.col("mint_marketplace_id").isNotNull(), F.lit("foreign_key")))
    return rows.select(*table.columns, F.array_compact(F.array(*reasons)).alias("reasons"))


def rejects(rows: DataFrame, name: str) -> DataFrame:
    """One row for each constraint that a judged row breaks."""
    return rows.select(F.lit(name).alias("table_name"), row_ref(name).alias("row_ref"),
                       F.explode("reasons").alias("reason"))


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every constraint violation in the stored tables, one row each."""
    return reduce(DataFrame.unionByName, [rejects(judged(tables, n), n) for n in CHECKED])


# Reference SQL (DuckDB dialect) stating the same result, used as a test oracle.

VALIDATE_TABLES_SQL = """
SELECT 'nft_activity' AS table_name, activity_id::VARCHAR AS row_ref, 'not_null' AS reason
  FROM nft_activity WHERE signature IS NULL
UNION ALL SELECT 'nft_activity', activity_id::VARCHAR, 'not_null' FROM nft_activity
  WHERE nft_symbol IS NULL
UNION ALL SELECT 'discord_stats', ingest_seq::VARCHAR, 'not_null' FROM discord_stats
  WHERE discord_id IS NULL
UNION ALL SELECT 'twitter_stats', ingest_seq::VARCHAR, 'not_null' FROM twitter_stats
  WHERE twitter_id IS NULL
UNION ALL SELECT 'discord_nfts', concat_ws('|', discord_id::VARCHAR, nft_symbol), 'not_null'
  FROM discord_nfts WHERE discord_id IS NULL
UNION ALL SELECT 'discord_nfts', concat_ws('|', discord_id::VARCHAR, nft_symbol), 'not_null'
  FROM discord_nfts WHERE nft_symbol IS NULL
UNION ALL SELECT 'twitter_nfts', concat_ws('|', twitter_id::VARCHAR, nft_symbol), 'not_null'
  FROM twitter_nfts WHERE twitter_id IS NULL
UNION ALL SELECT 'twitter_nfts', concat_ws('|', twitter_id::VARCHAR, nft_symbol), 'not_null'
  FROM twitter_nfts WHERE nft_symbol IS NULL
UNION ALL SELECT 'nfts', nft_id::VARCHAR, 'unique' FROM (SELECT nft_id, row_number() OVER
  (PARTITION BY nft_id ORDER BY nft_id) AS rn FROM nfts WHERE nft_id IS NOT NULL) WHERE rn > 1
UNION ALL SELECT 'discord', discord_id::VARCHAR, 'unique' FROM (SELECT discord_id, row_number()
  OVER (PARTITION BY discord_id) AS rn FROM discord WHERE discord_id IS NOT NULL) WHERE rn > 1
UNION ALL SELECT 'twitter', twitter_id::VARCHAR, 'unique' FROM (SELECT twitter_id, row_number()
  OVER (PARTITION BY twitter_id) AS rn FROM twitter WHERE twitter_id IS NOT NULL) WHERE rn > 1
UNION ALL SELECT 'nft_activity', activity_id::VARCHAR, 'unique' FROM (SELECT activity_id,
  row_number() OVER (PARTITION BY activity_id) AS rn FROM nft_activity
  WHERE activity_id IS NOT NULL) WHERE rn > 1
UNION ALL SELECT 'nfts', nft_id::VARCHAR, 'unique' FROM (SELECT nft_id, row_number() OVER
  (PARTITION BY nft_symbol ORDER BY nft_id) AS rn FROM nfts WHERE nft_symbol IS NOT NULL)
  WHERE rn > 1
UNION ALL SELECT 'nft_activity', activity_id::VARCHAR, 'unique' FROM (SELECT activity_id,
  row_number() OVER (PARTITION BY signature, type ORDER BY activity_id) AS rn
  FROM nft_activity WHERE signature IS NOT NULL AND type IS NOT NULL) WHERE rn > 1
UNION ALL SELECT 'nft_market', ingest_seq::VARCHAR, 'foreign_key' FROM nft_market
  WHERE nft_symbol IS NOT NULL AND nft_symbol NOT IN (SELECT nft_symbol FROM nfts
  WHERE nft_symbol IS NOT NULL)
UNION ALL SELECT 'nft_activity', activity_id::VARCHAR, 'foreign_key' FROM nft_activity
  WHERE nft_symbol IS NOT NULL AND nft_symbol NOT IN (SELECT nft_symbol FROM nfts
  WHERE nft_symbol IS NOT NULL)
UNION ALL SELECT 'discord_nfts', concat_ws('|', discord_id::VARCHAR, nft_symbol), 'foreign_key'
  FROM discord_nfts WHERE nft_symbol IS NOT NULL AND nft_symbol NOT IN
  (SELECT nft_symbol FROM nfts WHERE nft_symbol IS NOT NULL)
UNION ALL SELECT 'twitter_nfts', concat_ws('|', twitter_id::VARCHAR, nft_symbol), 'foreign_key'
  FROM twitter_nfts WHERE nft_symbol IS NOT NULL AND nft_symbol NOT IN
  (SELECT nft_symbol FROM nfts WHERE nft_symbol IS NOT NULL)
UNION ALL SELECT 'discord_stats', ingest_seq::VARCHAR, 'foreign_key' FROM discord_stats
  WHERE discord_id IS NOT NULL AND discord_id NOT IN (SELECT discord_id FROM discord
  WHERE discord_id IS NOT NULL)
UNION ALL SELECT 'discord_nfts', concat_ws('|', discord_id::VARCHAR, nft_symbol), 'foreign_key'
  FROM discord_nfts WHERE discord_id IS NOT NULL AND discord_id NOT IN
  (SELECT discord_id FROM discord WHERE discord_id IS NOT NULL)
UNION ALL SELECT 'twitter_stats', ingest_seq::VARCHAR, 'foreign_key' FROM twitter_stats
  WHERE twitter_id IS NOT NULL AND twitter_id NOT IN (SELECT twitter_id FROM twitter
  WHERE twitter_id IS NOT NULL)
UNION ALL SELECT 'twitter_nfts', concat_ws('|', twitter_id::VARCHAR, nft_symbol), 'foreign_key'
  FROM twitter_nfts WHERE twitter_id IS NOT NULL AND twitter_id NOT IN
  (SELECT twitter_id FROM twitter WHERE twitter_id IS NOT NULL)
UNION ALL SELECT 'nfts', nft_id::VARCHAR, 'foreign_key' FROM nfts
  WHERE mint_marketplace_id IS NOT NULL
"""
