"""Links between collections and social accounts.

Collections that show the same social URL probably share one account. These
operators list such pairs, propose links for unlinked collections, backfill
owner links and group collections into connected clusters. URLs compare as
raw text. No operator builds all pairs within a URL unless its output is
those pairs by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.operators.graph import connected_components
from mintwatch.session import stored

KINDS = {
    # kind: (account id column, catalog URL column)
    "discord": ("discord_id", "discord"),
    "twitter": ("twitter_id", "twitter"),
}


def shared_discord_pairs(nfts: DataFrame, discord: DataFrame) -> DataFrame:
    """For each Discord-valid collection A, every other collection B on A's URL.

    Carries A's own accounts (one NULL-account row if A owns none). The
    output is quadratic in collections per URL by definition.
    """
    a = nfts.where(F.col("nft_symbol").isNotNull() & F.col("discord").isNotNull()
                   & (F.col("discord_invalid") == F.lit(False))).select(
        F.col("nft_symbol").alias("a_symbol"), F.col("discord").alias("url"))
    b = nfts.where(F.col("nft_symbol").isNotNull() & F.col("discord").isNotNull()).select(
        F.col("nft_symbol").alias("b_symbol"), F.col("discord").alias("url"))
    pairs = a.join(b, "url").where(F.col("a_symbol") != F.col("b_symbol"))
    acc = discord.where(F.col("nft_symbol").isNotNull()).select(
        F.col("nft_symbol").alias("a_symbol"), F.col("nft_symbol").alias("discord_symbol"),
        "discord_id")
    return pairs.join(acc, "a_symbol", "left").select(
        F.col("url").alias("discord"), "discord_symbol", "discord_id",
        F.col("b_symbol").alias("nft_symbol"))


def shared_twitter_pairs(nfts: DataFrame, twitter: DataFrame) -> DataFrame:
    """For each collection A owning a Twitter account, every other collection on its URL."""
    cat = nfts.where(F.col("nft_symbol").isNotNull() & F.col("twitter").isNotNull())
    acc = twitter.where(F.col("nft_symbol").isNotNull()).select(
        F.col("nft_symbol").alias("a_symbol"), "twitter_id")
    a = cat.select(F.col("nft_symbol").alias("a_symbol"), F.col("twitter").alias("url")).join(
        acc, "a_symbol")
    b = cat.select(F.col("nft_symbol").alias("b_symbol"), F.col("twitter").alias("url"))
    return a.join(b, "url").where(F.col("a_symbol") != F.col("b_symbol")).select(
        F.col("url").alias("twitter"), F.col("a_symbol").alias("twitter_symbol"), "twitter_id",
        F.col("b_symbol").alias("nft_symbol"))


def infer_links(nfts: DataFrame, bridge: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """Accounts that unlinked collections should adopt from URL siblings.

    Equals pairwise matching of all collections per URL, but joins only
    the distinct (URL, account) of linked collections to unlinked ones.
    """
    cat = nfts.where(F.col("nft_symbol").isNotNull() & F.col(url_col).isNotNull()).select(
        "nft_symbol", F.col(url_col).alias("url"))
    linked = (bridge.select("nft_symbol", id_col).join(cat, "nft_symbol")
              .select("url", id_col).distinct())
    unlinked = cat.join(bridge.select("nft_symbol"), "nft_symbol", "left_anti")
    return unlinked.join(linked, "url").select(id_col, "nft_symbol").distinct()


def infer_discord_links(nfts: DataFrame, discord_nfts: DataFrame) -> DataFrame:
    return infer_links(nfts, discord_nfts, "discord_id", "discord")


def infer_twitter_links(nfts: DataFrame, twitter_nfts: DataFrame) -> DataFrame:
    return infer_links(nfts, twitter_nfts, "twitter_id", "twitter")


def owner_links_missing(accounts: DataFrame, bridge: DataFrame, id_col: str) -> DataFrame:
    """(account id, owning symbol) pairs not yet in the bridge."""
    owners = accounts.where(F.col("nft_symbol").isNotNull()).select(id_col, "nft_symbol")
    return owners.join(bridge.select(id_col, "nft_symbol"), [id_col, "nft_symbol"],
                       "left_anti").distinct()


def backfill_links(discord: DataFrame, discord_nfts: DataFrame, twitter: DataFrame,
                   twitter_nfts: DataFrame) -> DataFrame:
    """Rows to append so every account's owner is linked; empty on a rerun."""
    d = owner_links_missing(discord, discord_nfts, "discord_id").select(
        F.lit("discord").alias("kind"), F.col("discord_id").alias("account_id"), "nft_symbol")
    t = owner_links_missing(twitter, twitter_nfts, "twitter_id").select(
        F.lit("twitter").alias("kind"), F.col("twitter_id").alias("account_id"), "nft_symbol")
    return d.unionByName(t)


def repaired_bridge(nfts: DataFrame, accounts: DataFrame, bridge: DataFrame, id_col: str,
                    url_col: str) -> DataFrame:
    """The bridge after owner backfill and URL-sibling adoption.

    Existing rows stay as they are, duplicates included; added rows are
    distinct and never repeat an existing pair, so a rerun adds nothing.
    """
    current = bridge.select(id_col, "nft_symbol")
    step1 = current.unionByName(owner_links_missing(accounts, current, id_col))
    adopted = infer_links(nfts, step1, id_col, url_col)
    return step1.unionByName(adopted.select(id_col, "nft_symbol"))


def repair_links(nfts: DataFrame, discord: DataFrame, discord_nfts: DataFrame,
                 twitter: DataFrame, twitter_nfts: DataFrame) -> DataFrame:
    """Both repaired bridges as ``(kind, account_id, nft_symbol)``."""
    d = repaired_bridge(nfts, discord, discord_nfts, "discord_id", "discord").select(
        F.lit("discord").alias("kind"), F.col("discord_id").alias("account_id"), "nft_symbol")
    t = repaired_bridge(nfts, twitter, twitter_nfts, "twitter_id", "twitter").select(
        F.lit("twitter").alias("kind"), F.col("twitter_id").alias("account_id"), "nft_symbol")
    return d.unionByName(t)


def shared_url_counts(nfts: DataFrame, discord_nfts: DataFrame,
                      twitter_nfts: DataFrame) -> DataFrame:
    """Social URLs held by two or more collections, with link coverage."""
    out = None
    for kind, bridge in (("discord", discord_nfts), ("twitter", twitter_nfts)):
        id_col, url_col = KINDS[kind]
        cat = nfts.where(F.col("nft_symbol").isNotNull() & F.col(url_col).isNotNull()).select(
            "nft_symbol", F.col(url_col).alias("url"))
        linked_syms = bridge.select("nft_symbol").distinct().withColumn("_l", F.lit(1))
        per_url = (cat.join(linked_syms, "nft_symbol", "left").groupBy("url")
                   .agg(F.count(F.lit(1)).alias("collections"),
                        F.count("_l").alias("linked"))
                   .where(F.col("collections") >= 2))
        accounts = (cat.join(bridge.select("nft_symbol", id_col), "nft_symbol")
                    .select("url", id_col).distinct()
                    .groupBy("url").agg(F.count(F.lit(1)).alias("accounts")))
        part = per_url.join(accounts, "url", "left").select(
            F.lit(kind).alias("kind"), "url", "collections", "linked",
            F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"))
        out = part if out is None else out.unionByName(part)
    return out


def _symbol_node(c: F.Column) -> F.Column:
    return F.concat(F.lit("0"), c)


def _cluster_edges(nfts: DataFrame, discord_nfts: DataFrame,
                   twitter_nfts: DataFrame) -> DataFrame:
    """Bipartite graph: symbol nodes and URL/account hub nodes.

    Node ids are strings; symbol nodes carry a prefix that sorts before every
    hub prefix, so a component's smallest node is its smallest symbol.
    Linking each symbol to a hub (instead of to every sibling) keeps the edge
    count linear even for a URL shared by thousands of collections. Each
    symbol also has an edge to itself, so that none is left out.
    """
    named = nfts.where(F.col("nft_symbol").isNotNull())
    symbol = _symbol_node(F.col("nft_symbol")).alias("a")
    edges = named.select(symbol, symbol.alias("b"))
    for prefix, col in (("1d", "discord"), ("2t", "twitter")):
        edges = edges.unionByName(
            named.where(F.col(col).isNotNull() & ~F.col(col).isin("", "undefined"))
            .select(symbol, F.concat(F.lit(prefix), F.col(col)).alias("b")))
    for prefix, bridge, id_col in (("3d", discord_nfts, "discord_id"),
                                   ("4t", twitter_nfts, "twitter_id")):
        edges = edges.unionByName(
            bridge.where(F.col(id_col).isNotNull())
            .join(named.select("nft_symbol").distinct(), "nft_symbol", "left_semi")
            .select(symbol, F.concat(F.lit(prefix), F.col(id_col).cast("string")).alias("b")))
    return edges.distinct()


def collection_clusters(nfts: DataFrame, discord_nfts: DataFrame,
                        twitter_nfts: DataFrame) -> DataFrame:
    """Connected components of collections that share a URL or an account,
    across any number of hops, named after their smallest symbol."""
    edges = stored(_cluster_edges(nfts, discord_nfts, twitter_nfts), "cluster-edges")
    clusters = (connected_components(edges).where(F.col("node").startswith("0"))
                .select(F.expr("substring(node, 2)").alias("nft_symbol"),
                        F.expr("substring(component, 2)").alias("cluster")))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster").select("nft_symbol", "cluster", "cluster_size")


# Reference SQL (DuckDB dialect) stating the same results, used as test oracles.
# The link-inference oracles use the pairwise definition on purpose: every
# ordered pair of collections on one URL, which is fine on small test data.

SHARED_DISCORD_PAIRS_SQL = """
SELECT a.discord, d.nft_symbol AS discord_symbol, d.discord_id, b.nft_symbol
FROM nfts a JOIN nfts b ON a.discord = b.discord AND a.nft_symbol <> b.nft_symbol
LEFT JOIN discord d ON d.nft_symbol = a.nft_symbol
WHERE a.discord_invalid = false AND a.nft_symbol IS NOT NULL AND b.nft_symbol IS NOT NULL
"""

SHARED_TWITTER_PAIRS_SQL = """
SELECT a.twitter, t.nft_symbol AS twitter_symbol, t.twitter_id, b.nft_symbol
FROM nfts a JOIN nfts b ON a.twitter = b.twitter AND a.nft_symbol <> b.nft_symbol
JOIN twitter t ON t.nft_symbol = a.nft_symbol
"""


def _infer_sql(bridge: str, id_col: str, url: str) -> str:
    return f"""
SELECT DISTINCT l.{id_col}, s.nft_symbol
FROM nfts s JOIN nfts t ON s.{url} = t.{url} AND s.nft_symbol <> t.nft_symbol
JOIN {bridge} l ON l.nft_symbol = t.nft_symbol
WHERE s.nft_symbol NOT IN (SELECT nft_symbol FROM {bridge} WHERE nft_symbol IS NOT NULL)
"""


INFER_DISCORD_LINKS_SQL = _infer_sql("discord_nfts", "discord_id", "discord")
INFER_TWITTER_LINKS_SQL = _infer_sql("twitter_nfts", "twitter_id", "twitter")

BACKFILL_LINKS_SQL = """
SELECT DISTINCT 'discord' AS kind, d.discord_id AS account_id, d.nft_symbol FROM discord d
WHERE d.nft_symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM discord_nfts l
      WHERE l.discord_id = d.discord_id AND l.nft_symbol = d.nft_symbol)
UNION ALL
SELECT DISTINCT 'twitter', t.twitter_id, t.nft_symbol FROM twitter t
WHERE t.nft_symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM twitter_nfts l
      WHERE l.twitter_id = t.twitter_id AND l.nft_symbol = t.nft_symbol)
"""


def _repair_sql(kind: str, accounts: str, bridge: str, id_col: str, url: str) -> str:
    return f"""
SELECT '{kind}' AS kind, account_id, nft_symbol FROM (
  WITH b1 AS (
    SELECT {id_col} AS account_id, nft_symbol FROM {bridge}
    UNION ALL
    SELECT DISTINCT a.{id_col}, a.nft_symbol FROM {accounts} a
    WHERE a.nft_symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {bridge} l
          WHERE l.{id_col} = a.{id_col} AND l.nft_symbol = a.nft_symbol))
  SELECT account_id, nft_symbol FROM b1
  UNION ALL
  SELECT DISTINCT l.account_id, s.nft_symbol
  FROM nfts s JOIN nfts t ON s.{url} = t.{url} AND s.nft_symbol <> t.nft_symbol
  JOIN b1 l ON l.nft_symbol = t.nft_symbol
  WHERE s.nft_symbol NOT IN (SELECT nft_symbol FROM b1 WHERE nft_symbol IS NOT NULL))
"""


REPAIR_LINKS_SQL = (_repair_sql("discord", "discord", "discord_nfts", "discord_id", "discord")
                    + " UNION ALL "
                    + _repair_sql("twitter", "twitter", "twitter_nfts", "twitter_id", "twitter"))


def _url_counts_sql(kind: str, bridge: str, id_col: str, url: str) -> str:
    return f"""
SELECT '{kind}' AS kind, c.{url} AS url, count(*) AS collections,
       count(*) FILTER (WHERE c.nft_symbol IN (SELECT nft_symbol FROM {bridge})) AS linked,
       (SELECT count(DISTINCT l.{id_col}) FROM {bridge} l JOIN nfts c2
          ON c2.nft_symbol = l.nft_symbol WHERE c2.{url} = c.{url}) AS accounts
FROM nfts c WHERE c.nft_symbol IS NOT NULL AND c.{url} IS NOT NULL
GROUP BY c.{url} HAVING count(*) >= 2
"""


SHARED_URL_COUNTS_SQL = (_url_counts_sql("discord", "discord_nfts", "discord_id", "discord")
                         + " UNION ALL "
                         + _url_counts_sql("twitter", "twitter_nfts", "twitter_id", "twitter"))
