"""mintwatch: NFT market and community analytics on Spark.

Landed marketplace, Discord and Twitter API responses become typed tables;
batch and streaming jobs merge them into a collection catalog, a
deduplicated sales log and snapshot series; reports and maintenance jobs
run over those tables with native DataFrame operations.
"""

__all__ = ["AS_OF"]

from mintwatch.session import AS_OF
