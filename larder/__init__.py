"""Incremental, historized warehouse of restaurant orders on Spark.

Order messages are decoded, validated and enriched into a staging table, loaded into a Data
Vault of hubs, links and type-2 satellites with an event-time status timeline, and counted
into per-user product and category marts. Every step is a DataFrame operator that runs over
one batch or over the whole history, in batch jobs or under Structured Streaming.
"""

__version__ = "0.1.0"
