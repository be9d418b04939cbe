"""changeloom: change data capture and stream enrichment on Spark DataFrames.

Raw change topics (Kafka-style record frames: topic, partition, offset,
timestamp, key, value) are decoded into typed change tables, replayed into
keyed mirrors, joined to the lookup rows in force when each change happened,
upserted by business key and reconciled against replicas, in batch and with
Structured Streaming.
"""

__version__ = "0.1.0"
