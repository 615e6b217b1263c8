"""payrisk: transaction risk analytics on Spark.

Parses payment events from a message topic or a flat export, aggregates each
user's activity in event-time windows, keeps lifetime spending profiles, and
combines velocity, amount and deviation signals into a fraud probability and a
risk level per window. The same DataFrame operators serve batch backfills and
Structured Streaming.
"""

__all__ = ["params"]
