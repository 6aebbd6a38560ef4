"""ripplekit: event analytics on Spark.

Composable DataFrame operators and ready-made jobs for clickstream, access-log,
sensor, login and payment event data: ingest of raw lines, tumbling and sliding
window metrics with a replayed watermark, top-N rankings, exact and approximate
visitor counts, interval and window joins, payment reconciliation, event
patterns, timer-driven alerts and late-data routing, in batch and as
Structured Streaming jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
