"""platterstat: Spark-native analytics over hard-drive fleet telemetry.

Daily drive readings (model, vault, failure flag, SMART power-on hours) are
read from Parquet or from raw CSV drops, flattened to one typed row per
reading, and analysed with Spark DataFrame and SQL jobs: failure counts and
rankings, latest-reading cohorts, hours summaries, failure rates, data-quality
reports, streaming counters, and publishing to CSV and a key-value store.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
