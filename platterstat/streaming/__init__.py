"""Structured Streaming jobs: readings and raw drops processed as they arrive.

Every job keeps its progress in a checkpoint folder beside its results, so it can
be stopped and restarted at any point. Rows that are only added go through Spark's
own Parquet sink, which writes each micro-batch once; results that change are
versions of a small table.
"""
