"""Structured Streaming versions of the ingest, publishing and live-summary jobs.

Each ``start_*`` function takes a streaming source DataFrame (a Kafka topic in
production) and starts a checkpointed query. Each ``run_*`` function drains
what is available now (``trigger(availableNow=True)``) and returns the result
table as a batch DataFrame, which is how the jobs are tested and replayed.
"""
