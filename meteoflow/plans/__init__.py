"""Complete jobs: each reads the feed's tables under ``data_dir`` and returns a DataFrame.

Jobs that also write tables (ingest, exports, state tables) write under a fresh
folder of ``spark.checkpoint.dir`` and return what the written table holds.
"""
