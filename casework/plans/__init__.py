"""Runnable jobs and queries: each public function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Functions that
load a target (quarantine, curated tables, state tables) write under the
session's shared folder and return what they wrote, read back.
"""
