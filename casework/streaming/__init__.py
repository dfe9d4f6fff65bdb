"""Structured Streaming jobs over landed case files.

Sources read Parquet extracts of landed files (columns doc_seq, file_name,
arrived_ts, body) from a landing folder; offsets are checkpointed, so a
restart reads only files not yet committed.  Sinks are written from
``foreachBatch`` in ways that make a replayed micro-batch harmless: output
partitioned by batch id with dynamic partition overwrite, or idempotent keyed
merges (:func:`casework.sources.sinks.merge_by_key`).
"""
