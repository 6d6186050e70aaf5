"""Structured Streaming jobs over landing folders.

Each job reads new Parquet files from a landing folder as they arrive, keeps
its progress in a checkpoint folder, and writes every micro-batch so that a
replayed batch (after a stop or a lost executor) rewrites exactly what it
wrote before: outputs are keyed by the batch id.  Runs use the
``availableNow`` trigger, so a scheduled job processes everything that has
landed, in bounded micro-batches, and stops.
"""
