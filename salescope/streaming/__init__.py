"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_`` function takes a streaming DataFrame and an output directory, and returns a
``RunningStream``. Restarting with the same directory resumes from the checkpoint. Results do not
depend on batch sizes, arrival order or restarts. No job uses a watermark, because sales can arrive
months late and must still be counted. State therefore grows with the number of distinct sales and
is stored in RocksDB.
"""
