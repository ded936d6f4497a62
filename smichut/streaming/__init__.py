"""Structured Streaming jobs over arriving raw 2-gram records.

Records arrive as Parquet files (``shard, rec_key, line, loaded_at``) in a
landing folder. Every job keeps its progress and state in a checkpoint
folder, so a stopped job resumes where it left off, and writes each
micro-batch once: a batch that is replayed after a failure finds its output
already committed and skips it.
"""
