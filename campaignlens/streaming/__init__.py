"""Structured Streaming jobs over extracts that arrive as a sequence of files.

Each job reads its extract with a fixed text schema, applies the null-token
rule as a stateless step, and hands every micro-batch to a ``foreachBatch``
sink. Sinks write per-batch outputs to folders named by batch id with
overwrite, so a batch replayed after a failure replaces its own output instead
of adding to it; the streaming checkpoint records which batches are done.
"""
