"""Structured Streaming jobs over the post feed and geo lines.

Every job reads its source with a declared schema, keeps its progress in a
checkpoint folder and writes each micro-batch idempotently (a replayed batch
id overwrites its own output), so it can be stopped and restarted at any
point without loss or repeats.
"""
