"""Structured Streaming: per-patient state kept current as claim deliveries arrive.

A stream keeps its aggregation state in the state store (RocksDB-backed, so state can
exceed memory) and checkpoints offsets and state, so a restart resumes without losing
or double-counting lines.  Each micro-batch writes the keys it changed to a changelog
folder named by batch id.  The current result is the latest changelog row per key, so
the rows that a replayed batch writes again count once.
"""
