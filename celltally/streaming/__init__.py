"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Each micro-batch goes through the same operators as the batch jobs and is committed under its batch ID,
so replaying it after a restart is idempotent. There is no watermark, so late rows are never dropped.
"""
