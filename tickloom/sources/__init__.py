"""Readers and writers.

Writes are atomic and idempotent: each is keyed by run id and skipped if that run has already committed it.
Committed files are never modified or deleted, so a failed job cannot corrupt stored data.
"""
