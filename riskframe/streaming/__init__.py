"""Restartable Structured Streaming jobs over the account feeds.

Every stream keeps its progress in a checkpoint folder beside its output,
so a stopped job resumes where it left off.  Sinks write each micro-batch
into a folder named after the batch id, replacing that folder on replay, so
a batch retried after a failure is written exactly once.  Tables maintained
by upserts are stored as a change log and read as the latest change per key.
"""
