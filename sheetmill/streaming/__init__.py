"""Structured Streaming jobs that incrementally update output tables from the logs.

Rows may arrive out of order and years late. Every job resumes from its checkpoint, and replaying a
micro-batch after a restart is idempotent.
"""
