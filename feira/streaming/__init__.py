"""Structured Streaming jobs that keep the enriched order table, the cleaned-review table
and the per-day review scores current as new files land.

Each job reads a landing folder as a file stream, keeps its progress in a checkpoint
folder, and writes idempotently per micro-batch, so a stopped job resumes without
losing or repeating rows.
"""
