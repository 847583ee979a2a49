"""Structured Streaming jobs.

Each job processes all available data, writes its result to a table under `out_dir` and returns that table.
When restarted with the same `out_dir`, it resumes from its checkpoint.
"""
