"""Structured Streaming jobs.

Each job processes all data that has arrived since its last run with the same ``output_dir``, then
stops and returns its output table.
"""
