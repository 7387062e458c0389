"""Incremental versions of the batch jobs, built on Structured Streaming.

Each job takes a streaming DataFrame, an output path and a checkpoint location, and returns a writer that the caller
can start with any trigger. All jobs resume from their checkpoint without losing or duplicating rows.
"""
