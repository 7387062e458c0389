"""Batch jobs. Each takes paths, writes its outputs, and logs and returns a short report. All are safe to rerun."""
