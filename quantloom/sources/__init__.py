"""Readers and writers. All reads use an explicit schema, and paths may be on any Hadoop-compatible file system."""
