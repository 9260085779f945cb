"""Readers and writers: landed tables, log lines, feeds, partitioned sinks."""
