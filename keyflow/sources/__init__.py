"""Readers and writers: topic exports, text and JSON files, keyed lines, and record sinks."""
