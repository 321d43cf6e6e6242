"""keyflow: keyed event-stream jobs as Spark DataFrame transformations.

Topic exports, change feeds and plain files become DataFrames; operators decode payloads, count
words, keep running and windowed totals with the no-grace late rule, turn changelogs into tables,
join streams with versioned and latest tables, and publish results all-or-nothing, in batch and
in Structured Streaming.
"""

__version__ = "0.1.0"
