"""Structured Streaming jobs with restartable checkpoints and exactly-once file output."""
