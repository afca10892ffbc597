"""Continuous jobs with saved progress and exactly-once sinks."""
