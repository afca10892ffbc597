"""Readers and writers: stored tables, topic envelopes, the hourly lake, HTTP."""
