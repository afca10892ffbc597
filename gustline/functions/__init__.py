"""Column expressions shared by batch and streaming jobs."""

from gustline.functions import alerts, clocks, jsonvals, keys

__all__ = ["alerts", "clocks", "jsonvals", "keys"]
