"""Fault-tolerant output sinks. Files are never deleted: new data is always written to a new directory."""
