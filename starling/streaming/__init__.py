"""Structured Streaming versions of the loads: files in, exactly-once sinks out."""
