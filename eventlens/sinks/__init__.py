"""Sinks: labelled file outputs, topic messages and database upserts."""
