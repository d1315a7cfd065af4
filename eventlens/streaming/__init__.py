"""Structured Streaming forms of the jobs: runners, per-key state and lateness landing."""
