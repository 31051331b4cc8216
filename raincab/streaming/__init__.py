"""Continuous versions of the study's jobs, built on Structured Streaming."""
