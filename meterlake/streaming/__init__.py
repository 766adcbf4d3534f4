"""Structured Streaming jobs that update lake tables as pages and trips arrive."""
