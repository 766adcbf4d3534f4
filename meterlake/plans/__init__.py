"""Batch jobs that build and maintain the lake's tables."""
