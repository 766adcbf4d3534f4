"""Data sources and sinks: the trip API, CSV exports, datasets and the lake."""
