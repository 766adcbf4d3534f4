"""Data quality checks on pages, exports, trips and the stored layers."""
