"""Incremental and streaming maintenance of silver sales and the daily mart."""
