"""Warehouse models, marts, dashboard and analysis queries, build and serving."""
