"""Warehouse models and whole-job entry points, one module per domain."""
