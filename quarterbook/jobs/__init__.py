"""Batch jobs. Each takes DataFrames and a ``Store``, and publishes its outputs atomically."""
