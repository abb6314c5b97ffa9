"""Batch jobs: each reads a layer of the lake, applies operators, validates the result and publishes it."""
