"""Spark runtime utilities for all jobs: session setup, shared scratch storage and parallelism helpers."""
