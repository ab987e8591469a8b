"""Idempotent output sinks: writing the same micro-batch twice does not create duplicates."""
