"""Structured Streaming jobs that update tables and handle late, duplicate and out-of-order data."""
