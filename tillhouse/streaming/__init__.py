"""Warehouse loads implemented as restartable Structured Streaming queries."""
