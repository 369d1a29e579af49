"""Incrementally update mirror tables from incoming files with Structured Streaming."""
