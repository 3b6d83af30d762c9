"""Structured Streaming jobs that incrementally update tables as market data arrives."""
