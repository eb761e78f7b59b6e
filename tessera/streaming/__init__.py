"""Structured Streaming assemblies: word reports, running extremes and message delivery."""
