"""Structured Streaming jobs: change capture into keyed cell state, and a streaming word count."""
