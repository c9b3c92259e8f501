"""Structured Streaming jobs: stateless twins of the batch operators and keyed state machines."""
