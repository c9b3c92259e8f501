"""Readers and writers at the edge of the jobs: tables, inbox folders, message topics, sinks."""
