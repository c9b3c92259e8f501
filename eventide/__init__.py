"""eventide: Spark jobs for JSON device messages, shopper events and keyed event streams.

The package is organised by layer:

- ``functions``: column expressions (strict JSON reading, IP address text, timestamps, tokenizing).
- ``sources``: readers and writers for inbox lines, message topics and folders.
- ``operators``: DataFrame-to-DataFrame transformations (validation, enrichment, geo lookup,
  keyed state in batch form, versioned tables, pipeline stages, comparison).
- ``streaming``: Structured Streaming jobs and their per-key state functions.
- ``plans``: ready-made jobs that read a folder of input tables and return a result DataFrame.
"""

__version__ = "0.1.0"
