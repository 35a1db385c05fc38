"""Batch and streaming analytics over raw record streams and the hour-partitioned lake they land in.

The package is a set of DataFrame-to-DataFrame functions. The same functions serve Structured
Streaming jobs and batch backfills, so a rule is written once and runs on both.

Subpackages:

- ``functions``: column expressions (payload decoding, typed field access, text formats).
- ``sources``: reading record tables and streams, record batches, the lake table.
- ``operators``: the rules and aggregations (trip filters, windows, lake maintenance, delivery,
  logs, approximate statistics, the random cut forest).
- ``plans``: whole jobs over named tables, one function per report.
- ``streaming``: continuous versions of the jobs, with checkpoints and sinks.
"""

__all__ = ["session"]
