"""Structured Streaming forms of the incremental jobs.

Landing folders are read with the file source, which records in its
checkpoint which files it has consumed; outputs go either to file sinks
(exactly-once through their commit log) or, for running aggregates, to a
changelog written per micro-batch id so a replayed batch overwrites itself.
"""
