"""Structured Streaming jobs: feed files and search requests as they arrive.

Each job reads a folder as a file stream with a declared schema, keeps its
progress in a checkpoint folder, and writes through ``foreachBatch`` into
stored tables keyed so that a micro-batch replayed after a restart changes
nothing.  ``run_until_idle`` processes everything present and stops, which
is how a scheduled run (or a test) drives a stream.
"""
