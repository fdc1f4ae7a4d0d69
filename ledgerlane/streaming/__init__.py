"""Structured Streaming forms of the gate, validation, cleaning and archiving jobs.

Each stream reads a folder of files, keeps its progress in a checkpoint under
the cluster's checkpoint folder, and writes every micro-batch to a sink
folder named by its batch id: a replayed micro-batch overwrites its own
output, so the final result holds every input exactly once.
"""
