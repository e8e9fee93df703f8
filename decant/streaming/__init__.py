"""Structured Streaming jobs that build the warehouse layers from directories of incoming files or feed batches.

Late data is never dropped, so there are no watermarks. Every job can be stopped at any point and restarted
without losing or duplicating rows: Spark replays the unfinished micro-batch, and each write is either
idempotent on the batch's load ID or recomputed from such writes.
"""
