"""Structured Streaming jobs over the rating feed and uploaded files.

Every job reads its source as a file stream, keeps progress in a checkpoint
folder and writes each micro-batch as a version named by the batch id.
A replayed batch finds its version already committed and writes nothing,
so outputs are exactly once across stops and restarts.
"""
