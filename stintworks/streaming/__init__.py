"""The streaming pipeline: publish lap messages, then decode, enrich and score them.

The transformations are plain DataFrame functions that produce the same rows in batch mode.
"""
