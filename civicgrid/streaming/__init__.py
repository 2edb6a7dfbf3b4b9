"""Structured Streaming jobs: each keeps a result table current as input arrives.

Every job checkpoints its offsets and state in a folder the caller names
(normally below ``spark.checkpoint.dir``), and its sink is idempotent per
micro-batch, so a stopped or failed query restarts without loss or double
counting.
"""
