"""Structured Streaming jobs built from the batch operators.

Every job takes a streaming DataFrame and the folders it writes to (tables
and checkpoints), starts its queries and returns a handle. Keyed results are
kept as replay-safe batch logs (``salesboard.operators.upsert``): each
micro-batch writes the new value of the keys it changed into its own
``batch=<id>`` partition, so a micro-batch replayed after a failure
overwrites itself. State lives in Spark's state store under the checkpoint,
so a restart resumes without double counting.
"""
