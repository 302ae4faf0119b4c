"""salesboard: a Spark-native sales ingestion and ranking engine.

Sales arrive from a relational outbox, an inbox of CSV and JSON files and
partner HTTP feeds. They are normalised into one canonical event schema,
published to an append-only event log, and folded into running totals and
leaderboards (the best seller in each city and overall), in batch and in
Structured Streaming. Lineage, service metrics, request logs, voting and
delivery data are handled by the same DataFrame building blocks.

Subpackages:

* ``functions``  - column expressions (parsing, hashing, label lookup, geo).
* ``sources``    - readers that turn raw tables and files into canonical rows.
* ``operators``  - DataFrame -> DataFrame transformations (totals, rankings,
  upserts, checks, metrics, traffic, votes, delivery).
* ``plans``      - end-to-end batch jobs over a folder of input tables.
* ``streaming``  - Structured Streaming jobs built from the same operators.
"""

__version__ = "0.1.0"
