"""First votes and tallies as ballots stream in, with repeats and restarts."""

from __future__ import annotations

import datetime as dt

from salesboard.operators import upsert
from salesboard.streaming import voting
from salesboard.streaming.runtime import stream_folder

DDL = "vote_id string, election_id string, voter_id string, vote_payload string, ts timestamp"


def _vote(vote, voter, minute, choice):
    """A made-up ballot."""
    return vote, "e", voter, '{"choice":"%s"}' % choice, dt.datetime(2026, 3, 1, 12, minute)


def test_first_arrival_counts_once_across_restarts(spark, scratch):
    batches = [
        [_vote("v2", "ann", 2, "y"), _vote("v1", "ann", 1, "x"), _vote("v1", "ann", 1, "x"), _vote("v3", "bob", 3, "x")],
        # A late ballot from before the accepted one, a repeated one, and a new voter.
        [_vote("v0", "ann", 0, "y"), _vote("v3", "bob", 3, "x"), _vote("v4", "cyd", 4, "y")],
        [_vote("v5", "dan", 5, "x"), _vote("v2", "ann", 2, "y")]]
    schema = spark.createDataFrame([], DDL).schema
    tallies = []
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/ballots")
        job = voting.start_one_vote(spark, stream_folder(spark, f"{scratch}/ballots", schema), f"{scratch}/out",
                                    f"{scratch}/checkpoint")
        job.process_all_available()
        job.stop()
        tallies.append({r.choice: r.votes for r in voting.tally_table(spark, job).collect()})
    assert sorted((r.vote_id, r.status) for r in voting.statuses_table(spark, job).collect()) == [
        ("v0", "already_voted"), ("v1", "accepted"), ("v2", "already_voted"), ("v3", "accepted"), ("v4", "accepted"),
        ("v5", "accepted")]
    assert tallies == [{"x": 2}, {"x": 2, "y": 1}, {"x": 3, "y": 1}]
    # A micro-batch adds its own votes to the tally; it doesn't count stored ones again.
    last = upsert.read_batches(spark, job.tables["tally"]).where("batch = 2").collect()
    assert [(r.choice, r.votes) for r in last] == [("x", 3)]
