"""Ballots as a stream: first vote per voter and election, and live tallies.

Spark keeps, per ``(election_id, voter_id)``, the attempts with the time of the
micro-batch that brought them. The first to arrive is accepted; within a
micro-batch, attempts are taken in ``(ts, vote_id)`` order. Each micro-batch gets
only the voters it touched. It writes the statuses of its new attempts, appends the
accepted votes to the votes table and adds them to the stored tallies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.operators import upsert, votes
from salesboard.plans.storage import read_if_any
from salesboard.streaming.runtime import StreamJob, start_batches, write_keyed

VOTER = ["election_id", "voter_id"]
CHOICE = ["election_id", "choice"]


def attempts_by_voter(attempts: DataFrame) -> DataFrame:
    """All attempts so far of each voter in an election, and the first to arrive."""
    rows = attempts.select(*VOTER, "vote_id", F.col("ts").cast("timestamp").alias("ts"), "vote_payload",
                           F.current_timestamp().alias("arrived"))
    return rows.groupBy(*VOTER).agg(
        F.min(F.struct("arrived", "ts", "vote_id", "vote_payload")).alias("first"), F.max("arrived").alias("latest"),
        F.collect_set(F.struct("vote_id", "ts", "arrived")).alias("attempts"))


def new_statuses(voters: DataFrame) -> DataFrame:
    """The attempts that the latest micro-batch brought, each once, with their status."""
    accepted = F.col("vote_id") == F.col("first.vote_id")
    attempts = voters.select(*VOTER, "first", "latest", F.inline("attempts")).groupBy(*VOTER, "vote_id").agg(
        F.min("arrived").alias("arrived"), F.min("ts").alias("ts"), F.any_value("latest").alias("latest"),
        F.any_value("first").alias("first"))
    return attempts.where("arrived = latest").select(
        "vote_id", *VOTER, "ts", F.when(accepted, F.col("first.vote_payload")).alias("vote_payload"),
        F.when(accepted, votes.ACCEPTED).otherwise(votes.ALREADY_VOTED).alias("status"))


def start_one_vote(spark: SparkSession, attempts: DataFrame, out: str, checkpoint: str,
                   tally: bool = True) -> StreamJob:
    """Accept first votes as ballots stream in; keep the tally current."""
    tables = {"statuses": f"{out}/statuses", "votes": f"{out}/votes"}
    if tally:
        tables["tally"] = f"{out}/election_tally"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = new_statuses(batch).persist()
        upsert.write_batch(batch.drop("vote_payload"), tables["statuses"], batch_id)
        accepted = batch.where(F.col("status") == votes.ACCEPTED).withColumn(
            "choice", votes.vote_choice(F.col("vote_payload")))
        upsert.write_batch(accepted, tables["votes"], batch_id)
        if tally:
            counts = accepted.groupBy(*CHOICE).agg(F.count(F.lit(1)).alias("votes"), F.lit(True).alias("touched"))
            if read_if_any(spark, tables["tally"]) is not None:
                stored = upsert.current(spark, tables["tally"], CHOICE, before=batch_id)
                counts = counts.unionByName(stored.withColumn("touched", F.lit(False)))
            counts = counts.groupBy(*CHOICE).agg(F.sum("votes").alias("votes"), F.max("touched").alias("touched"))
            write_keyed(spark, counts.where("touched").drop("touched"), tables["tally"], CHOICE, batch_id)
        batch.unpersist()

    return StreamJob([start_batches(attempts_by_voter(attempts), handle, checkpoint, mode="update")], tables)


def statuses_table(spark: SparkSession, job: StreamJob) -> DataFrame:
    log = spark.read.parquet(job.tables["statuses"])
    return log.select("vote_id", "election_id", "voter_id", "ts", "status")


def tally_table(spark: SparkSession, job: StreamJob) -> DataFrame:
    return upsert.current(spark, job.tables["tally"], CHOICE).select(
        "election_id", "choice", "votes")
