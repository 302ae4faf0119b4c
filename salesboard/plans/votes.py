"""Voting jobs over sign-ins, ballots and elections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.operators import votes
from salesboard.plans.storage import save
from salesboard.session import new_run_dir
from salesboard.sources.tables import read_table

SHARDS = 16


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vote_attempts")


def _elections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "elections")


def resolve_voter_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with their permanent pseudonymous voter id."""
    return votes.resolve_voter_identity(read_table(spark, folder, "voter_logins"), votes.DEFAULT_SALT)


def linked_voter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that seem to belong to one person, so that nobody votes twice."""
    return votes.linked_accounts(read_table(spark, folder, "voter_logins"))


def one_vote_per_election(spark: SparkSession, folder: str) -> DataFrame:
    """Every attempt, accepted or already voted."""
    return votes.one_vote_per_election(_attempts(spark, folder)).select(
        "vote_id", "election_id", "voter_id", "ts", "status")


def vote_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts that break a voting rule, one row per reason."""
    return votes.vote_integrity(_attempts(spark, folder), _elections(spark, folder))


def election_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted votes per election and choice."""
    return votes.election_tally(votes.one_vote_per_election(_attempts(spark, folder)))


def election_results(spark: SparkSession, folder: str) -> DataFrame:
    """Valid first votes per choice, ranked within each election."""
    return votes.election_results(_attempts(spark, folder), _elections(spark, folder))


def partition_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted votes written by election and voter shard; partition sizes.

    The sizes are counted from the written folders' rows, grouped by the
    partition columns that the reader recovers from the folder names.
    """
    out = new_run_dir(spark, "partition_votes") + "/votes"
    accepted = votes.one_vote_per_election(_attempts(spark, folder)).where(
        F.col("status") == votes.ACCEPTED)
    sharded = accepted.withColumn("shard", votes.vote_shard(F.col("voter_id"), SHARDS))
    save(sharded.hint("rebalance", "election_id", "shard"), out, partition_by=["election_id", "shard"])
    stored = spark.read.parquet(out)
    return stored.groupBy("election_id", F.col("shard").cast("int").alias("shard")).agg(
        F.count(F.lit(1)).alias("rows"))


# ----------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the input tables.

RESOLVE_VOTER_IDENTITY_SQL = """
SELECT auth_provider, auth_provider_id, min(ts) AS first_seen,
       CASE WHEN arg_min(verified_identity, (ts, login_id)) FILTER (WHERE verified_identity IS NOT NULL) IS NOT NULL
            THEN sha256('pepper-2026:' || arg_min(verified_identity, (ts, login_id))
                        FILTER (WHERE verified_identity IS NOT NULL)) END AS voter_id
FROM voter_logins GROUP BY ALL
"""

_MARKED_CTE_SQL = """
attempts AS (SELECT DISTINCT ON (vote_id) * FROM vote_attempts),
marked AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY election_id, voter_id ORDER BY ts, vote_id) = 1
                 THEN 'accepted' ELSE 'already_voted' END AS status FROM attempts)
"""

ONE_VOTE_PER_ELECTION_SQL = f"""
WITH {_MARKED_CTE_SQL}
SELECT vote_id, election_id, voter_id, ts, status FROM marked
"""

_CHOICE_SQL = ("CASE WHEN json_valid(vote_payload) AND json_type(vote_payload) = 'OBJECT' "
               "THEN vote_payload->>'choice' END")

ELECTION_TALLY_SQL = f"""
WITH {_MARKED_CTE_SQL}
SELECT election_id, {_CHOICE_SQL} AS choice, count(*) AS votes FROM marked WHERE status = 'accepted' GROUP BY ALL
"""

_INTEGRITY_CTE_SQL = """
attempts AS (SELECT DISTINCT ON (vote_id) * FROM vote_attempts),
receipts AS (SELECT receipt_hash, count(DISTINCT vote_id) > 1 AS repeated FROM attempts
             WHERE receipt_hash IS NOT NULL GROUP BY receipt_hash),
j AS (SELECT a.*, e.status AS e_status, e.starts_at, e.ends_at, e.election_id IS NOT NULL AS known, r.repeated
      FROM attempts a LEFT JOIN elections e ON a.election_id = e.election_id
      LEFT JOIN receipts r ON a.receipt_hash = r.receipt_hash),
reasons AS (
  SELECT vote_id, 'unknown_election' AS reason FROM j WHERE NOT known
  UNION ALL SELECT vote_id, 'missing_receipt' FROM j WHERE receipt_hash IS NULL
  UNION ALL SELECT vote_id, 'repeated_receipt' FROM j WHERE repeated
  UNION ALL SELECT vote_id, 'expired_token' FROM j WHERE ts > token_expires_at
  UNION ALL SELECT vote_id, 'draft_election' FROM j WHERE e_status = 'draft'
  UNION ALL SELECT vote_id, 'outside_dates' FROM j WHERE ts < starts_at OR ts > ends_at)
"""

VOTE_INTEGRITY_SQL = f"""
WITH {_INTEGRITY_CTE_SQL}
SELECT vote_id, reason FROM reasons
"""

ELECTION_RESULTS_SQL = f"""
WITH {_INTEGRITY_CTE_SQL},
valid AS (SELECT * FROM attempts WHERE vote_id NOT IN (SELECT vote_id FROM reasons)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY election_id, voter_id ORDER BY ts, vote_id) AS rn
                          FROM valid) WHERE rn = 1),
tally AS (SELECT election_id, {_CHOICE_SQL} AS choice, count(*) AS votes FROM firsts GROUP BY ALL)
SELECT election_id, choice, votes, CAST(rank() OVER (PARTITION BY election_id ORDER BY votes DESC) AS INTEGER) AS rank
FROM tally
"""

PARTITION_VOTES_SQL = f"""
WITH {_MARKED_CTE_SQL}
SELECT election_id, CAST(('0x' || substr(md5(voter_id), 1, 8))::BIGINT % 16 AS INTEGER) AS shard, count(*) AS rows
FROM marked WHERE status = 'accepted' GROUP BY ALL
"""
