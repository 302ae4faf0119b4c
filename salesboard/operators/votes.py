"""Voting: pseudonymous voter ids, one vote per election, rule checks, tallies.

Every per-voter or per-election decision is an aggregate with a partial
step (``min`` over ``(ts, vote_id)`` structs, counts), followed by a join
back on the aggregated key; an election holding a large share of the votes
is reduced inside each task and its join is split by adaptive execution.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesboard.functions.hashing import md5_bucket
from salesboard.functions.json import is_json_object
from salesboard.functions.text import ctl_trim
from salesboard.operators.components import smallest_reachable

ACCEPTED, ALREADY_VOTED = "accepted", "already_voted"
DEFAULT_SALT = "pepper-2026"
ELECTION_VOTER = ["election_id", "voter_id"]


def voter_id(identity: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of ``salt:identity``; null without an identity."""
    return F.when(identity.isNotNull(), F.sha2(F.concat(F.lit(salt + ":"), identity), 256))


def resolve_voter_identity(logins: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """One account per provider identity, with a permanent pseudonymous voter id.

    The identity is the verified document number of the account's earliest
    verified login (by time, then login id). Accounts of one person share
    the voter id. No email or phone leaves this function.
    """
    order = F.struct("ts", "login_id")
    verified = F.col("verified_identity").isNotNull()
    accounts = logins.groupBy("auth_provider", "auth_provider_id").agg(
        F.min(F.col("ts").cast("timestamp")).alias("first_seen"),
        F.min_by(F.col("verified_identity"), F.when(verified, order)).alias("_identity"))
    return accounts.select("auth_provider", "auth_provider_id", "first_seen",
                           voter_id(F.col("_identity"), salt).alias("voter_id"))


def linked_accounts(logins: DataFrame) -> DataFrame:
    """Accounts grouped by the person who seems to hold them.

    Accounts that share a verified identity, a phone or an email are linked,
    and links chain. Emails are compared without case and outer white space;
    blank values link nothing. Every account is tied to its values, never to
    other accounts, so a value that many share costs one link each.

    Returns ``auth_provider``, ``auth_provider_id``, the group's smallest
    account (``group_provider``, ``group_provider_id``), its number of
    ``accounts`` and of distinct verified ``identities``. No email, phone or
    identity leaves this function.
    """
    def node(kind: str, *values: Column) -> Column:
        return F.unhex(F.md5(F.to_json(F.array(F.lit(kind), *values))))

    account = ["auth_provider", "auth_provider_id"]
    email = F.translate(ctl_trim(F.col("email")), ascii_uppercase, ascii_lowercase)
    values = {"identity": F.col("verified_identity"), "phone": F.col("phone"), "email": email}
    links = logins.select(*account, node("account", *map(F.col, account)).alias("node"), F.explode(F.array(
        F.lit(None).cast("binary"),
        *[F.when(ctl_trim(value) != "", node(kind, value)) for kind, value in values.items()])).alias("value"))
    roots = smallest_reachable(links.where(F.col("value").isNotNull()).select("node", "value"))
    accounts = links.select(*account, "node").distinct().join(roots, "node", "left").select(
        *account, "node", F.coalesce("root", "node").alias("root"))
    proven = logins.where(ctl_trim(F.col("verified_identity")) != "").select(
        node("account", *map(F.col, account)).alias("node"), "verified_identity").distinct()
    identities = (accounts.join(proven, "node").select("root", "verified_identity").distinct()
                  .groupBy("root").agg(F.count(F.lit(1)).alias("identities")))
    groups = accounts.groupBy("root").agg(F.min(F.struct(*account)).alias("first"), F.count(F.lit(1)).alias("accounts"))
    groups = groups.join(identities, "root", "left")
    return accounts.join(groups, "root").select(
        *account, F.col("first.auth_provider").alias("group_provider"),
        F.col("first.auth_provider_id").alias("group_provider_id"), "accounts",
        F.coalesce("identities", F.lit(0).cast("long")).alias("identities"))


def register_voters(logins: DataFrame, users: DataFrame | None, identities: DataFrame | None,
                    salt: str = DEFAULT_SALT) -> tuple[DataFrame, DataFrame]:
    """Get or create users and voter identities for a batch of sign-ins.

    ``users`` (``user_id, auth_provider, auth_provider_id, created_at``) gets
    one row per new provider identity; ``identities`` (``voter_id, user_id,
    identity_hash, created_at``) one row per new verified person. Existing
    rows never change, so a replayed batch adds nothing. Ids are hashes of
    their keys, so every task and every run derives the same id. No email
    or phone is kept. Returns the two tables after the batch.
    """
    accounts = logins.groupBy("auth_provider", "auth_provider_id").agg(
        F.min(F.col("ts").cast("timestamp")).alias("created_at"))
    accounts = accounts.withColumn("user_id", F.sha2(F.concat_ws(
        "\u0000", F.lit("user"), "auth_provider", "auth_provider_id"), 256)).select(
        "user_id", "auth_provider", "auth_provider_id", "created_at")
    if users is None:
        users = accounts.limit(0)
    new_users = accounts.join(users.select("auth_provider", "auth_provider_id"),
                              ["auth_provider", "auth_provider_id"], "left_anti")
    users_after = users.unionByName(new_users)
    verified = logins.where(F.col("verified_identity").isNotNull()).groupBy("verified_identity").agg(
        F.min_by(F.struct("auth_provider", "auth_provider_id"), F.struct("ts", "login_id")).alias("first"),
        F.min(F.col("ts").cast("timestamp")).alias("created_at"))
    people = verified.select(
        voter_id(F.col("verified_identity"), salt).alias("voter_id"),
        F.sha2(F.concat_ws("\u0000", F.lit("user"), "first.auth_provider", "first.auth_provider_id"),
               256).alias("user_id"),
        voter_id(F.col("verified_identity"), salt).alias("identity_hash"), "created_at")
    if identities is None:
        identities = people.limit(0)
    new_people = people.join(identities.select("identity_hash"), "identity_hash", "left_anti")
    return users_after, identities.unionByName(new_people.select(*identities.columns))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per ``vote_id`` (client retries repeat whole rows)."""
    return attempts.dropDuplicates(["vote_id"]).withColumn("ts", F.col("ts").cast("timestamp"))


def first_votes(attempts: DataFrame) -> DataFrame:
    """The first attempt ``(ts, vote_id)`` of each election and voter."""
    return attempts.groupBy(*ELECTION_VOTER).agg(
        F.min(F.struct("ts", "vote_id")).alias("_first"))


def one_vote_per_election(attempts: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each attempt marked ``accepted`` (first per election and voter) or
    ``already_voted``."""
    votes = attempts if deduplicated else distinct_attempts(attempts)
    first = first_votes(votes)
    joined = votes.join(first, ELECTION_VOTER)
    status = F.when(F.col("vote_id") == F.col("_first.vote_id"), F.lit(ACCEPTED)).otherwise(
        F.lit(ALREADY_VOTED))
    return joined.select("vote_id", "election_id", "voter_id", "ts", status.alias("status"),
                         *[c for c in votes.columns if c not in
                           ("vote_id", "election_id", "voter_id", "ts")])


def vote_choice(payload: Column) -> Column:
    """The top-level ``choice`` of a JSON-object payload; null otherwise."""
    return F.when(is_json_object(payload), F.get_json_object(payload, "$.choice"))


INTEGRITY_REASONS = ["unknown_election", "missing_receipt", "repeated_receipt",
                     "expired_token", "draft_election", "outside_dates"]


def vote_integrity(attempts: DataFrame, elections: DataFrame) -> DataFrame:
    """``(vote_id, reason)`` for every voting rule an attempt breaks.

    Boundary times are inside an election's dates. A receipt is repeated
    when another vote id carries it, found by comparing the smallest and
    largest vote id per receipt.
    """
    votes = distinct_attempts(attempts)
    receipts = votes.where(F.col("receipt_hash").isNotNull()).groupBy("receipt_hash").agg(
        (F.min("vote_id") != F.max("vote_id")).alias("_repeated"))
    e = elections.select("election_id", F.col("status").alias("_status"),
                         F.col("starts_at").cast("timestamp").alias("_starts"),
                         F.col("ends_at").cast("timestamp").alias("_ends"), F.lit(True).alias("_known"))
    j = votes.join(e, "election_id", "left").join(receipts, "receipt_hash", "left")
    ts = F.col("ts")
    checks = [
        ("unknown_election", F.col("_known").isNull()),
        ("missing_receipt", F.col("receipt_hash").isNull()),
        ("repeated_receipt", F.coalesce(F.col("_repeated"), F.lit(False))),
        ("expired_token", ts > F.col("token_expires_at").cast("timestamp")),
        ("draft_election", F.col("_status") == "draft"),
        ("outside_dates", (ts < F.col("_starts")) | (ts > F.col("_ends"))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return j.select("vote_id", F.explode(reasons).alias("reason"))


def election_tally(marked: DataFrame) -> DataFrame:
    """Accepted votes per election and choice (null choice included)."""
    accepted = marked.where(F.col("status") == ACCEPTED)
    return accepted.groupBy("election_id", vote_choice(F.col("vote_payload")).alias("choice")).agg(
        F.count(F.lit(1)).alias("votes"))


def election_results(attempts: DataFrame, elections: DataFrame) -> DataFrame:
    """Valid first votes per choice after rule checks, ranked within election."""
    votes = distinct_attempts(attempts)
    broken = vote_integrity(votes, elections).select("vote_id").distinct()
    valid = votes.join(broken, "vote_id", "left_anti")
    tally = election_tally(one_vote_per_election(valid, deduplicated=True))
    w = Window.partitionBy("election_id").orderBy(F.desc("votes"))
    return tally.withColumn("rank", F.rank().over(w).cast("int"))


def vote_shard(voter: Column, shards: int) -> Column:
    """Shard of a voter: MD5 prefix of the voter id modulo ``shards``."""
    return md5_bucket(voter, shards)
