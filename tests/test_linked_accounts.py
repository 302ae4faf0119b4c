"""Accounts of one person, against groups merged one by one."""

from __future__ import annotations

import pytest

from salesboard.operators import components
from salesboard.operators.votes import linked_accounts
from salesboard.sources.tables import read_table

BLANK = "".join(map(chr, range(33)))


def merged(logins):
    """The expected rows, from merging the groups of each shared value."""
    group, seen, proven = {}, {}, {}
    for provider, own_id, identity, phone, email in logins:
        account = (provider, own_id)
        group.setdefault(account, {account})
        email = email and "".join(c.lower() if c.isascii() else c for c in email.strip(BLANK))
        for value in [("identity", identity), ("phone", phone), ("email", email)]:
            if value[1] and value[1].strip(BLANK):
                other = group[seen.setdefault(value, account)]
                if other is not group[account]:
                    other |= group[account]
                    for member in other:
                        group[member] = other
        if identity and identity.strip(BLANK):
            proven.setdefault(account, set()).add(identity)
    return {(*account, *min(members), len(members), len(set().union(*(proven.get(m, ()) for m in members))))
            for account, members in group.items()}


@pytest.mark.parametrize("source", ["made up", "sf001", "odd"])
def test_linked_accounts(spark, request, source):
    columns = ["auth_provider", "auth_provider_id", "verified_identity", "phone", "email"]
    if source == "made up":  # a chain of ten accounts, blank values and one account alone
        rows = [("p", f"{i}", None, f"{i // 2}", f" M{(i + 1) // 2}@x " if i % 2 else f"m{(i + 1) // 2}@X") for i in range(10)]
        rows += [("q", "1", "id", " ", ""), ("q", "2", "id", " ", ""), ("q", "2", "id2", None, None), ("a", "3", " ", "\t", None)]
        logins = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    else:
        logins = read_table(spark, request.getfixturevalue(source), "voter_logins")
    got = [tuple(r) for r in linked_accounts(logins).collect()]
    assert len(got) == len(set(got))
    assert set(got) == merged(map(tuple, logins.select(*columns).collect()))


def test_hubs_and_chains_are_grouped_without_copies_of_nodes(spark, monkeypatch):
    plans, stored = [], components._stored
    monkeypatch.setattr(components, "_stored", lambda links: plans.append(
        links._jdf.queryExecution().executedPlan().toString()) or stored(links))
    hub = [(5, i) for i in range(10, 2000)]
    chains = [(i, i + 1) for i in range(3000, 5000) if i % 10 != 9]
    links = spark.createDataFrame([*hub, *chains, (1999, 3000)], "a long, b long")
    got = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    assert got == {**{i: 5 for i in [*range(10, 2000), *range(3000, 3010)]},
                   **{i: i - i % 10 for i in range(3010, 5000) if i % 10}}
    assert len(plans) > 2 and all(plan.count("Generate explode") <= 1 for plan in plans)
