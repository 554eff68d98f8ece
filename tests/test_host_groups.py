"""Operators behind several host accounts: made-up rows, and brute force over the partner feed."""

from __future__ import annotations

from collections import defaultdict

from roomledger import jobs
from roomledger.operators.host_groups import operator_groups
from roomledger.operators.typed import type_listings
from roomledger.sources.tables import read_feed_table


def expected_groups(rows):
    """(host, operator, hosts, listings) from (host, listing, licence) rows, by repeated merging."""
    users, listings = defaultdict(set), defaultdict(set)
    for host, listing, licence in rows:
        listings[host].add(listing)
        number = (licence or "").strip("".join(map(chr, range(33)))).upper()
        if any(c in "0123456789" for c in number):
            users[number].add(host)
    groups = []
    for hosts in users.values():
        merged = set(hosts).union(*(g for g in groups if g & hosts))
        groups = [g for g in groups if not g & hosts] + [merged]
    return {(h, min(g), len(g), len(set().union(*(listings[x] for x in g)))) for g in groups if len(g) > 1 for h in g}


def test_links_through_other_hosts(spark):
    # Made-up hosts, listings and licences.
    rows = [
        (5, 1, "str-1"), (4, 2, " STR-1\n"), (4, 2, "STR-2"), (3, 3, "str-2"), (3, 9, None),  # 5 - 4 - 3
        (7, 4, "Exempt"), (8, 5, "exempt"), (9, 6, ""), (10, 7, "STR-7"), (10, 8, "STR-7"),  # linked to nobody
    ]
    typed = spark.createDataFrame(rows, "host_id_formatted int, id_formatted int, license string")
    got = {tuple(r) for r in operator_groups(typed).collect()}
    assert got == {(5, 3, 3, 4), (4, 3, 3, 4), (3, 3, 3, 4)} == expected_groups(rows)
    assert operator_groups(typed.limit(0)).count() == 0


def test_partner_feed_matches_brute_force(spark, mid_dir):
    typed = type_listings(read_feed_table(spark, mid_dir, "partner_rows"), jobs.column_spec(spark, mid_dir))
    expected = expected_groups(typed.select("host_id_formatted", "id_formatted", "license").collect())
    got = [tuple(r) for r in jobs.operator_groups(spark, mid_dir).collect()]
    assert set(got) == expected and len(got) == len(expected) > 0
