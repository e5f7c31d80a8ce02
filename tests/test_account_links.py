"""Account clusters against a plain search over all pairs of accounts."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from fraglens.plans import reports
from fraglens.plans import source as S


def _expected(spark, folder):
    logins = S.client_logins(spark, folder).selectExpr("date(login_time)", "player_id", "session_id", "device_id", "network_id").collect()
    events = S.raw_events(spark, folder).selectExpr("date(event_time)", "player_id", "match_id").distinct().collect()
    matches = defaultdict(set)
    for day, player, match in events:
        if match and match.strip():
            matches[day, player].add(match)
    shared = defaultdict(set)
    for day, player, session, device, network in logins:
        if day is None or player is None:
            continue
        if session and session.strip():
            shared["session", day, session].add(player)
        if device and device.strip():
            shared["device", day, device.strip().lower()].add(player)
        if network and network.strip():
            shared["network", day, network.strip().lower()].add(player)
    parent: dict[str, str] = {}

    def root(player):
        while parent.setdefault(player, player) != player:
            player = parent[player]
        return player

    for (kind, day, _), players in shared.items():
        for a, b in combinations(players, 2):
            if kind != "network" or matches[day, a] & matches[day, b]:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {player: root(player) for player in parent}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_clusters_equal_a_search_over_all_pairs(spark, sf001, odd, name):
    folder = sf001 if name == "sf0.01" else odd
    expected = _expected(spark, folder)
    rows = reports.account_link_clusters(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    assert {r["player_id"]: r["cluster_id"] for r in rows} == expected
    sizes = Counter(expected.values())
    banned = Counter(r["cluster_id"] for r in rows if r["verdict"] == "banned")
    assert all(r["players"] == sizes[r["cluster_id"]] and r["banned_players"] == banned[r["cluster_id"]] for r in rows)
