"""Compare the iterative graph queries with plain Python reference implementations."""

from collections import Counter

import pytest

from eventlens.plans.logins.queries import login_attack_rings
from eventlens.plans.risk.queries import fake_order_core
from tests.support import connect_duckdb, collect_sorted_rows


def test_attack_rings(spark, shop_dir):
    failures = connect_duckdb(shop_dir).sql("""
        SELECT ip, list(user_id) FROM login_events
        WHERE login_state = 'fail' AND user_id IS NOT NULL AND ip <> '' GROUP BY ip
        """)
    rings: list[tuple[set, int]] = []
    for _, users in failures.fetchall():
        connected = [ring for ring in rings if not ring[0].isdisjoint(users)]
        merged = set(users).union(*(ring[0] for ring in connected)), 1 + sum(
            r[1] for r in connected
        )
        rings = [ring for ring in rings if ring not in connected] + [merged]
    expected = [
        (user, min(users), len(users), n_ips)
        for users, n_ips in rings
        for user in users
        if len(users) > 1
    ]
    assert expected and collect_sorted_rows(
        login_attack_rings(spark, shop_dir)
    ) == sorted(expected)


def test_fake_order_core(spark, shop_dir):
    unviewed_purchases = connect_duckdb(shop_dir).sql("""
        SELECT user_id, item_id FROM behavior_events
        WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
        EXCEPT SELECT user_id, item_id FROM behavior_events WHERE behavior = 'pv'
        """)
    edges, prev_edges = unviewed_purchases.fetchall(), None
    while edges != prev_edges:
        user_degree, item_degree = (Counter(vertices) for vertices in zip(*edges))
        prev_edges, edges = edges, [
            (u, i) for u, i in edges if min(user_degree[u], item_degree[i]) >= 3
        ]
    expected = sorted(
        (user, item, user_degree[user], item_degree[item]) for user, item in edges
    )
    assert collect_sorted_rows(fake_order_core(spark, shop_dir)) == expected
