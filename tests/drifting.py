"""Logs with steadily advancing event time and rows just inside and outside each lateness threshold.

Unlike in ``tangled_logs``, most rows arrive on time and therefore reach a job's state. One hot key
accounts for a third of each log. All values are synthetic.
"""

import random
from collections.abc import Callable
from functools import cache

from eventlens.sources import logs
from tests.support import MIDNIGHT, numbered
from tests.tangled import tangled_logs


@cache
def drifting_logs(seed: int = 0) -> dict[logs.Log, list[tuple]]:
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def make_log(n_rows: int, make_event: Callable[[int], tuple]) -> list[tuple]:
        rows = map(make_event, range(n_rows))
        return numbered(
            [[None if rng.random() < 0.01 else value for value in row] for row in rows]
        )

    def make_behavior(i: int) -> tuple:
        epoch_s = MIDNIGHT - 5000 + 15 * i - pick(0, 0, 0, 0, 1, 15, 300, 2000, 4000)
        user = pick(7, -12, rng.randrange(60))
        item = pick(1, rng.randrange(9), rng.randrange(40))
        return user, item, 10, pick("pv", "pv", "pv", "PV", "buy"), epoch_s

    def make_click(i: int) -> tuple:
        epoch_s = MIDNIGHT - 1500 + 3 * i - pick(0, 0, 0, 0, 1, 3, 200, 700, 4000)
        user, ad = pick((7, 1), (pick(7, 8), pick(1, 2)), (rng.randrange(30), 3))
        return user, ad, pick("north", "süd", ""), "town", epoch_s

    def make_login(i: int) -> tuple:
        epoch_s = MIDNIGHT + i // 14 - pick(0, 0, 0, 0, 0, 0, 1, 2, 3, 4, 9)
        state = pick(*["fail"] * 8, "success", "FAIL")
        return pick(7, rng.randrange(5), rng.randrange(40)), "a", state, epoch_s

    def make_tx_id(second: int) -> str:
        return pick(
            "hot", f"t{second // 3}", pick("", f"t{second // 3 - 1}", f"u{second // 9}")
        )

    def make_order(i: int) -> tuple:
        second = i // 4 - pick(0, 0, 0, 0, 1, 3, 5, 6, 20)
        return (
            rng.randrange(99),
            pick("pay", "pay", "refund"),
            make_tx_id(second),
            MIDNIGHT + second,
        )

    def make_receipt(i: int) -> tuple:
        second = i * i // 1500 - pick(0, 0, 0, 0, 1, 3, 4, 20)
        return make_tx_id(second), "card", MIDNIGHT + second

    return {
        logs.BEHAVIOR: make_log(700, make_behavior),
        logs.ACCESS: tangled_logs(seed)[logs.ACCESS],
        logs.AD_CLICKS: make_log(1100, make_click),
        logs.LOGINS: make_log(1200, make_login),
        logs.ORDERS: make_log(700, make_order),
        logs.RECEIPTS: make_log(520, make_receipt),
    }
