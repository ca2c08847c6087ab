"""Small logs that are dense in everything awkward. All values are made up for the tests.

They have hot keys, equal times, repeats, nulls, odd spellings, rows far out of order, and many
events that lie exactly on the edge of a window, a day or a time limit.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import cache

from eventlens.functions.time import DAY
from eventlens.sources import logs
from eventlens.sources.feeds import FEEDS
from tests.support import MIDNIGHT, numbered


@cache
def tangled_logs(seed: int = 0) -> dict[logs.Log, list[tuple]]:
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def pick_time_near_midnight(range_s: int, step_s: int = 1) -> int:
        return (
            MIDNIGHT + rng.randrange(-range_s, range_s, step_s) + pick(0, 0, 0, -1, 1)
        )

    def generate_rows(n_rows: int, make_event: Callable[[int], tuple]) -> list[tuple]:
        rows = []
        for index in range(n_rows):
            new_row = tuple(
                None if rng.random() < 0.02 else value for value in make_event(index)
            )
            rows.append(rng.choice(rows) if rows and rng.random() < 0.04 else new_row)
        return rows

    def pick_user_id() -> int:
        return pick(7, 7, 7, -12, 2**62 + 5, rng.randrange(100, 130))

    def pick_tx_id() -> str:
        return pick(
            "hot", "hot", "HOT", "", f"t{rng.randrange(30)}", f"t{rng.randrange(30)}"
        )

    def make_behavior_event(_: int) -> tuple:
        behavior = pick(
            "pv", "pv", "pv", "pv", "PV", "pv ", "cart", "fav", "buy", "buy", "", "a,b"
        )
        item_id = pick(1, 1, rng.randrange(2, 14), 99 if behavior == "buy" else 2)
        epoch_s = pick_time_near_midnight(3600, 300) + pick(*[0] * 12, DAY, -MIDNIGHT)
        return pick_user_id(), item_id, pick(10, 20, 30), behavior, epoch_s

    def make_access_event(index: int) -> tuple:
        url = pick(
            "/", "/", "/é", "/😀", "/￮", "/b", "/a.js", "/a.js?v=1", "/a.PNG", ""
        )
        delay_s = pick(0, 0, 0, 1, 2, 5, 60, 61, 62, 66, 300, 655, 661, 700)
        method = pick("GET", "GET", "GET", "get", "POST")
        return (
            pick("a", "a", "b", "c"),
            "-",
            MIDNIGHT - 400 + 3 * index - delay_s,
            method,
            url,
        )

    def make_marketing_event(_: int) -> tuple:
        action = pick(
            "CLICK", "CLICK", "DOWNLOAD", "INSTALL", "install", "UNINSTALL", "uninstall"
        )
        epoch_ms = pick_time_near_midnight(900, 5) * 1000 + pick(0, -1)
        return pick_user_id(), action, pick("app", "app", "web", ""), epoch_ms

    def make_click_event(_: int) -> tuple:
        user_id, ad_id = pick(
            *[(7, 1)] * 3, *[(-12, 2)] * 2, (pick_user_id(), rng.randrange(8))
        )
        return (
            user_id,
            ad_id,
            pick("north", "north", "süd", ""),
            "town",
            pick_time_near_midnight(900, 30),
        )

    def make_login_event(index: int) -> tuple:
        state = pick(*["fail"] * 9, "success", "success", "FAIL")
        epoch_s = (
            MIDNIGHT - 60 + index // 4 - pick(0, 0, 0, 0, 1, 3, 4, rng.randrange(70))
        )
        return (
            pick_user_id(),
            pick("a", "a", "b", "", f"ip{rng.randrange(9)}"),
            state,
            epoch_s,
        )

    def make_order_event(_: int) -> tuple:
        event_type = pick("create", "create", "create", "pay", "pay", "refund")
        epoch_s = pick(pick_time_near_midnight(40), pick_time_near_midnight(2700, 450))
        return (
            pick(1, rng.randrange(2, 60), rng.randrange(2, 60)),
            event_type,
            pick_tx_id(),
            epoch_s,
        )

    def make_receipt_event(_: int) -> tuple:
        return pick_tx_id(), pick("card", "card", "wallet"), pick_time_near_midnight(40)

    def make_raw_line(feed_name: str, row: tuple) -> str | None:
        fields = ["" if value is None else str(value) for value in row]
        if feed_name == "access":
            zone = timezone(timedelta(minutes=pick(480, 0, -330)))
            local_time = datetime.fromtimestamp(row[2] or 0, zone)
            fields[2:3] = ["-", local_time.strftime("%d/%m/%Y:%H:%M:%S %z")]
        text = FEEDS[feed_name].separator.join(fields)
        # Deliberately corrupt some lines to simulate malformed input.
        invalid_date_line = text.replace("/05/", "/02/")
        corrupted_lines = (
            None,
            "",
            text[:9],
            f" {text}",
            f"+0{text}",
            f"{text},x",
            invalid_date_line,
        )
        return pick(*corrupted_lines) if rng.random() < 0.15 else text

    rows_by_log = {
        logs.BEHAVIOR: generate_rows(600, make_behavior_event),
        logs.ACCESS: generate_rows(300, make_access_event),
        logs.AD_CLICKS: generate_rows(800, make_click_event),
        logs.LOGINS: generate_rows(480, make_login_event),
        logs.ORDERS: generate_rows(450, make_order_event),
        logs.RECEIPTS: generate_rows(240, make_receipt_event),
    }
    # Add many short sessions that follow the same navigation path.
    rows_by_log[logs.ACCESS] += [
        (f"guest{guest_id}", "-", MIDNIGHT + 490 + step, "GET", url)
        for guest_id in range(14)
        for step, url in enumerate(["/b", "/", "/", "/é", "/", "/é"][guest_id // 5 :])
    ]
    lines = [
        (name, make_raw_line(name, row))
        for name, feed in FEEDS.items()
        for row in rows_by_log[feed.log]
    ]
    messages = [
        (
            index // 3,
            index % 3,
            make_raw_line("behavior", row),
            (MIDNIGHT + 10 * index) * 1000,
        )
        for index, row in enumerate(rows_by_log[logs.BEHAVIOR])
    ]
    return {
        **{log: numbered(rows) for log, rows in rows_by_log.items()},
        logs.MARKETING: generate_rows(150, make_marketing_event),
        logs.LOG_LINES: numbered([*lines, ("unheard of", "1,2,3")]),
        logs.BEHAVIOR_TOPIC: messages + rng.sample(messages, 90),
    }
