"""Random edge-case events and a pure-Python reference implementation of sessionization for testing the operators."""

import random
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from tests.support import at

GAP = 1800
USERS = ["ann", "Ann", "ann ", "", None, "bo-1", "ユーザー"]
TYPES = [
    "view",
    "view",
    "click",
    "add_to_cart",
    "checkout",
    "purchase",
    "",
    None,
    "￿",
    "😀",
]
EVENT_GAPS = [
    0,
    0,
    0,
    1,
    1,
    5,
    60,
    300,
    301,
    900,
    GAP - 1,
    GAP,
    GAP + 1,
    3600,
    40_000,
    300_000,
]


class Session(NamedTuple):
    user: str | None
    number: int
    events: list[tuple[str | None, int]]

    @property
    def start(self) -> int:
        return self.events[0][1]

    @property
    def end(self) -> int:
        return self.events[-1][1]

    @property
    def types(self) -> list[str]:
        return [event_type for event_type, _ in self.events if event_type is not None]

    @property
    def is_bounce(self) -> int:
        return int(len(set(self.types)) == 1)

    @property
    def measures(self) -> tuple:
        bounds = at(self.start), at(self.end)
        return (
            *bounds,
            len(self.events),
            len(set(self.types)),
            self.end - self.start,
            self.is_bounce,
        )


def random_events(seed: int, events_per_user: int = 120) -> list[tuple]:
    """Generate shuffled (user, type, second) tuples with ties, exact duplicates and gaps near the session timeout."""
    rng = random.Random(seed)
    rows = []
    for user in USERS:
        second = rng.randrange(-5000, 5000)
        for _ in range(events_per_user):
            second += rng.choice(EVENT_GAPS)
            rows += [(user, rng.choice(TYPES), second)] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def group_events_by_user(
    rows: Iterable[tuple],
) -> dict[str | None, list[tuple[str | None, int]]]:
    """Return each user's (type, second) pairs, ordered by second and then by type, nulls first."""
    by_user = defaultdict(list)
    for user, event_type, second in sorted(
        rows, key=lambda row: (row[2], row[1] is not None, row[1])
    ):
        by_user[user].append((event_type, second))
    return by_user


def sessions(rows: Iterable[tuple], gap_seconds: int = GAP) -> Iterator[Session]:
    """Yield each user's sessions in chronological order."""
    for user, events in group_events_by_user(rows).items():
        current = Session(user, 1, [])
        for event in events:
            if current.events and event[1] - current.end > gap_seconds:
                yield current
                current = Session(user, current.number + 1, [])
            current.events.append(event)
        yield current
