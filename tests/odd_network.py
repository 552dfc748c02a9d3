"""A small test network that covers edge cases and malformed rows.

All data is synthetic, including the people, the addresses and the deliberately corrupted lines.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise

START_TIME = datetime(2016, 11, 5, tzinfo=UTC)
MAX_USER_ID = 999_999_999_999_999_999
USER_IDS = [*range(60), 28041, 28056, 5_000_000_000, MAX_USER_ID]


def friendships() -> list[tuple[int, int]]:
    """Return the edges of the test graph, with the lower id first in each pair.

    The graph has hubs, dense communities, overlapping cliques, two users with identical friends,
    a path, a cycle and disconnected components.
    """
    rng = random.Random(1)
    pairs = [(0, 1), (28041, 28056), (900, 901), (910, 911), (911, 912), (910, 912)]
    for hub, edge_probability in [(0, 0.6), (1, 0.35), (28056, 0.3)]:
        pairs += [(hub, user) for user in USER_IDS if rng.random() < edge_probability]
    for start in range(2, 42, 10):
        pairs += [
            pair
            for pair in combinations(range(start, start + 11), 2)
            if rng.random() < 0.6
        ]
    pairs += [
        *combinations(range(44, 50), 2),
        *combinations([47, 48, 49, 50, MAX_USER_ID], 2),
    ]
    pairs += [tuple(rng.sample(USER_IDS, 2)) for _ in range(15)]
    pairs += [(70, dst if src == 5 else src) for src, dst in pairs if 5 in (src, dst)]
    pairs += [(0, leaf) for leaf in range(200, 225)]
    pairs += pairwise([59, *range(100, 107)])
    pairs += pairwise([*range(800, 808), 800])
    return sorted({(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]})


def inputs() -> dict[str, list[tuple]]:
    rng = random.Random(2)
    return {
        "adjacency_lines": _add_line_numbers(_generate_adjacency_lines(rng)),
        "profile_lines": _add_line_numbers(_generate_profile_lines(rng)),
        "friend_links": _generate_friend_links(rng),
        "pair_requests": _generate_event_log(rng, _generate_pair_requests(rng)),
        "friend_changes": _generate_event_log(rng, _generate_friend_changes(rng)),
        "profile_changes": _generate_event_log(rng, _generate_profile_changes(rng)),
    }


def _add_line_numbers(lines: list[str]) -> list[tuple]:
    return [(3 * index + 1, line) for index, line in enumerate(lines)]


def _generate_adjacency_lines(rng: random.Random) -> list[str]:
    friends_by_user: dict[int, list[str]] = {}
    for pair in friendships():
        for user, friend in (pair, pair[::-1]):
            if rng.random() < 0.9:
                friends_by_user.setdefault(user, []).append(
                    rng.choice(["", "", "", "0"]) + str(friend)
                )
    invalid_tokens = [
        "",
        "x",
        "-4",
        "2.0",
        " 3",
        "3 ",
        "+3",
        "1e1",
        "٣",
        "1" * 19,
        "3 ",
        "3\x85",
    ]
    lines = [
        "",
        "\t",
        "# note",
        "4\t",
        "5",
        "6\t1\t2",
        "7\t\t8",
        "\t1,2",
        "x\t1",
        " 8\t1",
        "77\t,",
    ]
    for user, friends in friends_by_user.items():
        tokens = friends + rng.sample([*invalid_tokens, str(user), *friends], 2)
        tokens += [str(user)] * (user in (0, 1))
        rng.shuffle(tokens)
        split_index = rng.choice([len(tokens), len(tokens), len(tokens) // 2])
        lines += [
            f"{user}\t{','.join(part)}" + rng.choice(["", "", "\t", "\t\t"])
            for part in (tokens[:split_index], tokens[split_index:])
        ]
    lines += ["007\t950", "960\t960", *rng.sample(lines, 15)]
    rng.shuffle(lines)
    return lines


def _generate_profile_details(rng: random.Random) -> tuple[str, ...]:
    name = rng.choice(
        ["Ada", " ada", "ADA ", "Émile", "émile", "Sam", "", " ", "𝒵ed", "ｚed"]
    )
    street = rng.choice(
        ["1 Oak Street", "2 Elm Street", "", '"3 Ash Street"', "100%s Lane"]
    )
    city = rng.choice(["Akron", "Akron", "Akron", "akron ", "Waco", ""])
    state = rng.choice(["Ohio", "Ohio", "Ohio", "Texas", "Éire", "ohio", ""])
    malformed_dates = [
        "2/30/1970",
        "2/29/1900",
        "1/1/0000",
        "1970-01-01",
        "1/2/70",
        "3/4/1985 ",
        "",
    ]
    valid_dates = [
        "1/1/1900",
        "01/01/1900",
        "2/29/2000",
        "10/22/2016",
        "10/10/1582",
        "5/5/2040",
    ]
    near_birthday = (
        f"{rng.choice([9, 10])}/{rng.randint(20, 28)}/{rng.randint(1930, 2015)}"
    )
    birth_date = rng.choice(
        [rng.choice(malformed_dates), rng.choice(valid_dates), *[near_birthday] * 3]
    )
    return name, street, city, state, birth_date


def _generate_profile_lines(rng: random.Random) -> list[str]:
    def format_line(
        user: int, name: str, street: str, city: str, state: str, birth_date: str
    ) -> str:
        return f"{user},{name},x,{street},{city},{state},x,x,x,{birth_date}"

    users = [*rng.sample(USER_IDS, 55), *rng.sample(USER_IDS, 12), *[3] * 9, 700, 900]
    lines = [format_line(user, *_generate_profile_details(rng)) for user in users]
    lines += [
        format_line(user, " Kim", "", "Bend", "Ohio", "1/1/1900")
        for user in range(198, 208)
    ]
    lines += ["", "id,name", ",", "x,Ada", " 5,Ada", "14,Lee", "701", "702,,,,,,,,,,,"]
    lines += [format_line(15, "Jo", "Flat 2, Oak Street", "Akron", "Ohio", "1/1/1980")]
    lines += rng.sample(lines, 10)
    rng.shuffle(lines)
    return [
        *lines,
        *[
            format_line(user, "Beth", "", "Reno", "Ohio", "8/27/1970")
            for user in (5, 70)
        ],
    ]


def _generate_friend_links(rng: random.Random) -> list[tuple]:
    def generate_link_timestamp() -> datetime | None:
        month_start = datetime(2015, rng.randint(1, 8), 1, tzinfo=UTC)
        return rng.choice(
            [None, *[month_start + timedelta(microseconds=n) for n in range(-4, 5)]]
        )

    pairs = [
        *friendships(),
        *rng.choices(friendships(), k=40),
        (-7, 3),
        (-7, 4),
        (8, 8),
        (97, 97),
    ]
    pairs += [(None, 2), (98, None), (None, None)]
    rng.shuffle(pairs)
    return [(*rng.sample(pair, 2), generate_link_timestamp()) for pair in pairs]


def _generate_timestamp(rng: random.Random) -> datetime:
    """Return a time on a 15-minute grid, so ties and exact gaps occur, sometimes 1 microsecond off."""
    day = rng.choice([0, 1, 2, 9])
    quarter_hours = rng.randint(-8, 8)
    return START_TIME + timedelta(
        day, minutes=15 * quarter_hours, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _generate_user_pair(rng: random.Random) -> tuple[int, int]:
    candidate_ids = [*USER_IDS, *range(100, 107), 200, 201, 800, 803, 900, 4242]
    hot_pair = rng.choice([(0, 1), (1, 2), (0, 2), (2, 3)])
    pair = rng.choice(
        [hot_pair, (1, rng.choice(candidate_ids)), rng.choices(candidate_ids, k=2)]
    )
    return tuple(rng.sample(pair, 2))


def _generate_pair_requests(rng: random.Random) -> list[tuple]:
    return [(*_generate_user_pair(rng), _generate_timestamp(rng)) for _ in range(300)]


def _generate_friend_changes(rng: random.Random) -> list[tuple]:
    change_types = [*["add"] * 9, *["remove"] * 6, "ADD", "block", " add", ""]
    changes = [
        (*_generate_user_pair(rng), rng.choice(change_types), _generate_timestamp(rng))
        for _ in range(200)
    ]
    changes += [
        (*pair, "remove", _generate_timestamp(rng))
        for pair in rng.sample(friendships(), 30)
    ]
    burst = [
        (9, 300 + n % 28, "add", START_TIME + timedelta(minutes=n - 18))
        for n in range(36)
    ]
    return changes + burst


def _generate_profile_changes(rng: random.Random) -> list[tuple]:
    change_types = [*["upsert"] * 7, "delete", "delete", "UPSERT"]
    recurring_profiles = [
        _generate_profile_details(rng),
        ("Al", "", "", "", ""),
        ("Al", None, None, None, None),
    ]
    return [
        (
            rng.choice([1, 4242, rng.choice(USER_IDS)]),
            rng.choice(change_types),
            *rng.choice([*recurring_profiles, _generate_profile_details(rng)]),
            _generate_timestamp(rng),
        )
        for _ in range(200)
    ]


def _generate_event_log(rng: random.Random, events: list[tuple]) -> list[tuple]:
    """Add an id and arrival time to each event, inject nulls and duplicate rows, and shuffle."""
    delays = [timedelta(minutes=minutes) for minutes in (-3, 0, 60, 61, 4000)]
    rows = [
        (
            event_id,
            *[None if rng.random() < 0.03 else value for value in event],
            event[-1] + rng.choice(delays),
        )
        for event_id, event in zip(
            rng.sample(range(9999), len(events)), events, strict=True
        )
    ]
    rows += rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows
