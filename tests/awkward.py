"""Small edge-case tables with frequent ties, duplicates, boundary values and malformed values.

All IDs, names and corrupted strings are synthetic test data.
"""

import datetime as dt
import json
import random

from tests.support import make_action, epoch_ms

BAD_TIMES = [
    None,
    "",
    "2019-11-31 10:00:00",
    "2019-02-29 10:00:00",
    "2019-12-14 24:00:00",
    "2019-12-14 23:59:60",
    "2019-12-14T10:00:00",
    "2019-12-14 10:00",
    "2019-12-14 10:00:00\n",
    " 2019-12-14 10:00:00",
    "0000-01-01 00:00:00",
    "２０１９-12-14 10:00:00",
]
EDGE_CASE_TIMES = [
    "1970-01-01 00:00:07",
    "1969-12-31 23:59:59",
    "1582-10-10 12:00:00",
    "2020-02-29 00:00:00",
]
BAD_LISTS = [
    "",
    ",",
    " 3 , 4,",
    "n/a,2",
    "-1",
    "2,2",
    "007,7",
    "1 2",
    "\t5",
    "6\n",
    "1" * 18,
    "1" * 19,
    "٣,12",
]
KEYWORDS = [
    "tea",
    " Tea ",
    "green  tea",
    "GREEN TEA",
    "\ttea",
    "THÉ",
    "thé",
    "茶",
    "🍵",
    "",
    "   ",
    "x" * 3000,
]
BAD_LINES = [
    None,
    "",
    " ",
    "    ",
    "1577200000000 North Alba 1",
    "1577200000000 North Alba 1 ",
    "1577200000000  North Alba 1 1",
    " 1577200000000 North Alba 1 1",
    "1577200000000\tNorth\tAlba\t1\t1",
    "15772000000000 North Alba 1 1",
    "99999999999999999999 North Alba 1 1",
    "-1 North Alba 1 1",
    "soon North Alba 1 1",
    "١٢٣ North Alba 1 1",
]
EDGE_CASE_LINES = [
    "0 North Alba 1 1",
    "0001577200000 North Alba 01 1",
    "9999999999999 North Alba 1 1 extra  fields ",
    '1577231990000 North Alba u:v w"\\',
    "1577231990000 North Alba u v:w",
    "1577231990000 North Alba u:v w",
    "1577231990000 North:Alba x 1 y",
    "1577231990000 North Alba:x 1 y",
]
TASKS = [
    {},
    {
        "startDate": "2019-12-15",
        "endDate": "",
        "startAge": None,
        "endAge": "35",
        "targetPageFlow": "1,2,3",
    },
    {"startAge": "9", "endAge": "100", "targetPageFlow": " 1, 02 ,x,3,3,1,2,"},
    {"startAge": "119", "note": "extra keys are fine", "targetPageFlow": ""},
    {"startAge": "50", "endAge": "20", "targetPageFlow": None},
    {"startAge": "0", "gender": "F, m", "professionals": "cook,", "city": "1,2,03"},
    {"keywords": "tea,茶,", "categoryIds": "1,-1"},
    {"startAge": "1000", "targetPageFlow": "2,3"},
    {"startAge": " 20", "targetPageFlow": "3,4"},
    {"startAge": 20, "targetPageFlow": "4,5"},
    {"note": {"nested": True}, "targetPageFlow": "1,2"},
    {"targetPageFlow": [1, 2]},
]
BAD_TASKS = [
    None,
    "",
    "null",
    '{"targetPageFlow": "1,2"',
    '[{"targetPageFlow": "1,2"}]',
    "{'targetPageFlow': '1,2'}",
    '{"targetPageFlow": "1,2"} and more',
    '{"targetPageFlow": "1,2"}]',
    '{"targetPageFlow": "1,2"},{}',
]

LOG_START = dt.datetime(2019, 12, 24, 22, 30)
LOG_SECONDS = 91 * 60


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    ages = [20, 50, 19, 51, None, -1, 0, 119, 35, 27, 1500, 44]
    return {
        "user_visit_action": _generate_actions(rng),
        "user_info": [
            (
                user,
                rng.choice(["a", "", None]),
                "b",
                age,
                rng.choice(["cook", " Cook", "", None]),
                gender,
            )
            for user, (age, gender) in enumerate(
                zip(ages, ["F", " m", "M", "", None, "unknown"] * 2), start=1
            )
        ],
        "product_info": [
            (product, name, None)
            for product, name in enumerate(
                ["voucher", "a-b", "a-b", "A-B", None, None, "", "茶", "z, z", "unsold"]
            )
        ],
        "city_info": [
            (1, "Alba", "North"),
            (2, "Alba", "North"),
            (3, "Bré a", "North"),
            (4, "中", "North"),
            (5, "Alba", "南"),
        ],
        "task_conditions": [
            (f"task-{n}", text)
            for n, text in enumerate([*map(json.dumps, TASKS), *BAD_TASKS])
        ],
        "ads_log": _generate_ad_records(rng),
        "blacklist_edits": _generate_edits(rng),
        "carried_counters": [
            ("2019-12-24:1:1", 55),
            ("2019-12-24:2:9", 200),
            ("2019-12-24:u:v:w", 59),
            ("2019-12-24:idle:1", 70),
            ("no date at all", 3),
        ],
        "fraud_reviews": [
            (
                user,
                rng.choice([True, False, None]),
                dt.datetime(2020, 1, rng.randint(2, 11)),
            )
            for user in [
                "robot",
                "sixty",
                "sixty-one",
                "night",
                "absent",
                *map(str, range(1, 15)),
            ]
        ],
    }


def _generate_actions(rng: random.Random) -> list[dict]:
    def generate_id_list() -> str:
        ids = ",".join(map(str, rng.sample([0, 1, 2, 3, 4, 5, 12], rng.randint(1, 5))))
        return rng.choice(BAD_LISTS) if rng.random() < 0.3 else ids

    def generate_session(
        session_id: str | None, start: dt.datetime, num_actions: int
    ) -> list[dict]:
        rows = []
        event_time = start
        page = rng.randint(0, 2)
        user = rng.randint(1, 14)
        for _ in range(num_actions):
            event_time += dt.timedelta(
                seconds=rng.choice([0, 0, 1, 1, 2, 9, 10, 59, 60, 300, 1800, 1801])
            )
            page = (
                page % 8 + 1 if rng.random() < 0.8 else rng.choice([page, 1, 3, 9, 10])
            )
            user = rng.randint(1, 40) if rng.random() < 0.004 else user
            time_str = (
                rng.choice(BAD_TIMES + EDGE_CASE_TIMES)
                if rng.random() < 0.04
                else str(event_time)
            )
            date_str = str(
                (event_time + dt.timedelta(days=rng.choice([0, 0, 0, 1, -1]))).date()
            )
            row = make_action(
                session_id, time_str, page, user_id=user, city_id=rng.randint(1, 6)
            )
            row["date"] = (
                rng.choice([None, "", "2019/12/14", "2019-11-31"])
                if rng.random() < 0.04
                else date_str
            )
            if rng.random() < 0.5:
                row["click_category_id"] = rng.choice([None, -1, -2, 0, *range(1, 13)])
                row["click_product_id"] = rng.choice([None, -1, -2, *range(9), 99])
            if rng.random() < 0.25:
                row["search_keyword"] = rng.choice(KEYWORDS)
            for stage in ("order", "pay"):
                if rng.random() < 0.15:
                    row[f"{stage}_category_ids"] = (
                        None if rng.random() < 0.1 else generate_id_list()
                    )
                    row[f"{stage}_product_ids"] = (
                        None if rng.random() < 0.1 else generate_id_list()
                    )
            rows += [row] * rng.choice([1] * 20 + [2, 9])
        return rows

    evening_starts = [
        dt.datetime(2019, *day, 23, 30)
        for day in [(10, 31), (11, 30), (12, 15), (12, 22), (12, 29)]
    ]
    rows = generate_session(
        "robot", dt.datetime(2019, 12, 23, 12), 500
    ) + generate_session(None, LOG_START, 20)
    for session_id in ["", "ROBOT", "app_1_2", *(f"s{i}" for i in range(70))]:
        start = rng.choice([*evening_starts, LOG_START]) + dt.timedelta(
            seconds=rng.randint(0, 1799)
        )
        rows += generate_session(session_id, start, rng.choice([1, 1, 2, 3, 9, 10, 30]))
    rng.shuffle(rows)
    return rows


def _generate_ad_records(rng: random.Random) -> list[tuple]:
    lines: list[tuple[float, str | None]] = []

    def add_click(
        arrival_sec: float,
        user: str,
        ad: str,
        lag: float | None = None,
        location: str | None = None,
    ) -> None:
        if lag is None:
            lag = rng.choice(
                [0] * 12
                + [0.5, 180, 180.001, 3600, 86400, 2 * 86400, -90, -400 * 86400]
            )
        location = location or rng.choice(
            ["North Alba"] * 4 + ["North 中", "南 Alba", "unknown unknown"]
        )
        line = f"{epoch_ms(LOG_START + dt.timedelta(seconds=arrival_sec - lag))} {location} {user} {ad}"
        lines.append((arrival_sec, line))
        if user.isdigit() and rng.random() < 0.05:
            lines.append((rng.uniform(arrival_sec, LOG_SECONDS), f"{line} resent"))

    for _ in range(700):
        arrival_sec = rng.choice(
            [rng.uniform(0, LOG_SECONDS), 300 * rng.randint(0, 18)]
        )
        add_click(
            arrival_sec,
            str(rng.randint(1, 16)),
            rng.choice(["1", "1", "1", "9", "10", "2", "3"]),
        )
    for _ in range(600):
        add_click(rng.uniform(0, LOG_SECONDS), "robot", rng.choice(["1", "1", "2"]))
    for user, click_count in [("sixty", 60), ("sixty-one", 61), ("flood", 150)]:
        for i in range(click_count):
            add_click(1200 + i * 0.25, user, "4", lag=0)
        add_click(5000, user, "5", lag=0)
    for i in range(90):
        add_click(5355 + i, "night", "6", lag=0)
    for user_a, user_b in [
        ("r1", "r2"),
        ("r2", "r3"),
        ("r3", "r0"),
        ("pair1", "pair2"),
    ]:
        for arrival_sec in rng.sample(range(LOG_SECONDS), 3):
            add_click(arrival_sec, user_a, "7", 0, "North Alba")
            add_click(arrival_sec + 0.999, user_b, "7", 0, "South Alba")
    lines += [
        (rng.uniform(0, LOG_SECONDS), line)
        for line in (BAD_LINES + EDGE_CASE_LINES) * 2
    ]
    lines.append((LOG_SECONDS + 61, "the latest record is malformed"))

    record_ids = rng.sample(range(10 * len(lines)), len(lines))
    return sorted(
        (record_id, record_id % 3, LOG_START + dt.timedelta(seconds=arrival_sec), line)
        for record_id, (arrival_sec, line) in zip(record_ids, lines)
    )


def _generate_edits(rng: random.Random) -> list[tuple]:
    users = ["robot"] * 6 + ["flood", "sixty-one", "1", "2", "01", " 3", "absent"]
    offset_seconds = [-50, *range(0, LOG_SECONDS + 600, 300), 1217.5, 1221.000001]
    return [
        (
            edit_id,
            rng.choice(users),
            rng.random() < 0.4,
            LOG_START + dt.timedelta(seconds=rng.choice(offset_seconds)),
        )
        for edit_id in range(50)
    ]
