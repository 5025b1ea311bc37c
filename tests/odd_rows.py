"""A small synthetic dataset of edge-case rows, including deliberately malformed JSON."""

import json
import random
from datetime import timedelta

from eventpipe import record
from tests.support import at_minute, make_posted_record

MINUTES_PER_DAY = 24 * 60

MALFORMED_BODIES = [
    "",
    " \t\r\n",
    "{",
    '{"category": "pottery", "title": "cut o',
    '{"category": "pottery", "title": "line\nbreak"}',
    '{"title": "bad \\q, "category": "pottery"}',
    '[{"category": "pottery"}, {"category": "knitwear"}]',
    "[]",
    "null",
    "5",
    '"ping"',
    "index=5&downloaded=1",
]

CATEGORIES = [
    *(
        "pottery",
        "pottery",
        "pottery",
        "Pottery",
        "pottery ",
        " ",
        "",
        None,
        "007",
        "7",
        "a/b",
    ),
    *(
        "手芸",
        "..",
        "100%",
        "null",
        "__HIVE_DEFAULT_PARTITION__",
        "long " * 90,
        "長" * 40,
    ),
]
TEXTS = [
    *(
        "Easy IDEAS, easy!",
        "uneasy ideas",
        "easy_ideas",
        "ideas",
        "easy",
        "[draft]",
        "true",
        "{x}",
    ),
    *(
        "",
        " ",
        None,
        'a "quoted"\r\nline\\',
        "größe 🌿",
        "a:1",
        *record.PLACEHOLDERS.values(),
    ),
]
FOLLOWER_COUNTS = [
    *(
        "25k",
        "25k",
        "3M",
        "2B",
        "3B",
        "532",
        "1.5k",
        ".5k",
        "k",
        "-5k",
        " 5k",
        "5k ",
        "5K",
        "1k2k",
    ),
    *("５k", "", None, "2147483k", "2147484k", "9999999999B", "User Info Error"),
]
TAGS = [
    "Clay",
    " clay ",
    "GLAZE",
    "kiln",
    "Wheel",
    "ideas",
    "easy",
    "",
    " ",
    "手作り",
    "🌿",
    "￮",
]
IMAGES = [None, "", "Image src error.", "ftp://x"]
IMAGES += [f"https://pics.example/{i}" for i in range(150)]
LOCATIONS = ["Local save in ", "Local save in /a/Local save in b", None]
WRONG_TYPES = [
    None,
    True,
    5,
    2**40,
    2**70,
    1.5,
    "7",
    "+7",
    " 7",
    "none",
    [1, 2],
    {"a": 1},
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table, with about a third on one hot key and many tied timestamps."""
    rng = random.Random(seed)
    bodies = [*MALFORMED_BODIES, "{}", *(_generate_body(rng) for _ in range(120))]
    bodies += [json.dumps(make_posted_record(unique_id="hot"))] * 60
    messages = _generate_messages(
        rng, [None, None, *bodies, *rng.choices(bodies, k=100)]
    )
    served_rows = [_generate_stored_record(rng) for _ in range(250)] + [{}, {}]
    return {
        "pin_requests": [
            {
                "request_id": i,
                "received_at": at_minute(rng.choice([-0.001, 0, MINUTES_PER_DAY])),
                "body": body,
            }
            for i, body in enumerate([None, *bodies])
        ],
        "pin_topic": messages,
        "archive_objects": _generate_archive_objects(rng, messages),
        "raw_pins": [
            _generate_raw_record(rng, event_no)
            for event_no in rng.sample(range(10_000), 700)
        ],
        "served_pins": served_rows + rng.choices(served_rows, k=40),
        "speed_pins": rng.choices(served_rows, k=200)
        + [{}]
        + [_generate_stored_record(rng) for _ in range(20)],
    }


def _generate_record(rng: random.Random) -> dict:
    other_ids = ["", None, "A", "a", "a ", "🌿", "￮", *(f"pin-{i}" for i in range(120))]
    return {
        "category": rng.choice(CATEGORIES),
        "index": rng.choice([1, 2, None, -(2**31), 2**31 - 1, 2**31]),
        "unique_id": "hot" if rng.random() < 1 / 3 else rng.choice(other_ids),
        "title": rng.choice(TEXTS),
        "description": rng.choice(TEXTS),
        "follower_count": rng.choice(FOLLOWER_COUNTS),
        "tag_list": ",".join(rng.choices(TAGS, k=rng.randrange(7)))
        or rng.choice(["", None]),
        "is_image_or_video": rng.choice(["image", "video", "Image", "story", "", None]),
        "image_src": rng.choice(IMAGES[: rng.choice([4, 4, len(IMAGES)])]),
        "downloaded": rng.choice([0, 0, 1, 2, None, 2**33]),
        "save_location": rng.choice(LOCATIONS),
    }


def _generate_raw_record(rng: random.Random, event_no: int) -> dict:
    day = rng.choice([0, 1, 1, 2, 5, 7, 8, 8, 8, 8, 9, 13, 14, 29])
    fields = rng.choice(
        [_generate_record(rng)] * 6 + [make_posted_record(unique_id="hot")] * 3 + [{}]
    )
    return {
        "event_no": event_no,
        "archived_at": at_minute(day * MINUTES_PER_DAY - rng.randrange(2)),
    } | fields


def _generate_stored_record(rng: random.Random) -> dict:
    return _generate_record(rng) | {
        "ind": rng.choice([1, None, 2**40]),
        "follower_count": rng.choice(
            [None, None, -(2**31), -5, 0, 7, 7, 70_000, 2**31 - 1]
        ),
        "downloaded": rng.choice([0, 0, 1, 2, None]),
    }


def _generate_body(rng: random.Random) -> str:
    non_null_fields = {
        name: value
        for name, value in _generate_record(rng).items()
        if value is not None
    }
    fields = make_posted_record() | non_null_fields
    field_names = [*fields, "Title", "poster_name", "a.b"]
    for name in rng.sample(field_names, rng.choice([0, 0, 1, 3])):
        fields[name] = rng.choice(WRONG_TYPES)
    if rng.random() < 0.1:
        del fields[rng.choice(list(fields))]
    return json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _generate_messages(rng: random.Random, bodies: list[str | None]) -> list[dict]:
    rng.shuffle(bodies)
    offsets = {0: 2**40 - 100_000, 1: 0, 7: 65_000}
    messages = []
    for i, body in enumerate(bodies):
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1, 1, 2, 30_000])
        messages.append(
            {
                "msg_partition": partition,
                "msg_offset": offsets[partition],
                "msg_time": at_minute(
                    i // 2 * 10
                    - rng.choice([0, 0, 0, 0.001, 5, 20, 300, MINUTES_PER_DAY])
                ),
                "msg_value": None if body is None else body.encode(),
            }
        )
    return messages


def _generate_archive_objects(rng: random.Random, messages: list[dict]) -> list[dict]:
    invalid_key_templates = [
        "events/old/{}.json",
        "events/{}.json.tmp",
        "trial/{}.json",
        "events/{}.json\n",
    ]
    key_templates = ["events/{}.json"] * 12 + [
        "events/00{}.json",
        "events/x{}.json",
        *invalid_key_templates,
    ]
    delays = [-1, 0, 3, 10, 10.001, 90]
    objects = [
        {
            "object_key": rng.choice(key_templates).format(i + 2),
            "stored_at": message["msg_time"] + timedelta(minutes=rng.choice(delays)),
            "body": (message["msg_value"] or b"").decode(),
        }
        for i, message in enumerate(messages)
        if rng.random() < 0.7
    ]
    deadline_edge_cases = {
        "events/0005.json": 789,
        f"events/{10**17}.json": 788.999,
        "events/.json": 0,
    }
    return objects + [
        {"object_key": key, "stored_at": at_minute(minutes), "body": "{}"}
        for key, minutes in deadline_edge_cases.items()
    ]
