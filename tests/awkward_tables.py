"""Small edge-case input tables with nulls, empty values, duplicates, ties and one hot key each.

All posts, names and corrupted payloads are synthetic.
"""

from __future__ import annotations

import json
import random

from tests.support import at

WORDS = [
    "the",
    "car",
    "cars",
    "auto",
    "truck",
    "glad",
    "happy",
    "new",
    "york",
    "new_york",
    "café",
    "caf",
]
WORDS += ["nasa", "u.s.a", "don't", "日本", "𝒳", "ｚ", "zebra", "go"]
INVALID_TOKENS = [
    "",
    " ",
    "Car",
    "NASA",
    "Nasa",
    "new york",
    "go go",
    " glad",
    "#car",
    "a;b",
    "a,b",
    "x\ny",
]
QUERY_IDS = ["q1", "q2", "Q1", "", "car", "glad", "the", "zebra", "car:glad", "𝒳", "ｚ"]

POINTS = [
    None,
    [],
    [1.0],
    [None, 40.0],
    [0.0, 0.0],
    [-0.5, -0.5],
    [-74.0, 40.7, 12.0],
    [40.7, -174.0],
]
POINTS += [[-126.5625, 30.448674], [-122.3, 47.6], [180.0, -90.0]]
BOUNDING_BOXES = [
    None,
    [],
    [[]],
    [None, [[-100.0, 28.0], None, [-96.0, 32.0]]],
    [[[10.0, 50.0], [-90.0]]],
]
BOUNDING_BOXES += [
    [[[-61.171875, 44.087585]]],
    [[[-170.0, 0.0]], [[0.0, 80.0]]],
    [[[-90.0, None]]],
]
HASHTAGS = [
    None,
    {"text": None},
    {"text": ""},
    {"text": "Go"},
    {"text": "go"},
    {"text": " go"},
]
HASHTAGS += [{"text": word} for word in WORDS[-8:]]
INVALID_STATUS_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    "[1,2]",
    '[{"id":1}]',
    "{}",
    "{bad",
    '{"id":1,"lang":"en"',
]
INVALID_STATUS_PAYLOADS += [
    '{"id":"7","lang":"en","text":"car"}',
    '{"id":1.5,"lang":"en"}',
    '{"id":null}',
]
INVALID_STATUS_PAYLOADS += [
    '{"id":1,"lang":"en","text":"car"} tail',
    "{'id':1}",
    '{"delete":{"status":{"id":"x"}}}',
]


def build_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)

    def skewed_choice(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def generate_timestamp():
        """Return a timestamp that often ties with others or falls on an hour, day or burst-gap boundary."""
        base_offset = rng.choice([-86400, 0, 0, 3600, 86400])
        return at(base_offset + 300 * rng.randrange(8) + skewed_choice([0, 0, 1, -0.5]))

    def generate_status(id_offset: int) -> dict:
        tokens = [
            skewed_choice(WORDS + INVALID_TOKENS) + rng.choice("    ,!")
            for _ in range(rng.randrange(9))
        ]
        return {
            "id": 2**62 + id_offset,
            "text": rng.choice([None, "".join(tokens).upper(), *["".join(tokens)] * 8]),
            "lang": rng.choice([None, "EN", "en-gb", *["en"] * 12]),
            "entities": rng.choice(
                [
                    None,
                    {"hashtags": None},
                    *[{"hashtags": rng.choices(HASHTAGS, k=3)}] * 3,
                ]
            ),
            "coordinates": skewed_choice(
                [None] + [{"coordinates": point} for point in POINTS]
            ),
            "place": skewed_choice(
                [None, {}]
                + [{"bounding_box": {"coordinates": rings}} for rings in BOUNDING_BOXES]
            ),
        }

    def generate_payload() -> str | None:
        if rng.random() < 0.1:
            return json.dumps(
                {"delete": {"status": {"id": 2**62 + rng.randrange(1, 70)}}}
            )
        user = rng.choice(
            [None, {"id": 5, "lang": "en"}, {"name": "Zoë"}, {"name": ""}]
        )
        timestamp_ms = skewed_choice(
            [
                "1714953595000",
                "1714953594999",
                "0",
                None,
                "",
                "-1",
                "12\n",
                "1" * 16,
                "١٢",
            ]
        )
        fields = {
            "user": user,
            "timestamp_ms": timestamp_ms,
            **generate_status(skewed_choice(range(60))),
        }
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5)

    def generate_vector() -> list[float]:
        centroid_rng = random.Random(rng.randrange(3))
        return [centroid_rng.gauss(0, 2) + rng.gauss(0, 1) for _ in range(64)]

    def add_sequence_numbers(rows: list) -> list:
        return [
            (2**54 + seq, *row)
            for seq, row in zip(rng.sample(range(1000), len(rows)), rows)
        ]

    strings = WORDS + INVALID_TOKENS
    posts = [
        {
            **generate_status(i),
            "created_at": generate_timestamp(),
            "user_id": skewed_choice([1, 2, 3, None]),
        }
        for i in range(90)
    ]
    payloads = INVALID_STATUS_PAYLOADS + [generate_payload() for _ in range(90)]
    base_vector = generate_vector()
    vectors = [[0.0] * 64, base_vector, base_vector, [2 * x for x in base_vector]] + [
        generate_vector() for _ in range(24)
    ]
    pairs = sorted(
        {(skewed_choice(strings[1:]), skewed_choice(strings)) for _ in range(130)}
    )
    term_lists = [
        [],
        [None],
        [None, "car"],
        ["car", "car", ""],
        ["", "car"],
        ["the"],
        ["the", "Car"],
    ]
    term_lists += [rng.choices(strings, k=rng.randrange(1, 6)) for _ in range(16)]
    term_lists = [["car", "glad"]] * 12 + term_lists
    query_ids = [
        f"other{i}" for i in range(len(term_lists) - len(QUERY_IDS))
    ] + QUERY_IDS
    messages = [
        None,
        "",
        ":",
        "q1:",
        ":car",
        "q1::car",
        "car",
        "q1: ",
        "fresh:car:more",
        "newer:the",
    ]
    messages += [
        f"{skewed_choice(QUERY_IDS)}:{skewed_choice(strings[1:])}" for _ in range(60)
    ]
    lines = [
        "",
        " ",
        ";",
        ";car",
        "car",
        "car;",
        "car;,,",
        "CAR;Auto,,auto, truck,car",
        "glad;a;b,happy",
    ] * 2
    lines += [
        f"{skewed_choice(strings)};{','.join(rng.choices(strings, k=3))}"
        for _ in range(15)
    ]
    channels = QUERY_IDS[4:] + QUERY_IDS + [None]
    actions = ["subscribe", "subscribe", "unsubscribe", "Subscribe"]
    return {
        "statuses": posts
        + posts[:10]
        + [{**posts[0], "id": -1, "lang": "en", "text": "go go go"}] * 50,
        "status_messages": add_sequence_numbers(
            [
                (skewed_choice(range(3)), i, generate_timestamp(), p)
                for i, p in enumerate(payloads * 2)
            ]
        ),
        "query_messages": add_sequence_numbers(
            [(generate_timestamp(), message) for message in messages]
        ),
        "subscription_events": add_sequence_numbers(
            [
                (
                    generate_timestamp(),
                    skewed_choice([1, 2, 3, None]),
                    skewed_choice(channels),
                    skewed_choice(actions),
                )
                for _ in range(120)
            ]
        ),
        "standing_queries": list(zip(query_ids, term_lists)),
        "synonym_pairs": [
            (*pair, rng.choice([-0.5, 0.0, 0.5, 0.7, 0.75, 1.0, 1.5])) for pair in pairs
        ],
        "synonym_lines": add_sequence_numbers(
            [(generate_timestamp(), line) for line in lines]
        ),
        "keyed_lines": add_sequence_numbers(
            [
                (line,)
                for line in ["", ":", "none", "k:"] + [f"k:{p['text']}" for p in posts]
            ]
        ),
        "word_vectors": [
            (word, 32050 + 2 * i, vectors[i])
            for i, word in enumerate(rng.sample(strings, len(vectors)))
        ],
        "documents": [
            (997 * i - 2000, post["text"], post["lang"]) for i, post in enumerate(posts)
        ],
        "embeddings": add_sequence_numbers(
            [
                (v,)
                for v in [
                    None,
                    [],
                    [1.0],
                    [float("nan")] * 64,
                    [None] * 64,
                    *vectors[:16],
                ]
            ]
        ),
    }
