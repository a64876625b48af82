"""Small edge-case tables with nulls, duplicates, ties, hot keys and boundary values.

All data is synthetic, including the names, email addresses and malformed lines.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

START = datetime(2026, 1, 5)
# In America/New_York, DST makes the first time nonexistent and the second ambiguous.
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)
DST_OVERLAP_TIME = datetime(2026, 11, 1, 1, 30)
EDGE_CASE_TIMES = [
    None,
    DST_GAP_TIME,
    DST_OVERLAP_TIME,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
]

HOT_ID = 2**62 + 1
IDS = [*range(-3, 40), 2**53 + 1, 2**63 - 1, -(2**63), HOT_ID]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a b",
    " pad ",
    "UPPER",
    "émile",
    "\uffff",
    "😀",
    'q"uote',
    "co,mma",
    "o'ne",
]


def tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    return {
        **_exam_tables(rng),
        **_laptop_tables(rng),
        "exam_lines": _add_row_ids(_exam_lines(rng), rng),
        "metric_lines": _add_row_ids(zip(_metric_lines(rng)), rng),
        "movie_lines": _add_row_ids(zip(_movie_lines(rng)), rng),
        "text_lines": _add_row_ids(
            [(_random_time(rng, 2), line) for line in _text_lines(rng)], rng
        ),
        "word_list": [("imperdiet",), ("sed",), ("unused",), ("été",)],
        "encounters": _encounters(rng),
    }


def _add_row_ids(rows, rng):
    rows_with_ids = [(3 * i - 10, *row) for i, row in enumerate(rows)]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _sample_with_edge_cases(rng, default, edge_cases, edge_case_rate=0.15):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _random_time(rng, days=90, step_minutes=10):
    timestamp = START + timedelta(
        minutes=step_minutes * rng.randrange(days * 24 * 60 // step_minutes)
    )
    return _sample_with_edge_cases(rng, timestamp, EDGE_CASE_TIMES, 0.08)


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 8)


def _exam_tables(rng):
    edge_scores = [
        None,
        nan,
        inf,
        -inf,
        -1.0,
        0.0,
        9.0,
        9.0,
        9.9,
        95.0,
        8.95,
        9.000000001,
        1e12,
    ]
    scores = [
        (
            _sample_with_edge_cases(rng, rng.choice(IDS[4:]), [HOT_ID], 0.33),
            _sample_with_edge_cases(rng, rng.randrange(95) / 10, edge_scores),
            _random_time(rng, 6, 12 * 60),
        )
        for _ in range(240)
    ]
    scores += [
        (100, nan, START),
        (101, 9.0, None),
        (102, -1.0, START),
        (103, 0.0, START),
    ]

    names = [None, "ana-lee", "bo", "--", *EDGE_CASE_TEXTS]
    candidates = [(rng.choice(IDS), rng.choice(names)) for _ in range(50)]
    candidates += [(n, "zed") for n in (100, 101, 102, 103, 104)] + [
        (HOT_ID, "hot")
    ] * 12

    edge_emails = [
        None,
        "",
        "  ",
        "no-at",
        " Pad@example.com ",
        "none@example.com",
        "É@x",
        "é@x",
    ]

    def random_email():
        return _sample_with_edge_cases(
            rng, f"u{rng.randrange(45)}@example.com", edge_emails, 0.4
        )

    emails = [
        (n, random_email(), _random_time(rng, 1, 480))
        for n in rng.choices(IDS, k=70) + [HOT_ID] * 12
    ]
    chained_ids = rng.sample(range(200, 260), 60)
    emails += [
        (n, f"c{i + j}@example.com", START)
        for i, n in enumerate(chained_ids)
        for j in (0, 1)
    ]
    emails += [
        (300 + n, "FIVE@example.com" if n else "five@example.com", None)
        for n in range(5)
    ]
    emails += [(310 + n, "six@example.com", None) for n in range(6)]
    return {
        "candidates": _with_duplicates(rng, candidates),
        "exam_emails": _with_duplicates(rng, emails),
        "exam_scores": _with_duplicates(rng, scores),
    }


def _exam_lines(rng):
    long_ids = ["9" * 19, str(2**63 - 1), "0" * 30 + "8"]
    edge_ids = ["007", "+7", "-3", "7.0", "x", "", " 7", *long_ids, "\u0667"]
    edge_scores = [
        "9",
        "9.0",
        "9.50",
        "9.5E0",
        "9,5",
        "NaN",
        "1e999",
        ".5",
        "9.",
        "9.5d",
        "",
        "-1",
    ]
    value_generators = {
        "ids": lambda: rng.choice(["ana", "bo", "", "😀"]),
        "emails": lambda: rng.choice(
            ["a@example.com", "B@example.com", "\uffff", "😀", ""]
        ),
        "scores": lambda: _sample_with_edge_cases(
            rng, str(rng.randrange(95) / 10), edge_scores, 0.3
        ),
        "notes": lambda: "9.9",
    }
    for kind in rng.choices(list(value_generators), [3, 3, 8, 1], k=300):
        candidate_id = _sample_with_edge_cases(
            rng,
            str(_sample_with_edge_cases(rng, rng.randrange(40), [1], 0.3)),
            edge_ids,
        )
        separator = _sample_with_edge_cases(rng, " ", ["  ", "\t"], 0.05)
        yield kind, candidate_id + separator + value_generators[
            kind
        ]() + _sample_with_edge_cases(rng, "", [" ", " extra"])
    yield from [("ids", ""), ("scores", "7")]
    yield from [("scores", "41 9.0"), ("emails", "41 x"), ("ids", "41 y")]


def _laptop_tables(rng):
    models = [
        ("A", "Y"),
        ("B", "X"),
        ("a", "X"),
        ("A", "X "),
        ("", ""),
        (None, "X"),
        ("A", None),
    ]
    edge_speeds = [
        None,
        nan,
        inf,
        0.0,
        -0.05,
        0.05,
        3.05,
        3.11,
        3200.0,
        1e300,
        3.3 + 4e-16,
    ]
    edge_prices = [None, nan, -inf, 0.0, -20.0, 499.99, 12_000.0, 750.0, 1250.0]

    def random_configuration():
        speed = _sample_with_edge_cases(rng, rng.randrange(30, 36) / 10, edge_speeds)
        return *_sample_with_edge_cases(rng, ("A", "X"), models, 0.5), speed

    def random_price():
        return _sample_with_edge_cases(
            rng, float(rng.randrange(900, 1200, 10)), edge_prices
        )

    offers = [
        (*random_configuration(), random_price(), _random_time(rng, 90, 24 * 60))
        for _ in range(350)
    ]
    offers += [
        ("C", "continuous", rng.uniform(3, 3.5), random_price(), _random_time(rng))
        for _ in range(250)
    ]
    offers += [
        ("D", "gap", speed, 100 * speed, START) for speed in (2.0, 2 + 1e-10, 3.0, 5.0)
    ]
    offers += [("E", "only offered", 3.0, 800.0, START)]

    registrations = [None, "", "hot", "hot", "hot", "R1"]
    laptops = [
        (
            _sample_with_edge_cases(rng, f"r{n}", registrations, 0.3),
            *random_configuration(),
            _random_time(rng, 90, 24 * 60),
        )
        for n in range(90)
    ]
    laptops += [
        (f"c{n}", "C", "continuous", rng.uniform(2.8, 3.7), _random_time(rng))
        for n in range(25)
    ]
    laptops += [
        (f"d{speed}", "D", "gap", speed, START)
        for speed in (1.0, 2.4, 2.5, 4.0, 4.1, 9.0)
    ]
    laptops += [("f", "F", "only stocked", 3.0, START)]
    return {
        "laptop_offers": _add_row_ids(_with_duplicates(rng, offers), rng),
        "laptops": _with_duplicates(rng, laptops),
        "laptop_models": [
            ("A", "X"),
            ("A", "Y"),
            ("A", "never offered"),
            ("B", "X"),
            ("Z", "Z"),
        ],
    }


def _metric_lines(rng):
    edge_values = ["2.5E-4", "0.00025", "0", "-0.0", "+1"]
    edge_values += ["NaN", "-Infinity", "1e999", "1,5", "1e300"]
    edge_names = ["", "HOT", "\uffff", "😀"]
    for _ in range(260):
        name = _sample_with_edge_cases(
            rng, rng.choice(["hot", f"m{rng.randrange(30)}"]), edge_names
        )
        value = _sample_with_edge_cases(
            rng, str(rng.randrange(60) / 10), edge_values, 0.1
        )
        separator = _sample_with_edge_cases(rng, " ", ["  ", "\t"], 0.05)
        yield name + separator + value + _sample_with_edge_cases(
            rng, "", [" ", " again"]
        )
    yield from ["", "lonely", "low -3", "low -3"] + ["hot 2.0"] * 20


def _movie_lines(rng):
    choices = {
        "Title": [
            "Plain",
            'A "quote" \\ /',
            "Été 😀",
            "",
            None,
            1984,
            2.5,
            True,
            ["a"],
            {"b": 1},
        ],
        "Major_Genre": ["Comedy"] * 6 + ["Drama", "comedy", " Comedy", "", None, 5],
        "IMDB_Rating": [
            6.5,
            6.6,
            7,
            7.0,
            8.1,
            8.1,
            9.9,
            0,
            -1,
            "unrated",
            "7.5",
            None,
            True,
            [9],
        ],
        "Release_Date": ["6-Aug-77", "1987-11-16", None, 1999],
        "Remake_Of": [{"Title": "Inner", "IMDB_Rating": 9.5, "Major_Genre": "Comedy"}],
        "title": ["another field"],
        "odd.name": [[]],
    }
    for _ in range(220):
        fields = [
            name
            for name in rng.sample(list(choices), len(choices))
            if rng.random() < 0.85
        ]
        movie = {name: rng.choice(choices[name]) for name in fields}
        line = json.dumps(movie, ensure_ascii=rng.random() < 0.5)
        yield _sample_with_edge_cases(
            rng, line, [line[:-3], f" {line} ", f"{line} x", line * 2, f"[{line}]"], 0.1
        )
    yield from [
        "",
        "{}",
        "null",
        "5",
        '"text"',
        "export interrupted",
        "{'Title': 'single'}",
    ]


def _text_lines(rng):
    common_words = [
        "sed",
        "sed",
        "imperdiet",
        "a",
        "lorem",
        "Lorem",
        "ipsum,",
        "dolor.",
    ]
    edge_words = [
        "Imperdiet",
        "imperdiet.",
        "",
        "//",
        "...",
        "a.b,.",
        "t\tab",
        "n\xa0b",
        "ÉTÉ",
        "😀" * 9,
    ]
    edge_senders = ["07", " 2", "", " ", "200", "201", "10", "x/"]
    for _ in range(200):
        sender = _sample_with_edge_cases(rng, rng.choice("11123"), edge_senders, 0.3)
        words = [
            _sample_with_edge_cases(rng, rng.choice(common_words), edge_words)
            for _ in range(rng.randrange(9))
        ]
        yield sender + _sample_with_edge_cases(
            rng, " // ", ["//", " ", " /// "]
        ) + " ".join(words)
    yield from [
        "",
        "//",
        "4 //",
        "5 //   ",
        "6////",
        "8////x",
        "9 // é",
        "never seen before",
    ]
    yield "3 // " + "word " * 3000 + "x" * 500


def _encounters(rng):
    edge_person_ids = [
        None,
        "line\nbreak",
        "cr\r\nlf",
        "personId",
        "#hash",
        "back\\slash",
        *EDGE_CASE_TEXTS,
    ]
    edge_values = [None, nan, inf, -1.0, 0.0, 1e-7, 0.1 + 0.2, 1e15]
    rows = [
        (
            _sample_with_edge_cases(
                rng, f"person_{rng.choice([0, 0, 1, 2, 3])}", edge_person_ids, 0.3
            ),
            _sample_with_edge_cases(rng, float(rng.randrange(40)), edge_values),
            _random_time(rng, 2),
        )
        for _ in range(300)
    ]
    dst_gap_offsets = [
        timedelta(minutes=m, microseconds=m // 60) for m in (-31, 0, 30, 60)
    ]
    rows += [("person_9", 1.0, DST_GAP_TIME + offset) for offset in dst_gap_offsets]
    rows += [(None, None, None)]
    return _with_duplicates(rng, rows) + [("person_0", 5.0, START)] * 60
