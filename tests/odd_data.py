"""Small input tables covering edge cases. All data, including corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta, timezone

# Includes IDs that overflow 32 bits, negative IDs, and IDs shared by a movie and a user.
MOVIE_IDS = [2**62, -7, 0, 2**32, -(2**63), *range(1, 36)]
USER_IDS = [2**63 - 1, -7, 0, 2**32 + 1, *range(1, 120)]
HOT_MOVIE, HOT_USER = MOVIE_IDS[0], USER_IDS[0]

INVALID_DATES = [
    *(
        None,
        "",
        "2019",
        "2019-02-30",
        "2019-13-1",
        "19-01-01",
        "0000-01-01",
        "+2019-01-01",
    ),
    *(
        " 2019-01-01",
        "2019-01-01\n",
        "2019-01-01T00:00",
        "2019-001-01",
        "NULL",
        'a,"b"\r\n c ',
    ),
    "\N{ARABIC-INDIC DIGIT TWO}019-01-01",
]
INVALID_INTEGERS = [
    "",
    "x",
    "3.0",
    "1e2",
    "1 2",
    "--1",
    "1_0",
    str(2**63),
    "\N{FULLWIDTH DIGIT ONE}",
]
PADDING = [
    "",
    "",
    "",
    "",
    " ",
    "\t",
    "\r",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ratings = _ratings(rng)
    raw_ratings = _add_dirty_records(rng, ratings)
    probe_pairs = [row[:2] for row in rng.sample(ratings, 120)]
    probe_pairs += [*probe_pairs[:5], (999, 1), (1, 999)]
    requests = [
        (
            seq,
            rng.choice([*MOVIE_IDS, 998]),
            rng.choice([*USER_IDS, 998, 999]),
            _random_date(rng),
        )
        for seq in _random_sequence_numbers(rng, 150)
    ]
    requests += [(2**62 + n, *requests[0][1:]) for n in range(60)] + [
        (2**61, 998, 999, _random_date(rng))
    ]
    catalog = [
        (movie, rng.choice([None, 1989, 1990, 1999, 2020]), f"T{movie}")
        for movie in MOVIE_IDS
    ]
    catalog = [*catalog[:-4], catalog[1], (1, -5, "\xe9"), (2, 1950, "")]
    return {
        "raw_ratings": [
            (seq, *row)
            for seq, row in zip(
                _random_sequence_numbers(rng, len(raw_ratings)), raw_ratings
            )
        ],
        "probe_pairs": probe_pairs,
        "qualifying_pairs": requests,
        "movies": [*catalog, (777, 2001, 'Unrated, "really"')],
        "rating_feed": _generate_feed_messages(rng, ratings),
        "csv_lines": _generate_csv_lines(rng, ratings),
        "rating_lines": _generate_rating_lines(rng, raw_ratings),
        "probe_lines": _generate_list_lines(
            rng, "probe", [(m, str(u)) for m, u in probe_pairs], ["1,2"]
        ),
        "qualifying_lines": _generate_list_lines(
            rng,
            "qualifying",
            [(movie, f"{user},{day}") for _, movie, user, day in requests],
            ["1", "1,2019-01-01,x", "1,2019-02-30", "1, 2019-01-01", "x,2019-02-30"],
        ),
        "title_lines": _generate_title_lines(rng),
        "prediction_lines": _generate_prediction_lines(rng, requests),
    }


def _random_date(rng):
    return date(2017, 11, 1) + timedelta(rng.randrange(900))


def _random_sequence_numbers(rng, count):
    return rng.sample(range(-(2**40), 2**40), count)


def _ratings(rng):
    """Generate ratings with learnable biases, skewed toward one hot movie and one hot user."""
    movie_means = {movie: rng.uniform(1.5, 4.5) for movie in MOVIE_IDS}
    rows = []
    for user in USER_IDS:
        user_bias = rng.uniform(-1, 1)
        n_movies = (
            len(MOVIE_IDS) - 3
            if user == HOT_USER
            else rng.choice([1, 2, 3, 12, 18, 24])
        )
        for movie in dict.fromkeys([HOT_MOVIE, *rng.sample(MOVIE_IDS, n_movies)]):
            rating = min(
                max(round(movie_means[movie] + user_bias + rng.gauss(0, 0.4)), 1), 5
            )
            rows.append((movie, user, rating, str(_random_date(rng))))
    rows += [
        (movie, user, rng.randint(1, 5), str(_random_date(rng)))
        for movie, user, *_ in rows[:45] * 2
    ]
    rows += [
        (movie, 500, 3, f"2019-5-{day}") for movie in MOVIE_IDS[:31] for day in (5, 6)
    ]
    rows += [
        (movie, user, 4, "2019-6-6")
        for movie in MOVIE_IDS[:12]
        for user in range(510, 521)
    ]
    rows += [(movie, 521, 4, "2019-6-7") for movie in MOVIE_IDS[1:14]]
    rows += [
        (600 + edge // 2, 600 + (edge + 1) // 2, 3, "2018-1-1") for edge in range(24)
    ]
    rows += [
        (700, 700, 5, "1969-12-31"),
        (700, 701, 1, "1500-02-28"),
        (5, 5, 2, "9999-12-31"),
    ]
    return rows


def _add_dirty_records(rng, ratings):
    rows = list(ratings)
    for movie, user, rating, day in rng.sample(ratings, 40):
        unpadded_date = "-".join(part.lstrip("0") for part in day.split("-"))
        rows += [
            (movie, user, rng.choice([rating, 1, 5]), rng.choice([day, unpadded_date])),
            (movie, user, rng.choice([None, 0, -1, 6, 259]), rng.choice([day, "junk"])),
            (movie, user, rating, rng.choice(INVALID_DATES)),
            rng.choice(
                [(None, user, rating, day), (movie, None, rating, day), (None,) * 4]
            ),
        ]
    rows += [(*ratings[0][:2], rng.randint(1, 5), ratings[0][3]) for _ in range(300)]
    rows += [(901, 902, 3, text) for text in INVALID_DATES]
    rng.shuffle(rows)
    return rows


def _generate_feed_messages(rng, ratings):
    start = datetime(2022, 1, 1, 22, tzinfo=timezone.utc)
    rows = []
    for _ in range(400):
        offset = timedelta(
            days=rng.choice([0, 0, 1, 5, 12]), minutes=15 * rng.randrange(24)
        )
        received_at = start + offset + timedelta(microseconds=rng.choice([0, 0, 1]))
        event_date = received_at.date() - timedelta(rng.choice([-1, 0, 0, 7, 8, 400]))
        user = rng.choice([HOT_USER, 800, 800, 800, 801, 802, 1, 2, 3])
        rows.append(
            (
                rng.choice([*MOVIE_IDS[:14], 850]),
                user,
                rng.randint(1, 5),
                str(event_date),
                received_at,
            )
        )
    rows += [(*row[:2], rng.randint(1, 5), *row[3:]) for row in rows[:60]]
    replayed_rows = _add_dirty_records(rng, ratings[:200])
    rows += [(*row, start + timedelta(hours=n)) for n, row in enumerate(replayed_rows)]
    messages = [
        (feed_id, *row)
        for feed_id, row in zip(_random_sequence_numbers(rng, len(rows)), rows)
    ]
    messages += rng.sample(messages, 150)
    rng.shuffle(messages)
    return messages


def _build_lines_table(rng, files):
    """Number each file's lines with gaps, pad them, add blank lines and shuffle the rows."""
    rows = []
    for name, lines in files.items():
        line_number = rng.choice([-20, 0, 2**40])
        for line in lines:
            for text in [rng.choice(PADDING)] * (rng.random() < 0.05) + [line]:
                line_number += rng.choice([1, 1, 1, 2, 50])
                rows.append(
                    (
                        name,
                        line_number,
                        rng.choice(PADDING) + text + rng.choice(PADDING),
                    )
                )
    rng.shuffle(rows)
    return rows


def _blocks(rng, entries):
    lines, current_movie = [], None
    for movie, text in sorted(entries, key=lambda entry: entry[0]):
        if movie != current_movie:
            lines.append(rng.choice([f"{movie}:", f"{movie:+} :", f"{movie:025}:"]))
        lines.append(text)
        current_movie = movie
    return lines


def _generate_rating_lines(rng, raw_ratings):
    entries = [(m, f"{u},{r},{d or ''}") for m, u, r, d in raw_ratings if m is not None]
    entries = [entry for entry in entries if "\n" not in entry[1]]
    lines = [
        "1,2,2019-01-01",
        *_blocks(rng, entries[:900]),
        "77:",
        *_blocks(rng, entries[900:]),
    ]
    malformed_lines = [
        "1,2",
        "1,2,3,4",
        ",,",
        *[f"{text},3,2019-01-01" for text in INVALID_INTEGERS],
    ]
    for malformed_line in [*malformed_lines, "x:", ":", "5::", "1,2,3:", f"{2**63}:"]:
        lines.insert(rng.randrange(1, len(lines)), malformed_line)
    n_lines = len(lines)
    file_offsets = [
        0,
        1,
        *sorted(rng.sample(range(2, n_lines - 90), 9)),
        n_lines - 60,
        n_lines - 30,
    ]
    file_names = sorted(f"ratings_{number}.txt" for number in range(len(file_offsets)))
    return _build_lines_table(
        rng,
        {
            n: lines[a:b]
            for n, a, b in zip(file_names, file_offsets, [*file_offsets[1:], None])
        },
    )


def _generate_list_lines(rng, file_prefix, entries, malformed_lines):
    valid_line = entries[0][1]
    files = [_blocks(rng, entries[:70]), _blocks(rng, entries[70:]), ["3:"], [""]]
    files += [
        [valid_line, "3:", valid_line],
        ["4:", valid_line, "x:", valid_line],
        ["5:", valid_line, "y:"],
    ]
    files += [
        ["6:", valid_line, malformed_line]
        for malformed_line in [*malformed_lines, "3.0"]
    ]
    return _build_lines_table(
        rng, {f"{file_prefix}_{9 + n}.txt": lines for n, lines in enumerate(files)}
    )


def _generate_csv_lines(rng, ratings):
    edge_case_lines = [
        "1,2",
        "1,2,3,x,y",
        ",,,",
        '"1"," 2 ","+3","a,""b"""',
        '1,2,3,""',
        "1,2,3, x ,",
    ]
    return _build_lines_table(
        rng,
        {
            "a.csv": [
                "",
                "movie_id,user_id,rating,date",
                *edge_case_lines,
                "movie_id,user_id,rating,date",
            ],
            "b.csv": [
                'date,"rating",note,user_id,movie_id,rating',
                *[f'{d},{r},"x, ""y""",{u},{m},9' for m, u, r, d in ratings[:150]],
            ],
            "c.csv": [
                "user_id,movie_id,Rating, date",
                *[f"{n},1,2,3" for n in INVALID_INTEGERS],
            ],
            "d.csv": ["movie_id,user_id,rating,date"],
        },
    )


def _generate_title_lines(rng):
    files = {
        "titles_1.csv": [
            *(b"1,1999,Caf\xe9", b'2,NULL,One, "Two"', b"\xa0+3, 2003, Padded\x85"),
            *(b"4,2004,", b" "),
            *(
                b"1,99999999999,Again",
                b"5,-1,Signed",
                b"6,\xb2\xb3,Raised",
                b"4294967296,0007,Big",
            ),
        ],
        "titles_2.csv": [b"7,2005,Fine", b"8,2005"],
        "titles_3.csv": [b"x,2005,No id", b"9,2005,Fine"],
        "titles_4.csv": [b"10,,No year", b"11,NULL,None here"],
        "titles_5.csv": [b"", b"\xa0"],
        "titles_6.csv": [b"neither id nor fields", b"12"],
    }
    rows = [
        (name, 3 * n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_prediction_lines(rng, requests):
    header = "movie_id,user_id,pred_rating"
    valid_numbers = ["3.5", " -.5 ", "7.", "+2.5E-4", "1e-999"]
    invalid_numbers = ["NaN", "Infinity", "1e999", "", ".", "1d", "0x1p3", "1 2", "e5"]

    def make_lines(values):
        return [
            f"{movie}, {user},{rng.choice(values)}"
            for _, movie, user, _ in sorted(requests)
        ]

    valid_lines = make_lines(valid_numbers)
    files = {
        "sound": [header, *valid_lines],
        "headless": valid_lines,
        "values": [header, *make_lines(valid_numbers + invalid_numbers)],
        "shuffled": [header, *rng.sample(valid_lines, len(valid_lines))],
        "surplus": [header, *valid_lines, valid_lines[-1], "5,5,5"],
        "malformed": [
            header,
            valid_lines[0],
            header,
            "1,2",
            "1,2,3,4",
            '"1",2,3',
            *valid_lines[5:90],
        ],
        "header only": [header],
        "blank": [""],
    }
    return _build_lines_table(rng, files)
