"""Small test tables covering edge cases. All names, numbers and malformed CSV lines are synthetic."""

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{BOM}"
BIG_ID = 2**62
# Just before daylight saving time starts in the test session's time zone.
EPOCH = datetime(2024, 3, 10, 1, 30)
HEADER = (
    '"","GNP.deflator","GNP","Unemployed","Armed.Forces","Population","Year","Employed"'
)


def _event_and_arrival_times(number):
    event_time = EPOCH + timedelta(hours=7 * (number % 40))
    return event_time, event_time + timedelta(
        minutes=(0, 60, 61, 100, 20_000)[number % 5]
    )


def _with_duplicates(rows):
    return rows + rows[::7] + rows[:1] * 3


def ad_results():
    rng = random.Random(1)

    def generate_spend(n, offset=0.0):
        return [
            (offset + rng.uniform(0, 300), rng.uniform(0, 50), rng.uniform(0, 90))
            for _ in range(n)
        ]

    def add_noisy_sales(spends):
        return [
            (tv, radio, news, 3 + 0.05 * tv + 0.2 * radio + rng.gauss(0, 2))
            for tv, radio, news in spends
        ]

    brands = [
        add_noisy_sales(generate_spend(150))
        + [
            (NAN, 1.0, 1.0, 5.0),
            (1.0, INF, 1.0, 5.0),
            (9.0, 8.0, None, 5.0),
            (9.0, 8.0, 7.0, -INF),
        ],
        add_noisy_sales(generate_spend(1)),
        add_noisy_sales(generate_spend(3)),
        add_noisy_sales(generate_spend(4)),
        add_noisy_sales(generate_spend(5)),
        add_noisy_sales((0.1, radio, news) for _, radio, news in generate_spend(30)),
        add_noisy_sales((tv, tv / 7, news) for tv, _, news in generate_spend(30)),
        [(tv, radio, news, 0.7) for tv, radio, news in generate_spend(30)],
        [
            (tv, radio, news, 1 + 2 * tv - 3 * radio)
            for tv, radio, news in generate_spend(30)
        ],
        [(tv, radio, news, rng.gauss(0, 1)) for tv, radio, news in generate_spend(30)],
        add_noisy_sales(generate_spend(30, offset=1e5)),
        [(None, None, None, None), (NAN, 2.0, 3.0, None)],
    ]
    rows = [
        (brand_id, *values)
        for brand_id, results in enumerate(brands)
        for values in results
    ]
    return _with_duplicates(
        [
            (BIG_ID + index, *row, *_event_and_arrival_times(index))
            for index, row in enumerate(rows)
        ]
    )


def economy_files():
    rng = random.Random(2)

    def generate_csv_lines(start_year, end_year):
        lines = []
        for year in range(start_year, end_year):
            values = [
                f"{(year - 1900) * scale + rng.uniform(0, 3):.3f}"
                for scale in (1, 9, 4, 3, 2, 0.5)
            ]
            lines.append(",".join([f'"{year}"', *values[:5], str(year), values[5]]))
        return lines

    dirty_lines = [
        "",
        '"1991",1,2,3',
        '"1992",1,2,3,4,5,6,7,8',
        '"1993",NA,,  7.5 ,"8.25",1e2,+1993,-.5',
        '1994,"1,204.5",5.,1e999,NaN,0x10,1f,Infinity',
        '"1995,1,2,3,4,5,6,7',
        '1996,1,2"2,3,4,5,6,7',
        '"1997"x,1,2,3,4,5,6,7',
        ",1,2,3,4,5,6,7",
        " 1998,1,2,3,4,5,6,7",
        "19999,1,2,3,4,5,6,7",
        "0042,1,2,3,4,5,6,\t7",
        HEADER,
        '"1993",1,900,3,4,5,6,47',
        " ",
    ]
    long_note = '"' + 'so, ""so"" ' * 5000 + '"'
    files = [
        (1, 0, "\n".join([HEADER, *generate_csv_lines(1980, 1996)]) + "\n"),
        (1, 9, "\n".join([HEADER, *dirty_lines])),
        (
            1,
            3,
            "\r\n".join([BYTE_ORDER_MARK + HEADER, *generate_csv_lines(1990, 2000)])
            + "\r\n",
        ),
        (
            2,
            0,
            f"\n\n,Employed,Notes,GNP,GNP\n2001,5,{long_note},50,1\n2002,6,,61,2\n2003,7,x,69,3",
        ),
        (2, 0, ",gnp,Employed\n2003,1,8"),
        (3, 0, ",GNP,Employed\n2001,5,0.1\n2002,6,0.1\n2003,7,0.1"),
        (4, 0, ",GNP,Employed\n2001,0.1,1\n2002,0.1,2\n2003,0.1,4"),
        (5, 0, "Year,GNP\n2001,5"),
        (6, 0, '"broken,GNP\n2001,5'),
        (7, 0, HEADER),
        (7, 1, ""),
        (7, 2, None),
        (7, 3, BYTE_ORDER_MARK + "\r\n"),
    ]
    return [
        (BIG_ID + n, area, EPOCH + timedelta(days=day), text)
        for n, (area, day, text) in enumerate(files)
    ]


def xy_points():
    series = [
        [(x, 3 * x + x % 4) for x in range(1, 21)] + [(None, 1), (1, None), (5, 16)],
        [(0, 4), (0, -9)],
        [(3, 3), (7, 7)],
        [(10, 35)],
        [(20, 7), (0, 1)],
        [(50, 10), (60, 20)],
        [(1, 40), *[(0, 1)] * 9],
        [(2**31 - 1, -(2**31))] * 3,
        [(-13, 90), (14, -80)],
        [(None, None)],
    ]
    return [
        (series_id, x, y) for series_id, points in enumerate(series) for x, y in points
    ]


def passengers():
    rng = random.Random(3)

    def make_passenger(**overrides):
        row = {
            "survived": None,
            "pclass": rng.randint(1, 3),
            "full_name": "Made Up",
            "sex": rng.choice(["male", "female"]),
            "age": float(rng.randint(1, 80)),
            "sib_sp": rng.randint(0, 3),
            "parch": rng.randint(0, 2),
            "ticket": "T",
            "fare": rng.uniform(5, 200),
            "cabin": "",
            "embarked": rng.choice("SCQ"),
        }
        row["survived"] = int(
            rng.random() < 0.85 - 0.35 * (row["sex"] == "male") - 0.1 * row["pclass"]
        )
        return row | overrides

    dirty_values = {
        "survived": [None, 9],
        "sex": ["Male", "", None],
        "embarked": [" S", None],
        "age": [NAN, INF, None],
    }
    dirty_values |= {
        "fare": [-INF, NAN],
        "cabin": [None],
        "ticket": [None],
        "full_name": [None],
        "pclass": [None],
    }
    dirty_overrides = [
        {name: value} for name, values in dirty_values.items() for value in values
    ]
    lines = [
        [make_passenger() for _ in range(300)]
        + [make_passenger(**override) for override in dirty_overrides],
        [
            make_passenger(**{"survived": None} | override)
            for override in dirty_overrides
        ],
        [make_passenger() for _ in range(70)] + [make_passenger(fare=1e6, survived=1)],
        [make_passenger(survived=1) for _ in range(20)],
        [make_passenger() for _ in range(3)],
        [make_passenger(fare=7.3) for _ in range(60)],
        [
            row | {"survived": int(row["age"] < 30)}
            for row in (make_passenger() for _ in range(60))
        ],
        [
            row | {"survived": 1} if row["sex"] == "female" else row
            for row in (make_passenger() for _ in range(90))
        ],
        [
            row | {"survived": 0} if row["parch"] else row
            for row in (make_passenger() for _ in range(150))
        ],
    ]
    rows = [
        (line_id, *row.values())
        for line_id, line_passengers in enumerate(lines)
        for row in line_passengers
    ]
    return _with_duplicates([(BIG_ID + index, *row) for index, row in enumerate(rows)])


def score_log():
    rng = random.Random(4)

    def generate_scores(n, score_fn):
        probabilities = [rng.random() for _ in range(n)]
        return [(score_fn(p), int(rng.random() < p)) for p in probabilities]

    models = [
        generate_scores(3000, float)
        + [
            (None, 1),
            (NAN, 0),
            (INF, 1),
            (0.3, None),
            (0.3, -1),
            (1e300, 0),
            (-4.0, 1),
        ],
        generate_scores(300, lambda p: int(p * 4) / 4),
        generate_scores(300, lambda p: 1 - p),
        generate_scores(2000, lambda p: 0.25 + p * 1e-12),
        generate_scores(20, lambda p: 0.5),
        [(0.1, 0), (0.5, 0), (0.5, 1), (0.8, 1)],
        [(0.0, 1), (-0.0, 0), (0.0, 0), (-0.0, 0)],
        [(step / 100, int(step >= 50)) for step in range(100)],
        [(0.9, 1), (0.2, 1)],
        [(NAN, 1)],
    ]
    rows = [
        (model_id, *row) for model_id, scores in enumerate(models) for row in scores
    ]
    return _with_duplicates(
        [
            (BIG_ID + index, *row, *_event_and_arrival_times(index))
            for index, row in enumerate(rows)
        ]
    )


def embeddings():
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 1) for _ in range(61)] for _ in range(120)]
    rows = [
        ([*vector, vector[0], 0.0, 2.0], rng.choice([-1, 0, 7])) for vector in vectors
    ]
    rows += [
        (None, 1),
        ([1.0] * 63, 2),
        ([NAN] * 64, 3),
        ([None] * 64, 4),
        ([1.0] * 64, None),
        rows[0],
    ]
    return [(index, *row) for index, row in enumerate(rows)]


_SIDE = 9
_LATTICE = {
    f"T{i * 7 % _SIDE}{j * 4 % _SIDE}": (30 * i, 30 * j)
    for i in range(_SIDE)
    for j in range(_SIDE)
}
_OTHERS = {
    "Twin": (0, 0),
    "l'abe-Dora on Mi": (-40, 10),
    "Étang": (300, 120),
    "Юг": (300, 150),
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}": (1000, 1000),
    "\N{MATHEMATICAL BOLD CAPITAL A}": (1030, 1040),
    "Back\\slash": (1060, 1000),
    "Hermit": (500, 500),
    "Far Bank": (250, 240),
}
_TOWNS = _LATTICE | _OTHERS


def towns():
    chain = list(_LATTICE)
    feeders = dict(zip(chain[1:70], chain)) | dict(
        zip(chain[70:76], [*chain[71:76], chain[72]])
    )
    feeders |= {"Twin": "Twin", "Étang": "Nowhere", "Юг": "Étang", "Far Bank": ""}
    return [(name, x, y, feeders.get(name)) for name, (x, y) in _TOWNS.items()]


def _lattice_roads():
    rng = random.Random(6)
    town_by_point = {point: name for name, point in _LATTICE.items()}
    return {
        name: {
            town_by_point[point]: rng.choice([30, 30, 30, 60])
            for point in [(x + 30, y), (x, y + 30)]
            if point in town_by_point and rng.random() < 0.8
        }
        for name, (x, y) in _LATTICE.items()
    }


def road_lists():
    fullwidth_name, bold_name = list(_OTHERS)[4:6]
    records = [
        (name, roads, None) if index % 2 else (name, None, list(roads.items()))
        for index, (name, roads) in enumerate(_lattice_roads().items())
    ]
    return records + [
        (
            "Twin",
            {"T00": 1, "Twin": 5, "t00": 3, "T70": 0, "T04": None},
            [("T00", 9), None, (None, 4), ("T04", -2)],
        ),
        ("l'abe-Dora on Mi", {"T00": 42, "Twin": 41, "T25": 200}, []),
        ("Étang", {"Юг": 30, "T27": 61}, [("Юг", 30), ("Юг", 31)]),
        ("Юг", {"Étang": 35}, None),
        (fullwidth_name, {bold_name: 50}, None),
        (bold_name, {}, [("Back\\slash", 49)]),
        ("Far Bank", {"T25": 100_000}, None),
        ("Nowhere", {"T00": 5, "Hermit": 5}, None),
        ("Silent", None, None),
    ]


def _request_pairs():
    rng, names = random.Random(7), list(_TOWNS)
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(200)]
    pairs += [(name, "l'abe-Dora on Mi") for name in names] + [
        ("T14", name) for name in names
    ]
    return pairs + [
        (f"\t{NO_BREAK_SPACE}T00\r\n", f"Twin{WIDE_SPACE}"),
        ("Twin", "T00"),
        ("T00", "T00 "),
        ("Hermit", "Hermit"),
        ("Back\\slash", list(_OTHERS)[4]),
        ("t00", "юГ"),
        ("E\N{COMBINING ACUTE ACCENT}tang", "L'ABE-dora  on 3rd ßΟΔΟΣ ǆ"),
        ("Nowhere", "Nowhere"),
        ("T00", None),
        (None, "  "),
    ]


def route_requests():
    return _with_duplicates(
        [
            (BIG_ID + n, n // 3, *pair, *_event_and_arrival_times(n))
            for n, pair in enumerate(_request_pairs())
        ]
    )


def trips():
    rng = random.Random(8)
    adjacency = _lattice_roads()
    twin_request_id = BIG_ID + _request_pairs().index(("Twin", "T00"))
    paths = [
        ["Twin", "T00"],
        ["Twin", "T00", "Twin", "T00"],
        ["Twin", "Twin", "T00"],
        ["Twin", None, "T00"],
        ["Twin", "l'abe-Dora on Mi", "Юг", "Étang"],
        [" Twin", "T00"],
        ["Twin"],
        ["Nowhere"],
        [None],
        [],
        None,
    ]
    rows = [(twin_request_id, path) for path in paths] + [
        (None, ["T00", "Twin"]),
        (5, None),
    ]
    for index, (origin, _) in enumerate(_request_pairs()[:60]):
        path = [origin]
        while adjacency.get(path[-1]):
            path.append(rng.choice(list(adjacency[path[-1]])))
        rows.append((BIG_ID + index, path))
    return _with_duplicates(
        [
            (BIG_ID + n, request_id, _event_and_arrival_times(n)[0], path)
            for n, (request_id, path) in enumerate(rows)
        ]
    )


def tours():
    rng = random.Random(9)
    square_coords = {"T00": (0, 0), "T70": (30, 0), "T04": (0, 30), "T74": (30, 31)}
    incomplete_coords = square_coords | {
        "Hermit": None,
        "Twin": (0, None),
        "Elsewhere": (7, 7),
        "Same Spot": (7, 7),
    }
    random_coords = {
        f"P{n}": (rng.randrange(999), rng.randrange(999)) for n in range(40)
    }
    rows = [
        (["T00", "T74", "T70", "T04"], square_coords, 2, 1),
        (
            [
                "T70",
                None,
                "Hermit",
                "T70",
                "Twin",
                "Elsewhere",
                "t00",
                "T00",
                "Same Spot",
            ],
            incomplete_coords,
            0,
            3,
        ),
        (["T00", "T70"], square_coords, 0, 2),
        (["T00", "T70", "T04"], square_coords, None, 1),
        (["T00"], square_coords, -1, 0),
        (["T00", "Twin", "Far Bank"], None, 0, 0),
        ([], {}, None, None),
        (None, {"T00": (5, 5)}, 2**31 - 1, 2**31 - 1),
        (list(random_coords), random_coords, 39, 0),
        (rng.sample(list(_LATTICE), 30), _LATTICE, 4, 17),
    ]
    return [(BIG_ID + index, *row) for index, row in enumerate(rows)]


def height_grids():
    rng = random.Random(10)
    rows = [
        (0, 0, [[10, 20, 15], [21, 30, 14], [7, 16, 32]]),
        (2, 1, [[1, None, 3], None, [4, 4, 4, 9], [], [None, -5], [2]]),
        (0, 0, [[5, None], [None, 8]]),
        (0, 0, [[-(2**31), 2**31 - 1]]),
        (0, 1, [[7, 7, 7], [7, 7, 7]]),
        (0, 0, [list(range(70))]),
        (3, 3, [[rng.randrange(40) for _ in range(9)] for _ in range(8)]),
        (0, 1, [[1, None]]),
        (None, 0, [[1, 2]]),
        (-1, 0, [[1, 2]]),
        (0, 0, [[], None]),
        (0, 0, []),
        (0, 0, None),
    ]
    return [(BIG_ID + index, *row) for index, row in enumerate(rows)]


def work_plans():
    def make_plan(days, *fractions, start=EPOCH):
        return (
            start,
            start + timedelta(days=days),
            [(f"task {n}", fraction) for n, fraction in enumerate(fractions)],
        )

    rows = [
        make_plan(48, 0.15, 0.55, 0.25, 0.07, 0.03),
        make_plan(2.9, 0.2, 0.2, 0.2, 0.2, 0.2),
        make_plan(14, 0.5, 0.0, 0.5, start=datetime(2024, 1, 1)),
        make_plan(300, *[1 / 7] * 7, start=datetime(1969, 7, 1, 12, 0, 0, 1)),
        make_plan(0, 1.0),
        make_plan(10, 1.0, 1.0, 0.0),
        make_plan(400, *[0.004] * 300),
        make_plan(10, 0.0, 0.0),
        make_plan(10, 0.5, NAN),
        make_plan(10, 0.5, None),
        make_plan(10, 50.0, -0.5),
        make_plan(-1, 1.0),
        make_plan(10),
        (EPOCH, EPOCH + timedelta(days=9), [None, (None, 0.5), ("two\nlines", 0.5)]),
        (None, EPOCH, [("task", 1.0)]),
        (EPOCH, None, None),
    ]
    return [(BIG_ID + index, *row) for index, row in enumerate(rows)]
