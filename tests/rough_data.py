"""Generate small synthetic test tables with frequent invalid values, ties and boundary values."""

import random

from rinkledger.sources.schemas import SALES_SCHEMA
from tests.support import at, write_tables

TEAMS = ["HVK", "AAA", "BBB", "aaa", "ÖST", "Ｚ", "𝒜", ""]
PUBLISHERS = [
    "Alpha",
    "alpha",
    "Alpha ",
    "Beta, Inc.",
    'The "Q"',
    "Café",
    "Café",
    None,
]
SALES_AMOUNTS = [
    0.0,
    0.005,
    0.01,
    0.1,
    0.2,
    0.3,
    1.005,
    2.5,
    -0.3,
    None,
    None,
    float("nan"),
    float("inf"),
]
TIMES = [
    None,
    -31,
    -1,
    0,
    1,
    27,
    28,
    29,
    30,
    31,
    33,
    1200,
    1201,
    2400,
    2401,
    3599,
    3600,
]
LATE_TIMES = [3601, 3900, 3901, 2**31 - 1]


def generate_dirty_tables(seed):
    rng = random.Random(seed)
    games = [_random_game(rng) for _ in range(160)]
    shots = _add_duplicates(
        rng, [_random_shot(rng, shot_id, games) for shot_id in range(1500)]
    )
    return {
        "shots": shots,
        "shot_corrections": _add_duplicates(
            rng, [_random_correction(rng, i, games) for i in range(400)]
        ),
        "shot_feed": _random_feed(rng, games[:8]),
        "game_sales": _add_duplicates(rng, [_random_sale(rng) for _ in range(400)]),
        "game_sales_csv": _random_export_lines(rng),
        "buildings": _add_duplicates(
            rng, [_random_building(rng, building_id) for building_id in range(300)]
        ),
        "documents": [
            {"doc_id": doc_id, "text": _random_text(rng)} for doc_id in range(40)
        ],
    }


def write_dirty_tables(data_dir, seed):
    return write_tables(data_dir, **generate_dirty_tables(seed))


def _choose_with_outliers(rng, typical_values, outliers, share=0.1):
    return rng.choice(outliers if rng.random() < share else typical_values)


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
    return rng.sample(rows, len(rows))


def _random_game(rng):
    league = _choose_with_outliers(rng, [TEAMS], [["X1", "X2", "X3"], ["SOLO"]])
    return {
        "season": rng.choice([2018, 2021, 2022, 2022]),
        "game_id": rng.randrange(20400, 20440),
        "homeTeamCode": rng.choice(league),
        "awayTeamCode": _choose_with_outliers(rng, league, league[:1], share=0.3),
        "isPlayOffGame": _choose_with_outliers(rng, [0, 0, 1], [None, 2]),
    }


def _random_shot(rng, shot_id, games):
    return {
        **_choose_with_outliers(rng, games, games[:1], share=0.3),
        "shotID": shot_id,
        "time": _choose_with_outliers(rng, TIMES, LATE_TIMES),
        "period": _choose_with_outliers(rng, [1, 2, 3, 4], [None, 0, 2**31 - 1]),
        "team": _choose_with_outliers(
            rng, ["HOME", "AWAY"], [None, "home", "HOME ", ""]
        ),
        "location": _choose_with_outliers(
            rng, ["HOMEZONE", "AWAYZONE", "Neu. Zone"], [None, " homezone", " "]
        ),
        "event": _choose_with_outliers(
            rng, ["SHOT", "GOAL", "MISS"], [None, "goal", "BLOCK"]
        ),
        "homeTeamGoals": _choose_with_outliers(rng, [0, 0, 1, 2], [None, -1]),
        "awayTeamGoals": _choose_with_outliers(rng, [0, 0, 1, 2], [None, -1]),
        "homeTeamWon": _choose_with_outliers(rng, [1], [0, 0, None, 2], share=0.3),
        "shotType": _choose_with_outliers(
            rng, ["Wrist", "Slap", "Tip"], [None, "", "wrist ", "Déviation", "x" * 1200]
        ),
    }


def _random_correction(rng, correction_id, games):
    shot_id = _choose_with_outliers(rng, range(1600), range(10), share=0.3)
    return {
        **_random_shot(
            rng, shot_id, _choose_with_outliers(rng, [games], [[_random_game(rng)]])
        ),
        "correction_id": correction_id,
        "issued_at": at(rng.randrange(4)),
        "op": _choose_with_outliers(rng, ["UPSERT", "DELETE"], ["REVIEW", "upsert"]),
        "note": rng.choice([None, "", "two\nlines"]),
    }


def _random_feed(rng, games):
    messages = []
    for msg_id in range(500):
        if messages and rng.random() < 0.2:
            payload = rng.choice(messages)
        else:
            offset_seconds = 300 * rng.randrange(40) + rng.choice(
                [0, 0, 0.000001, 1, 150.5]
            )
            payload = {
                **_random_shot(rng, rng.randrange(250), games),
                "shot_at": _choose_with_outliers(rng, [at(offset_seconds)], [None]),
            }
        event_time = payload["shot_at"] or at(0)
        delay = at(rng.choice([-5, 1, 600, 600.000001, 90_000])) - at(0)
        messages.append(
            {**payload, "msg_id": msg_id, "received_at": event_time + delay}
        )
    return messages


def _random_sale(rng):
    return {
        "Name": _choose_with_outliers(
            rng, [f"Title {number}" for number in range(80)], [None, "A, B", 'Say "hi"']
        ),
        "Platform": _choose_with_outliers(rng, ["Box", "Box 2"], [None, "box"]),
        "Year": _choose_with_outliers(rng, range(1999, 2012), [None, 1900]),
        "Genre": _choose_with_outliers(
            rng, ["Sports", "Puzzle"], [None, "back\\slash"]
        ),
        "Publisher": _choose_with_outliers(rng, PUBLISHERS[:-1], PUBLISHERS),
        **{
            name: rng.choice(SALES_AMOUNTS)
            for name, dtype in SALES_SCHEMA.items()
            if dtype == "double"
        },
    }


def _random_export_lines(rng):
    def format_csv_field(value):
        text = "" if value is None else str(value)
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    layouts = [
        list(SALES_SCHEMA),
        [*reversed(SALES_SCHEMA), "Score"],
        ["Publisher", "Year", "EU_Sales"],
        list(SALES_SCHEMA),
    ]
    headers = [
        ",".join(format_csv_field(rng.choice([name, name.upper()])) for name in layout)
        for layout in layouts
    ]
    lines = list(enumerate(headers))
    for _ in range(400):
        file_id, sale = rng.randrange(len(layouts) - 1), _random_sale(rng)
        sale["Year"] = _choose_with_outliers(
            rng,
            [sale["Year"]],
            ["2006.0", " 2006 ", "2006.5", "N/A", "2e3", "9" * 12],
            0.3,
        )
        sale["EU_Sales"] = _choose_with_outliers(
            rng,
            [sale["EU_Sales"]],
            ["0,4", " .5 ", "+1.", "1e2", "0.0049999", "-"],
            0.3,
        )
        line = ",".join(format_csv_field(sale.get(name)) for name in layouts[file_id])
        malformed_lines = [
            "",
            headers[file_id],
            line[: len(line) // 2],
            line + ",extra",
            line + '"',
            ' "a"' + line,
        ]
        lines.append(
            (file_id, _choose_with_outliers(rng, [line], malformed_lines, share=0.2))
        )
    return [
        {"line_id": line_id, "file_id": file_id, "line": line}
        for line_id, (file_id, line) in enumerate(lines)
    ]


def _random_building(rng, building_id):
    east, north = rng.choice([(50, 50), (300, 80), (120, 700), (500, 400)])
    outlier_coords = [
        (0.0, 0.0),
        (0.0, 5.0),
        (None, 5.0),
        (float("nan"), 1.0),
        (1.0, float("-inf")),
        (2000.0, -900.0),
    ]
    east, north = _choose_with_outliers(
        rng, [(rng.gauss(east, 20), rng.gauss(north, 20))], outlier_coords
    )
    return {"building_id": building_id, "east_km": east, "north_km": north}


def _random_text(rng):
    tokens = [
        "the",
        "The",
        "THE",
        "été",
        "Éte",
        "straße",
        "a1b",
        "don't",
        "雪",
        "𝒜𝒜",
        "_",
        "42",
        "\n",
    ]
    return _choose_with_outliers(
        rng, [" ".join(rng.choices(tokens, k=rng.randrange(30)))], [None, "", "?!"]
    )
