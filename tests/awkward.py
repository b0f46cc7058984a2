"""Small test tables with many edge cases. All data, including the corrupted text, is synthetic."""

import random

from slatewise.functions.events import INTERACTIONS
from slatewise.schemas import AD_CLICK_LOG, EVENT_KEY, SESSION_LOG_SCHEMA
from tests.helpers import CLICKOUT, make_event

ITEMS = [0, *range(5, 34), 120, 700_000_000_001, 10**18 - 1]
ACTIONS = (
    [CLICKOUT] * 6
    + [*INTERACTIONS] * 2
    + ["filter selection", "change of sort order", "search for poi"]
)
CITIES = [
    "Porto, Portugal",
    "Nowhere",
    ' Ås "on sea" ,  Øy ',
    "A, B, Portugal",
    "",
    "Tab\t,\tland",
    "😀, Ｚ",
    "Back\\, x\\",
]
USERS = [
    "shared",
    "shared",
    "shared",
    "ann",
    " pad ",
    "",
    'q"u,ote',
    "Ｚ",
    "😀",
    "007",
    "7",
]
FILTERS = [None] * 6 + [
    "",
    "|",
    "2 Nights|3 Nights",
    "12 Nights|Sort By Price",
    "Sort by Price||2 Nights",
    "Breakfast Included|Sort By Popularity|Breakfast Included",
]
TAGS = [
    "1 Star",
    "3 Star",
    "5 Star",
    "Up to 3 Star",
    "Good Rating",
    "Very Good Rating",
    "Excellent Rating",
    "Satisfactory Rating",
    "Beach",
    "beach",
    "Beach ",
    "Bed & Breakfast",
    "Shower",
    "Fridge",
    "Car Park",
    "",
    'The "Quiet" Wing',
    "5 min. to Tram, or less",
    "Café",
    "`tick`",
    "😀",
    "Ｚ",
    "back\\slash",
]
TEXTS = [
    "Heist",
    " lead",
    "trail ",
    "tab\there",
    'say "hi"',
    '"',
    "back\\",
    "é ñ",
    "żółć",
    "😀",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "NA",
    "null",
    "",
    " ",
    None,
]
MALFORMED_LISTS = [
    None,
    "",
    "5|6|",
    "5|n/a",
    "5||6",
    "5|6\n",
    "٥|٦",
    "-5|6",
    "1" * 19,
    "|".join(["5"] * 26),
]


def _generate_clickout_columns(
    rng: random.Random, previous_clickout: dict | None
) -> dict:
    items = rng.choices(ITEMS, k=rng.choice([1, 2, 3, 4, 6, 25]))
    impressions = "|".join(map(str, items))
    if previous_clickout and previous_clickout["impressions"] and rng.random() < 0.3:
        impressions = previous_clickout["impressions"]
    shown_ids = impressions.split("|")
    prices = "|".join(
        str(rng.choice([0, 40, 50, 50, 60, rng.randrange(200), 999_999_999]))
        for _ in shown_ids
    )
    reference = rng.choice(
        [rng.choice(shown_ids)] * 12
        + [None] * 4
        + ["0" + shown_ids[0], "12", "4", "unknown", ""]
    )
    if rng.random() < 0.1:
        impressions = rng.choice(MALFORMED_LISTS)
    if rng.random() < 0.1:
        prices = rng.choice([*MALFORMED_LISTS, prices + "|1", "1234567890"])
    return {"reference": reference, "impressions": impressions, "prices": prices}


def _generate_log(
    rng: random.Random,
    session_lengths: dict[str, int],
    start_ts: int,
    span_seconds: int,
) -> list[dict]:
    rows = []
    for session_id, length in session_lengths.items():
        user_id = rng.choice(USERS)
        timestamp = start_ts + rng.randrange(span_seconds)
        step = 0
        previous_clickout = None
        location = {
            "platform": rng.choice(["NA", "PT", "pt", f"X{start_ts % 7}"]),
            "city": rng.choice(CITIES),
        }
        for _ in range(length):
            timestamp += rng.choice([0, 0, 1, 5, 40, -3, 9_000])
            step = 1 if rng.random() < 0.05 else step + 1
            action = rng.choice(ACTIONS)
            if action == CLICKOUT:
                columns = previous_clickout = _generate_clickout_columns(
                    rng, previous_clickout
                )
            else:
                previous_reference = rows[-1]["reference"] if rows else None
                columns = {
                    "reference": rng.choice(
                        [*ITEMS, previous_reference, None, "unknown", "5 "]
                    )
                }
                columns |= (
                    {"impressions": "5|6", "prices": "1|2"}
                    if rng.random() < 0.03
                    else {}
                )
            rows.append(
                make_event(
                    step,
                    action,
                    user_id=user_id if rng.random() < 0.9 else "guest",
                    session_id=session_id,
                    timestamp=timestamp,
                    device=rng.choice(["desktop", "mobile"]),
                    current_filters=rng.choice(FILTERS),
                    **location,
                    **columns,
                )
            )
    return list({tuple(row[name] for name in EVENT_KEY): row for row in rows}.values())


def _add_duplicates(
    rng: random.Random, rows: list[dict], hot_row: dict, n_copies: int
) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [hot_row] * n_copies
    rng.shuffle(rows)
    return rows


def _generate_export_lines() -> list[dict]:
    valid_line = 'u,007,12,1,clickout item,5,NA,"Porto, Portugal",mobile,,5|6,1|2'
    lines = [
        ",".join(SESSION_LOG_SCHEMA.names),
        valid_line,
        valid_line,
        '"u"," s ","0012","1",a,"say ""hi"", \\",NA,c\\,d,"","""",',
        "u,s,1,1,a," + '"' + 'long, ""text"" ' * 3_000 + '",p,c,d,,,',
        "#u,s,9223372036854775807,2147483647,a,,p,c,d,,,",
        "",
        valid_line[:40],
        valid_line + ",extra",
        *[
            valid_line.replace(",12,", f",{timestamp},")
            for timestamp in ("+12", "-1", "1.0", " 12", "", "١٢")
        ],
        valid_line.replace(",12,1,", ",9223372036854775808,1,"),
        valid_line.replace(",12,1,", ",12,2147483648,"),
        valid_line.replace("u,", '"",', 1),
        valid_line.replace("mobile", 'mo"bile'),
        valid_line.replace('Portugal"', 'Portugal" '),
    ]
    return [
        {"file_name": "a.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_submissions(rng: random.Random, clickouts: list[dict]) -> list[dict]:
    rows = []
    for row in rng.choices(clickouts, k=250):
        ids = (row["impressions"] or "").split("|")
        rng.shuffle(ids)
        text = rng.choice(
            [" ".join(ids)] * 5
            + [" " + "  ".join(ids), "nan " + " ".join(ids), "", None]
        )
        key = {name: None if rng.random() < 0.03 else row[name] for name in EVENT_KEY}
        rows.append(
            {
                "file_name": rng.choice(["a.csv", "b/c=d.csv", ""]),
                **key,
                "item_recommendations": text,
            }
        )
    return rows


def _generate_scores(rng: random.Random, clickouts: list[dict]) -> list[dict]:
    edge_scores = [None, float("nan"), float("inf"), -0.1, 1.5, 0.0, 0.5, 0.7, 1.0]
    return [
        {name: row[name] for name in EVENT_KEY}
        | {
            "item_id": item,
            "score": rng.choice([rng.choice(edge_scores), rng.random()]),
        }
        for row in rng.choices(clickouts, k=80)
        for item in rng.choices(ITEMS, k=rng.choice([1, 30]))
    ]


def _generate_ad_clicks(rng: random.Random) -> list[dict]:
    values = [
        None,
        "nan",
        "-1",
        "-1",
        "-00",
        "-007",
        " -1",
        "-1\n",
        "-",
        "A",
        "a",
        "a ",
        "",
        "😀",
        "Ｚ",
    ]
    string_columns = [
        field.name for field in AD_CLICK_LOG if field.dataType.typeName() == "string"
    ]
    return [
        {name: rng.choice(values) for name in string_columns}
        | {
            "sale": 0,
            "click_timestamp": rng.randrange(12),
            "product_gender": "X",
            "product_category_7": None,
        }
        for _ in range(60)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables. The training log is skewed towards one session, one user and one duplicated row."""
    rng = random.Random(seed)
    lengths = [1, 2, 3, 8, 15]
    regular_sessions = {f"{n:03}": rng.choice(lengths) for n in range(50)}
    train = _generate_log(
        rng, {"robot": 300, "": 5} | regular_sessions, 1_708_700_000, 900_000
    )
    train += [
        make_event(-4, timestamp=-90_000, session_id="early"),
        make_event(2**31 - 1, timestamp=0, session_id="early"),
    ]
    test = _generate_log(
        rng,
        {"robot": 60} | {f"{n:03}": rng.choice(lengths) for n in range(45, 80)},
        1_709_500_001,
        200_000,
    )
    clickouts = [row for row in train if row["action_type"] == CLICKOUT]
    test += rng.sample(clickouts, 5)
    masked_clickouts = [
        row
        for row in test
        if row["action_type"] == CLICKOUT and row["reference"] is None
    ]
    clicks = [row for row in clickouts if row["reference"] and row["impressions"]]
    valid_click = next(
        row for row in clicks if row["impressions"].startswith(row["reference"])
    )
    ratings = [None, float("nan"), float("inf"), *[0.5, 2.0, 3.5, 4.0, 5.0] * 4]
    return {
        "train_log": _add_duplicates(rng, train, valid_click, 150),
        "test_log": _add_duplicates(rng, test, masked_clickouts[0], 10),
        "log_csv_lines": _generate_export_lines(),
        "item_metadata": [
            {
                "item_id": item,
                "properties": rng.choice(
                    [None, *["|".join(rng.choices(TAGS, k=rng.randrange(9)))] * 9]
                ),
            }
            for item in [*ITEMS[3:], 4, 999, -1]
        ],
        "platform_zones": [
            {"platform": "NA", "country": "North", "utc_offset_hours": -3.5},
            {"platform": "PT", "country": None, "utc_offset_hours": None},
        ],
        "submissions": _generate_submissions(rng, clickouts + masked_clickouts),
        "model_scores": _generate_scores(rng, clickouts + masked_clickouts),
        "movie_ratings": [
            {
                "user_id": rng.randrange(-1, 12),
                "movie_id": int(rng.expovariate(0.2)),
                "rating": rng.choice(ratings),
            }
            for _ in range(500)
        ],
        "movie_genres": [
            {"movie_id": rng.randrange(2, 40), "genre": rng.choice(TEXTS)}
            for _ in range(90)
        ],
        "movie_actors": [
            {
                "movie_id": rng.randrange(1, 40),
                "actor_id": rng.choice(TEXTS),
                "ranking": rng.choice([1, 2, None]),
            }
            for _ in range(90)
        ],
        "ad_click_log": _generate_ad_clicks(rng),
    }
