"""Small raw tables of edge-case values. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import datetime, timedelta

from evenkeel.sources import tables

SHARED_STUDENT_ID = 7
ACCENTED = "\xc9tudes Romanes"
DECOMPOSED = "E\N{COMBINING ACUTE ACCENT}tudes Romanes"
BOM = "\N{BYTE ORDER MARK}"

NUMERIC_STRINGS = [
    "3.40",
    "03.4",
    "3.4",
    "-0",
    "0",
    "-1.50",
    "+4",
    ".5",
    "3.",
    "1e3",
    "3,5",
    " 3",
    "3\n",
    "",
    "NaN",
    "4d",
    "\N{ARABIC-INDIC DIGIT THREE}",
    None,
    None,
]
TIMESTAMP_STRINGS = [
    "2024-09-08",
    "2024-09-08 00:30:00",
    "2024-09-08T00:30:00",
    "2024-09-15",
    "2024-09-16",
    "2024-12-30",
    "2025-01-05 23:59:59",
    "2025-02-28",
    "2025-03-03",
    "1970-01-01 00:00:01",
    "2035-06-13T16:25:48",
    "0024-09-08",
    "1582-10-10",
    "2025-02-30",
    "2024-09-08 24:00:00",
    "2024-09-08 10:00",
    "2024-9-8",
    "2024-09-08\n",
    "0000-01-01",
    "10:30",
    "2024",
    "",
    None,
]
REMARKS = [
    None,
    None,
    None,
    "",
    " padded ",
    "a,b",
    'say "so"',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "end\r",
    "N/A",
    "null",
    "#first",
    "\N{WEARY FACE}",
    "\t",
    'x,"y"\n' * 3000,
]
STRESS_LEVELS = [
    0.0,
    -0.0,
    1.5,
    3.0,
    4.0,
    4.0,
    4.5,
    5.0,
    6.1,
    7.0,
    7.0,
    8.0,
    9.9,
    10.0,
    -1.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]


def make_responses() -> list[dict]:
    rng = random.Random(1)

    def random_timestamp() -> datetime | None:
        start = rng.choice(
            [
                datetime(2024, 9, 8),
                datetime(2024, 12, 31, 23),
                datetime(2025, 2, 28, 22),
                datetime(2025, 5, 1),
            ]
        )
        offset = timedelta(
            minutes=30 * rng.randrange(9), microseconds=rng.choice([0, 0, 1])
        )
        return None if rng.random() < 0.08 else start + offset

    rows = [
        {
            "record_id": rng.choice(
                [None, -5, 2**63 - 1, -(2**63), *[rng.randrange(300)] * 16]
            ),
            "student_id": rng.choice(
                [None, 2**62, *[SHARED_STUDENT_ID] * 5, *[rng.randrange(30)] * 8]
            ),
            "user_id": rng.choice([None, None, None, None, rng.randrange(200)]),
            "gender": rng.choice(
                [
                    "female",
                    "female",
                    "male",
                    "male",
                    "FEMALE",
                    "male\xa0",
                    "non-binary",
                    "",
                    " ",
                    None,
                ]
            ),
            "age": rng.choice([18, 19, 20, 24, 25, -1, 0, 2004, -(2**31), None]),
            "department": rng.choice(
                [
                    *["Engineering"] * 6,
                    "Nursing",
                    ACCENTED,
                    DECOMPOSED,
                    "Arts, Media",
                    "",
                    None,
                ]
            ),
            "class": rng.choice(["A", "a", "B", "", None]),
            "year": rng.choice([1, 1, 2, 2, 3, 10, None]),
            "course": rng.choice(
                ["ENG101", "ENG101", "ENG102", "ENG103", "ENG104", "eng101", "", None]
            ),
            "stress_level": rng.choice(STRESS_LEVELS),
            "sleep_duration": rng.choice([5.5, 6.0, 7.2, 8.0, 24.0, math.nan, None]),
            "study_hours": rng.choice([0.0, 2.25, 3.0, 4.5, 30.0, math.inf, None]),
            "fill_seconds": rng.choice(
                [None, *[rng.lognormvariate(4, 1), 100 + rng.random() / 1e6] * 4]
            ),
            "gpa": rng.choice(NUMERIC_STRINGS),
            "screen_time": rng.choice(NUMERIC_STRINGS),
            "survey_date": rng.choice(TIMESTAMP_STRINGS),
            "submit_time": rng.choice(TIMESTAMP_STRINGS),
            "received_at": random_timestamp(),
            "remarks": rng.choice(REMARKS),
        }
        for _ in range(500)
    ]
    format_variants = [{**rows[0], "gpa": gpa} for gpa in ("2.5", "02.50")]
    shifted_value_rows = [
        {"record_id": 1, "gender": "x"},
        {"record_id": 1, "department": "x"},
        {"record_id": 1, "gender": ""},
    ]
    null_level_rows = [
        {
            "student_id": 40,
            "user_id": 900,
            "course": "NEW100",
            "department": "Law",
            "gender": "undisclosed",
        }
    ]
    rows += [
        *rows[:40],
        *[rows[41]] * 60,
        *format_variants,
        *shifted_value_rows,
        *null_level_rows,
        {},
        {},
        {"user_id": 901},
    ]
    rng.shuffle(rows)
    return rows


def make_profiles() -> list[dict]:
    rng = random.Random(2)

    def random_rating(max_value: int = 5) -> int | None:
        return None if rng.random() < 0.05 else rng.randint(1, max_value)

    rows = [
        {
            "student_id": rng.choice(
                [None, SHARED_STUDENT_ID, *[rng.randrange(10, 45)] * 5]
            ),
            "age": rng.choice([19, 20, None]),
            "anxiety_score": random_rating(20),
            "sleep_quality": random_rating(),
            "study_load": random_rating(),
            "peer_pressure": 3,
            "social_support": random_rating(),
            "money_worry": random_rating(),
            "resting_pulse": rng.choice(NUMERIC_STRINGS),
            "form_version": rng.choice(["1", "1.1", "02", "2.10"]),
            "assessed_date": rng.choice(TIMESTAMP_STRINGS),
            "stress_level": random_rating(10),
        }
        for _ in range(80)
    ]
    format_variants = [{**rows[0], "resting_pulse": pulse} for pulse in ("72", "72.0")]
    return [*rows, *rows[:10], *format_variants, {}, {"student_id": 3}]


PRIMARY_CSV = (
    " Student ID ,Gender,Stress-Level,Study (Hours),Survey Date,stress level\r\n"
    "1,female,4,2,2024-09-02,9\r\n"
    "01,female,4.0,2.0,2024-09-02,9\r\n"
    "\r\n"
    '2,"say ""so"", twice",7.5,+4,2024-02-30,9\r\n'
    ',"",-0,,2024-09-02T10:00:00\r\n'
    "3, male ,0,3,,9,surplus\r\n"
    "   \r\n"
    "4"
)
SECONDARY_CSV = (
    f"{BOM}student_id,Anxiety Score,GENDER\n1,5,f\n1.0,6,f\n1,6,f\n,7,m\n9,8,m\n"
)
TYPE_INFERENCE_CSV = (
    "small,large,huge,real,flag,day,moment,mixed,blank,padded\n"
    "+1,2147483648,9223372036854775808,.5,TRUE,2024-02-29,2024-02-29,true,, 1\n"
    "-2147483648,1,1,NaN,false,2025-01-01,2025-01-01T10:00:00,1,,1\n"
    '"3",,,1.e-3\n'
)
MALFORMED_CSV = '\n\na,b\n1,2\n1\n1,2,3\n"1"x,2\n1,x"y\n"1,2",""""\n\n"cut off,2'


def make_landing_files() -> list[dict]:
    large_csv = "uid,stress_level\n" + "".join(
        f"u{n % 9},{n % 101 / 10}\n" for n in range(4500)
    )
    drops = [
        {
            "Stress_Dataset.csv": PRIMARY_CSV,
            "StressLevelDataset.csv": SECONDARY_CSV,
            "notes.txt": "see you",
        },
        {
            "Stress Dataset.csv": TYPE_INFERENCE_CSV,
            "stress_dataset.csv": PRIMARY_CSV,
            "STRESS_DATASET.csv": TYPE_INFERENCE_CSV,
            "stressleveldataset.csv": "",
        },
        {
            "\xa0Stress.(Dataset) .csv": "stress_level\n4\n4.0\n5\n\n6\n",
            "StressLevel(Dataset).csv": "Stress Level,x\n4,a\n4,b\n5,a\n",
        },
        {
            "stress_dataset.csv": large_csv,
            "stressleveldataset.csv": "UID,id\n"
            + "".join(f"u1,{n}\n" for n in range(12)),
        },
        {
            "stress_dataset.csv": "A,a,a_2,,,A - B,R\xe9ponse?\n1,2,3\n",
            "stressleveldataset.csv": f"{BOM}\r\n\r\nb\r\n",
        },
        {
            "stress_dataset.csv": "stress_level,id\n,1\n",
            "stressleveldataset.csv": "record_id,ID,Stress Level\n",
        },
        {
            "Stress_Dataset.CSV": "Stress Level\n3\nhigh\n",
            "old/stressleveldataset.csv": MALFORMED_CSV,
        },
        {
            "stress_dataset.csv": "\n\n",
            "old/header.csv": 'a,"b\n1\n1,2,3\n',
            "_hidden.csv": '""\n""\n',
            ".csv": "x",
        },
        {"notes.txt": ""},
    ]
    files = [
        (drop_id, path, content)
        for drop_id, drop in enumerate(drops)
        for path, content in drop.items()
    ]
    return [
        {
            "file_id": 100 - index,
            "drop_id": drop_id,
            "file_path": path,
            "modified_at": datetime(2024, 9, 30, 23, 30)
            + timedelta(days=31 * (index % 3)),
            "content": content,
        }
        for index, (drop_id, path, content) in enumerate(files)
    ]


def make_dashboard_sessions() -> list[dict]:
    long_text = "long\n" * 20000
    upload_csv = (
        f"{BOM}\r\n"
        'Student ID,GENDER\xa0,Stress Level,"Re\nmarks",Remarks,stress level,Study-Hours\r\n'
        '1,"NA",4.5,x,"two\r\n\r\nlines, ""quoted""",9,3\r\n'
        "\r\n"
        "None,na,#N/A N/A,x,lone\rreturn\n"
        f'3, null,"7",x,"{long_text}",1,2,surplus\n'
        ",\n"
        '""'
    )
    sessions = [
        ("upload", upload_csv),
        ("database", upload_csv),
        ("upload", None),
        ("database", None),
        ("Upload", PRIMARY_CSV),
        ("upload", PRIMARY_CSV),
        ("upload", ""),
        ("upload", "sleep duration,gender\n"),
        ("upload", "Sleep Duration\n" + "7.5\nNaN\n" * 2100),
    ]
    return [
        {
            "session_id": session_id,
            "opened_at": datetime(2025, 1, 1),
            "source_choice": source_choice,
            "content": content,
        }
        for session_id, (source_choice, content) in enumerate(sessions)
    ]


def make_dashboard_views() -> list[dict]:
    views = [
        {},
        {"genders": [], "years": [], "buckets": []},
        {"genders": ["female", "female"], "buckets": ["high", "moderate"]},
        {"departments": [ACCENTED, "Arts, Media"], "years": [10, 2]},
        {"genders": [""], "classes": ["A", None]},
        {"courses": [None]},
        {"departments": ["Alchemy"]},
        {"departments": ["Law"]},
        {
            "genders": ["male"],
            "departments": ["Nursing"],
            "classes": ["B"],
            "years": [1],
            "buckets": ["low"],
        },
    ]
    return [{"view_id": view_id, **view} for view_id, view in enumerate(views)]


def make_all_tables() -> dict[str, list[dict]]:
    return {
        tables.RESPONSES: make_responses(),
        tables.PROFILES: make_profiles(),
        tables.LANDING: make_landing_files(),
        tables.SESSIONS: make_dashboard_sessions(),
        tables.VIEWS: make_dashboard_views(),
    }
