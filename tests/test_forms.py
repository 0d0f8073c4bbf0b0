"""Tests for form export jobs against per-file reference implementations using Python's ``csv``."""

import math
import re
from decimal import Decimal

import pytest

from evenkeel import plans, quality
from evenkeel.plans.forms import NUMBER_COLUMNS, TEXT_COLUMNS
from evenkeel.quality.serving import dry_run
from evenkeel.sources import tables
from tests import plain_csv
from tests.support import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_rows,
    write_data_dir,
)

FORMS = [
    "",
    "Only,A Header\n",
    "Who,How stressed?,Again,Note\n1,03.0,5,a\n1,3,5,a\n1,3,5.0,a\n1,3,5,a,surplus\n2,high\n3,9\n",
    f"(),{'é' * 40}a,{'É' * 40}b,Nul\n+4,TRUE,2025-02-28,\x00\n5,false,2025-02-28T10:00:00,x\n",
    '"Say ""hi""",N,M\n2147483647,2147483648,9223372036854775808\n',
]
CONFIRMED_MAPPINGS = [
    (2, 1, "gender"),
    (2, 1, "student_id"),
    (2, 3, "stress_level"),
    (2, 2, "stress_level"),
    (2, 4, "course"),
    (2, 4, None),
    (2, 5, "class"),
    (0, 1, "year"),
]


@pytest.fixture(params=["sample", "awkward", "empty"])
def forms_dir(request, tmp_path):
    if request.param != "awkward":
        return request.getfixturevalue(f"{request.param}_dir")
    request.getfixturevalue("strained")
    columns = ("confirmation_id", "file_id", "position", "confirmed_name")
    rows_by_table = {
        tables.FORMS: [{"file_id": n, "content": text} for n, text in enumerate(FORMS)],
        tables.CONFIRMATIONS: [
            dict(zip(columns, (n, *row))) for n, row in enumerate(CONFIRMED_MAPPINGS)
        ],
    }
    return write_data_dir(tmp_path, rows_by_table)


def reference_curation(file, confirmations):
    header, records = plain_csv.parse(file["content"])
    latest_names = {
        c["position"] - 1: c["confirmed_name"]
        for c in confirmations
        if c["file_id"] == file["file_id"]
    }
    index_by_name = {latest_names.get(i): i for i in reversed(range(len(header)))}
    numeric_indices = {index_by_name.get(name) for name in NUMBER_COLUMNS}

    def parse_cell(i, cell):
        return (
            Decimal(cell)
            if i in numeric_indices and plain_csv.parse_number(cell) is not None
            else cell
        )

    rows = []
    for record in {
        tuple(parse_cell(i, cell) for i, cell in enumerate(record))
        for record in records
    }:
        cells = {name: record[i] for name, i in index_by_name.items()}
        numbers = [
            float(c) if isinstance(c := cells.get(n), Decimal) else None
            for n in NUMBER_COLUMNS
        ]
        rows.append((file["file_id"], *map(cells.get, TEXT_COLUMNS), *numbers))
    levels = sorted(row[-3] for row in rows if row[-3] is not None)
    for row in rows:
        if row[-3] is None:
            yield *row, None
        else:
            cuts = [
                levels[math.ceil(len(levels) * percentile / 100) - 1]
                for percentile in (33, 66)
            ]
            yield *row, ("low", "moderate", "high")[sum(row[-3] > cut for cut in cuts)]


def reference_column_profiles(file):
    def make_integer_check(bits):
        return (
            lambda cell: re.fullmatch("-?[0-9]+", cell)
            and -(2**bits) <= int(cell) < 2**bits
        )

    type_checks = {
        "integer": make_integer_check(31),
        "bigint": make_integer_check(63),
        "double precision": lambda cell: plain_csv.parse_number(cell) is not None,
        "boolean": lambda cell: cell.lower() in ("true", "false"),
        "date": lambda cell: len(cell) == 10 and plain_csv.moment(cell),
        "timestamp": plain_csv.moment,
    }
    header, records = plain_csv.parse(file["content"])
    names = [
        plain_csv.standard(field).encode()[:63].decode(errors="ignore")
        for field in header
    ]
    for i, name in enumerate(names):
        cells = [record[i] for record in records if record[i] is not None]
        sql_type = next(
            (
                sql_type
                for sql_type, check in type_checks.items()
                if cells and all(map(check, cells))
            ),
            "text",
        )
        problems = {
            "empty_name": not name,
            "name_clash": name in names[:i],
            "nul_character": "\x00" in "".join([name, *cells]),
        }
        yield file["file_id"], i + 1, name, sql_type, next(
            filter(problems.get, problems), None
        )


def test_curate_confirmed_forms(spark, forms_dir):
    confirmations = sorted(
        read_rows(forms_dir, tables.CONFIRMATIONS),
        key=lambda row: row["confirmation_id"],
    )
    expected = [
        row
        for file in read_rows(forms_dir, tables.FORMS)
        for row in reference_curation(file, confirmations)
    ]
    assert_same_rows(plans.curate_confirmed_forms(spark, forms_dir), expected)


def test_postgres_load_dry_run(spark, forms_dir):
    expected = [
        row
        for file in read_rows(forms_dir, tables.FORMS)
        for row in reference_column_profiles(file)
    ]
    assert_same_rows(quality.postgres_load_dry_run(spark, forms_dir), expected)


def test_dry_run_generates_ddl_only_for_valid_files(spark, tmp_path):
    forms_df = create_dataframe(
        spark, tables.FORMS, [{"file_id": n, "content": FORMS[n]} for n in (0, 3, 4)]
    )
    columns_ddl = '"say_""hi""" integer, "n" bigint, "m" double precision'
    statements_df = dry_run(forms_df, str(tmp_path))["statements"]
    assert collect_rows(statements_df) == [
        (4, f'CREATE TABLE IF NOT EXISTS "form_4" ({columns_ddl})')
    ]
