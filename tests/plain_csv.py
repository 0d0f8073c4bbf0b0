"""Reference implementations of the Spark CSV jobs, run per file with Python's ``csv`` module."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

from evenkeel.config import (
    FACETS,
    JOIN_KEYS,
    MEAN_ALIASES,
    PRIMARY_FILE,
    REQUIRED_FILES,
    SECONDARY_FILE,
)

csv.field_size_limit(10**7)

BOM = "\N{BYTE ORDER MARK}"
BARE_CR_PLACEHOLDER = "\N{SYMBOL FOR CARRIAGE RETURN}"


def parse(content: str) -> tuple[list[str], list[list]]:
    """Return the header and records padded or truncated to its width. Empty cells become None."""
    text = re.sub(r"\r(?!\n)", BARE_CR_PLACEHOLDER, content.removeprefix(BOM))
    rows = [
        [f.replace(BARE_CR_PLACEHOLDER, "\r") for f in row]
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]
    header = rows[0] if rows else []
    return (
        header,
        [
            [cell or None for cell in (row + [""] * len(header))[: len(header)]]
            for row in rows[1:]
        ],
    )


def standard(header: str) -> str:
    return re.sub(r"[()]", "", re.sub(r"[ \-/.]", "_", header.strip().lower()))


def light(header: str) -> str:
    return header.strip().lower().replace(" ", "_")


def parse_records(content: str, normalize_name) -> tuple[list[str], list[dict]]:
    header, records = parse(content)
    names = [normalize_name(field) for field in header]
    return names, [
        {name: record[names.index(name)] for name in names} for record in records
    ]


def parse_number(cell: str | None) -> float | None:
    return float(cell) if cell and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell) else None


def moment(cell: str | None) -> datetime | None:
    if cell and re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?", cell, re.ASCII
    ):
        try:
            return datetime.fromisoformat(cell)
        except ValueError:
            return None
    return None


def mean(values) -> float | None:
    finite_values = [
        value for value in values if value is not None and math.isfinite(value)
    ]
    return math.fsum(finite_values) / len(finite_values) if finite_values else None


def filter_top_level_csvs(files: list[dict]) -> list[dict]:
    return [
        f
        for f in files
        if "/" not in f["file_path"] and f["file_path"].endswith(".csv")
    ]


def find_files_by_name(files: list[dict], name: str) -> list[dict]:
    return sorted(
        (f for f in files if f["file_path"].lower() == name),
        key=lambda f: f["file_path"],
    )


def group_by_drop(files: list[dict]) -> dict[int, list[dict]]:
    drops = defaultdict(list)
    for file in files:
        drops[file["drop_id"]].append(file)
    return drops


def csv_infer_schema(files):
    def is_integer(cell, bits):
        return re.fullmatch(r"[+-]?[0-9]+", cell) and -(2**bits) <= int(cell) < 2**bits

    type_checks = {
        "int": lambda cell: is_integer(cell, 31),
        "bigint": lambda cell: is_integer(cell, 63),
        "double": lambda cell: re.fullmatch(
            r"NaN|[+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*([eE][+-]?[0-9]+)?", cell
        ),
        "boolean": lambda cell: cell.lower() in ("true", "false"),
        "date": lambda cell: len(cell) == 10 and moment(cell),
        "timestamp": moment,
    }
    for file in filter_top_level_csvs(files):
        header, records = parse(file["content"])
        for index, field in enumerate(header):
            cells = [record[index] for record in records if record[index] is not None]
            matching_types = [
                name
                for name, check in type_checks.items()
                if cells and all(map(check, cells))
            ]
            yield file["file_id"], index + 1, field, (*matching_types, "string")[
                0
            ], len(cells)


def csv_read_responses(files):
    for file in find_files_by_name(files, PRIMARY_FILE):
        for record_no, record in enumerate(
            parse_records(file["content"], standard)[1], start=1
        ):
            texts = [
                record.get(name) for name in ("student_id", "gender", "department")
            ]
            numbers = [
                parse_number(record.get(name)) for name in ("age", *MEAN_ALIASES)
            ]
            surveyed_at = moment(record.get("survey_date"))
            yield file[
                "file_id"
            ], record_no, *texts, *numbers, surveyed_at and surveyed_at.date()


def _count_fields(line: str) -> int | None:
    """Return the number of fields, or None if the line has malformed quoting."""
    state, field_count = "start", 1
    for character in line:
        if character == '"':
            state = {"start": "inside", "inside": "closed", "closed": "inside"}.get(
                state
            )
        elif state != "inside":
            field_count += character == ","
            state = (
                "start" if character == "," else None if state == "closed" else "plain"
            )
        if state is None:
            return None
    return None if state == "inside" else field_count


def csv_quarantine_lines(files):
    for file in (f for f in files if f["file_path"].endswith(".csv")):
        text = file["content"].removeprefix(BOM).replace("\r\n", "\n")
        lines = [
            (line_no, line)
            for line_no, line in enumerate(text.split("\n"), start=1)
            if line
        ]
        expected = _count_fields(lines[0][1]) if lines else None
        for line_no, line in lines if expected else lines[:1]:
            actual = _count_fields(line)
            if actual is None:
                yield file["file_id"], line_no, "quoting", None, None, line
            elif actual != expected:
                yield (
                    file["file_id"],
                    line_no,
                    "too_few" if actual < expected else "too_many",
                    expected,
                    actual,
                    line,
                )


def normalize_headers(files):
    for file in filter_top_level_csvs(files):
        used_names = []
        for position, field in enumerate(parse(file["content"])[0], start=1):
            name, suffix = standard(field), 2
            while name in used_names:
                name = f"{standard(field)}_{suffix}"
                suffix = suffix + 1
            used_names.append(name)
            yield file["file_id"], position, field, name


def discover_join_keys(files):
    for drop_id, drop_files in group_by_drop(files).items():
        if all(find_files_by_name(drop_files, name) for name in REQUIRED_FILES):
            left, right = (
                set(
                    parse_records(
                        find_files_by_name(drop_files, name)[0]["content"], standard
                    )[0]
                )
                for name in REQUIRED_FILES
            )
            shared_keys = [key for key in JOIN_KEYS if key in left & right]
            join_key = shared_keys[0] if shared_keys else None
            mode = {None: "passthrough", "stress_level": "measure"}.get(join_key, "id")
            yield drop_id, join_key, mode, shared_keys, (
                sorted(left & right - {join_key}) if join_key else []
            )


def header_drift_report(files):
    for file_key in REQUIRED_FILES:
        headers = [
            (file, parse(file["content"])[0])
            for file in find_files_by_name(files, file_key)
        ]
        fields = {field for _, header in headers for field in header}
        for name in set(map(standard, fields)):
            modified_times = [
                file["modified_at"]
                for file, header in headers
                if name in map(standard, header)
            ]
            spellings = sorted(field for field in fields if standard(field) == name)
            yield (
                file_key,
                name,
                len(modified_times),
                len(headers) - len(modified_times),
                spellings,
                min(modified_times),
                max(modified_times),
            )


def bucket_each_file(files):
    for file in find_files_by_name(files, PRIMARY_FILE):
        names, records = parse_records(file["content"], standard)
        values = [
            parse_number(r["stress_level"])
            for r in records
            if r.get("stress_level") is not None
        ]
        if not values or None in values:
            status = (
                "no_column"
                if "stress_level" not in names
                else "not_numeric" if values else "no_values"
            )
            yield file["file_id"], status, *[None] * 5
            continue
        low, high = (
            sorted(values)[-(-len(values) * percent // 100) - 1] for percent in (33, 66)
        )
        bucket_counts = Counter((value > low) + (value > high) for value in values)
        yield file["file_id"], "bucketed", low, high, bucket_counts[0], bucket_counts[
            1
        ], bucket_counts[2]


def run_drops_to_master(files):
    def resolve_input_file(drop_files, name):
        candidates = [
            f
            for f in filter_top_level_csvs(drop_files)
            if standard(f["file_path"][:-4]) + ".csv" == name
        ]
        return min(
            candidates,
            key=lambda f: (f["file_path"].lower() != name, f["file_path"]),
            default=None,
        )

    def parse_and_deduplicate(file):
        header, records = parse(file["content"])
        names = [standard(field) for field in header]
        unique_names = list(dict.fromkeys(names))
        rows = (
            [record[names.index(name)] for name in unique_names] for record in records
        )
        return unique_names, {
            tuple(c if parse_number(c) is None else Decimal(c) for c in row)
            for row in rows
        }

    for drop_id, drop_files in group_by_drop(files).items():
        primary = resolve_input_file(drop_files, PRIMARY_FILE)
        secondary = resolve_input_file(drop_files, SECONDARY_FILE)
        if primary is None or secondary is None:
            yield drop_id, "missing_input", None, None, None, None
            continue
        (left_names, left), (right_names, right) = parse_and_deduplicate(
            primary
        ), parse_and_deduplicate(secondary)
        join_key = next(
            (key for key in JOIN_KEYS if key in left_names and key in right_names), None
        )
        master_count = len(left)
        if join_key:
            match_counts = Counter(row[right_names.index(join_key)] for row in right)
            match_counts[None] = 0
            master_count = sum(
                max(1, match_counts[row[left_names.index(join_key)]]) for row in left
            )
        yield drop_id, "built", join_key, len(left), len(right), master_count


def _get_uploads(sessions):
    return [
        (s["session_id"], s["content"]) for s in sessions if s["content"] is not None
    ]


def normalize_upload_headers(sessions):
    roles = dict.fromkeys(FACETS, "facet") | dict.fromkeys(MEAN_ALIASES, "measure")
    for session_id, content in _get_uploads(sessions):
        unassigned_roles = dict(roles)
        for position, field in enumerate(parse(content)[0], start=1):
            yield session_id, position, field, light(field), unassigned_roles.pop(
                light(field), None
            )


def dashboard_session_metrics(sessions, responses):
    database_means = [mean(row[name] for row in responses) for name in MEAN_ALIASES]
    for session in sessions:
        if session["source_choice"] == "upload" and session["content"] is not None:
            records = parse_records(session["content"], light)[1]
            means = [
                mean(parse_number(record.get(name)) for record in records)
                for name in MEAN_ALIASES
            ]
            yield session["session_id"], "upload", bool(records), len(records), *means
        else:
            yield session["session_id"], "database", bool(responses), len(
                responses
            ), *database_means
