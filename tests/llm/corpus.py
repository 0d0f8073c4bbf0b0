"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from evenkeel.workspace import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "size",
    "part",
    "runs",
    "_work_0",
    "matches",
    "Fingerprint",
    "a.b",
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ung keit ei ch ver ge lich ü ß pf au".split(),
    "fr": "eau é oi que ment è aux ou elle ier ç la".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls, empty and long texts, duplicates, and an ID with two texts."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ÉÀ   😀\x00 x\x0by\x1cz",
        "x" * 70_000,
        prose(-1, 30_000),
    ]
    rows = [(first_id + n, text, "en", "odd") for n, text in enumerate(texts)]
    return [
        *rows,
        (None, prose(-2, 40), "en", "odd"),
        (None, None, None, None),
        (-5, prose(-3, 40), None, None),
        *[(first_id + 50, prose(-4, 40), "en", "odd")] * 3,
        (first_id + 50, prose(-5, 40), "en", "odd"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a documents DataFrame with three partitions. Rows may omit both lang and source."""
    padded_rows = [
        (*row, "en", "web")[:4] if len(row) == 2 else tuple(row) for row in rows
    ]
    extra_columns = CONFLICTING_COLUMN_NAMES if add_conflicting_columns else ()
    schema = ", ".join([SCHEMA, *(f"`{name}` string" for name in extra_columns)])
    return create_small_dataframe(
        spark, [(*row, *extra_columns) for row in padded_rows], schema
    ).repartition(3)


def write_corpus(
    folder: Path, docs: Sequence, labels: Sequence = (), benchmark_items: Sequence = ()
) -> str:
    tables = {
        "documents": (
            docs,
            {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"},
        ),
        "labels": (labels, {"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
        "benchmark": (benchmark_items, {"item_id": "int64", "text": "string"}),
    }
    for name, (rows, column_types) in tables.items():
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_corpus(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def with_insults(seed: int, words: int) -> str:
    """Generate synthetic text with a few placeholder insults inserted at random positions."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 40):
        tokens.insert(
            rng.randrange(words), rng.choice(["dolt", "oaf", "NITWIT!", "dunce,"])
        )
    return " ".join(tokens)
