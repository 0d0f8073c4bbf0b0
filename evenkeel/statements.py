"""Load the DuckDB reference queries that define job outputs independently of the Spark code.

Each query lives in the ``sql`` folder next to its job and reads the raw tables by name. The tests
compare each job against its query, if it has one. ``{{name}}`` includes the file ``name.sql`` from
the library's own ``sql`` folder, which holds definitions shared by several queries;
``{{name(column)}}`` also substitutes a column for ``$1`` in that file.
"""

import re
from importlib.resources import files
from types import ModuleType


def _expand_includes(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        included_sql = (files(__package__) / "sql" / f"{match[1]}.sql").read_text(
            "utf-8"
        )
        return _expand_includes(included_sql.replace("$1", match[2] or ""))

    return re.sub(r"\{\{(\w+)(?:\((\w+)\))?\}\}", expand_match, sql)


def load_sql(package: ModuleType, name: str) -> str:
    """Return the SQL for the job ``name`` in ``package``, with all includes expanded."""
    return _expand_includes((files(package) / "sql" / f"{name}.sql").read_text("utf-8"))
