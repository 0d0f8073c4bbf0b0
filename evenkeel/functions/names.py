"""Rules for normalizing headers and file names to the names that the jobs expect.

Each rule has two implementations: one on Python strings, for a DataFrame's column names, and one
as a column expression, for headers stored as data.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    btrim,
    concat_ws,
    lit,
    lower,
    sequence,
    size,
    transform,
    translate,
    when,
)

from evenkeel.functions.columns import named

# All Unicode whitespace characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: str | Column) -> Column:
    return btrim(named(text), lit(WHITE_SPACE))


@dataclass(frozen=True)
class NameNormalizer:
    """Trim and lowercase a name, replace ``separators`` with underscores and remove ``dropped``."""

    separators: str
    dropped: str = ""

    def of_text(self, header: str) -> str:
        translation = str.maketrans(
            self.separators, "_" * len(self.separators), self.dropped
        )
        return header.strip(WHITE_SPACE).lower().translate(translation)

    def of_column(self, header: str | Column) -> Column:
        lowercased = lower(trim_white_space(header))
        return translate(
            lowercased, self.separators + self.dropped, "_" * len(self.separators)
        )

    def of_array(self, headers: str | Column) -> Column:
        return transform(named(headers), lambda header: self.of_column(header))


# The standard normalizer is for delivered files; the light one is for dashboard uploads.
STANDARD_NORMALIZER = NameNormalizer(separators=" -/.", dropped="()")
LIGHT_NORMALIZER = NameNormalizer(separators=" ")


def unique_names(names: Iterable[str]) -> list[str]:
    """Make names unique by giving each duplicate the first unused suffix of ``_2``, ``_3``, ..."""
    seen: dict[str, None] = {}
    for name in names:
        candidates = (f"{name}_{suffix}" for suffix in count(2))
        unique_name = (
            name if name not in seen else next(c for c in candidates if c not in seen)
        )
        seen[unique_name] = None
    return list(seen)


def unique_names_array(names: Column) -> Column:
    """Apply the ``unique_names`` rule to an array column."""

    def append_unique(seen: Column, name: Column) -> Column:
        suffixes = sequence(lit(2), size(seen) + 1)
        candidates = transform(
            suffixes, lambda n: concat_ws("_", name, n.cast("string"))
        )
        suffixed_name = when(
            array_contains(seen, name), array_except(candidates, seen)[0]
        )
        return array_append(seen, suffixed_name.otherwise(name))

    return aggregate(names, array().cast("array<string>"), append_unique)
