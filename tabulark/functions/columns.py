"""Helpers for expressions over many columns, which are far cheaper to build as one SQL string."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKING_DECIMALS = 9


def quote_identifier(name: str) -> str:
    """Quote a column name so it is safe in SQL even if it contains spaces or punctuation."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Return a SQL double literal that parses back to exactly `value`."""
    return f"double('{float(value)!r}')"


def sql_string(text: str) -> str:
    """Return a SQL string literal, hex-encoded so it needs no escaping regardless of the session's parser settings."""
    return f"string(X'{text.encode().hex()}')"


def sql_sum(terms: Sequence[str]) -> str:
    """Sum SQL terms as a balanced expression tree, since a chain of hundreds would overflow the planner's stack."""
    middle = len(terms) // 2
    return (
        f"({sql_sum(terms[:middle])} + {sql_sum(terms[middle:])})"
        if middle
        else terms[0]
    )


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all the columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
        or "true"
    )


def melt(columns: Mapping[str, Column], name: str, value: str) -> Column:
    """Return a generator column that unpivots `columns` into one (`name`, `value`) row per entry."""
    structs = (
        F.struct(F.lit(key).alias(name), column.alias(value))
        for key, column in columns.items()
    )
    return F.inline(F.array(*structs))


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to remove floating-point noise, so that equal scores tie in a ranking."""
    return F.round(score, RANKING_DECIMALS)
