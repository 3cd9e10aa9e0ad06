"""Read and write RFC 4180 CSV files with a header, preserving whitespace, quotes, backslashes and line breaks."""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import quote_identifier, sql_string
from tabulark.sources.csv_records import (
    FILE,
    NO_IN_FILE,
    POSITION_COLUMNS,
    RECORD_NO,
    MalformedCsvError,
    read_records,
)
from tabulark.sources.schemas import MissingColumnsError

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
# Patterns for type inference. A column gets the first type whose pattern matches all of its values.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?+\d++",
    "double": r"[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+",
    "boolean": r"(?i:true|false)",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with one CSV file per partition. Nulls are written as empty fields and empty strings as ""."""
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    aliases: Mapping[str, str] | None = None,
    all_or_none: Collection[str] = (),
    with_place: bool = False,
) -> DataFrame:
    """Read CSV files with the given `schema` (column name to type), keeping extra columns as strings.

    Header matching ignores order, case, whitespace and punctuation, so `Weight (lb)` matches `weight_lb`.
    `aliases` maps alternative headers to column names. Mismatched headers across files, values of the wrong type and
    missing columns raise errors, except that the `all_or_none` columns may all be absent together. `with_place` adds
    `POSITION_COLUMNS`. See `csv_records` for the format rules.
    """
    headers, raw_df = read_records(spark, path)
    headers = [
        header or f"column_{position}" for position, header in enumerate(headers, 1)
    ]
    name_lookup = {_normalize_header(name): name for name in schema} | {
        _normalize_header(old): new for old, new in (aliases or {}).items()
    }
    names = [
        name_lookup.get(_normalize_header(header)) or _to_snake_case(header)
        for header in headers
    ]
    missing = [name for name in schema if name not in names]
    if missing and set(missing) != set(all_or_none):
        raise MissingColumnsError(path, missing)
    if len(set(names)) < len(names):
        raise ValueError(
            f"{path} has several headings for one column: {', '.join(headers)}"
        )
    cast_exprs = (
        _strict_cast_sql(field, name, schema.get(name, "string"))
        for field, name in zip(raw_df.columns, names)
    )
    return raw_df.selectExpr(*cast_exprs, *(POSITION_COLUMNS if with_place else ()))


def import_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files using their headers as column names, and prepend a 1-based `record_no` in file order.

    Empty fields become null. Columns not listed in `types` are inferred as bigint, double or boolean if all their
    values match, and as string otherwise. Empty or duplicate headers are suffixed with the column position.
    """
    headers, raw_df = read_records(spark, path)
    if not headers:
        raise MalformedCsvError(f"{path} has no header")
    names = ["record_no"]
    for position, name in enumerate(headers, 1):
        while not name or name.lower() in map(str.lower, names):
            name = f"{name or 'column'}_{position}"
        names.append(name)
    fields, types = dict(zip(raw_df.columns, names[1:])), types or {}
    if missing := [name for name in types if name not in fields.values()]:
        raise MissingColumnsError(path, missing)
    raw_df = raw_df.replace("", None, list(fields))
    inferred_types = _infer_types(
        raw_df, [field for field, name in fields.items() if name not in types]
    )
    cast_exprs = (
        _strict_cast_sql(field, name, types.get(name) or inferred_types[field])
        for field, name in fields.items()
    )
    return raw_df.selectExpr(f"{RECORD_NO} AS record_no", *cast_exprs)


def _infer_types(df: DataFrame, fields: Sequence[str]) -> dict[str, str]:
    """Infer column types in one full scan. Integer columns that overflow 64 bits stay strings to preserve precision."""
    type_exprs = []
    for field in fields:
        matches = {
            dtype: F.bool_and(F.col(field).rlike(rf"\A{pattern}\z"))
            for dtype, pattern in _TYPE_PATTERNS.items()
        }
        type_expr = F.when(
            matches["bigint"]
            & (F.count(F.col(field).try_cast("bigint")) < F.count(field)),
            "string",
        )
        for dtype, all_match in matches.items():
            type_expr = type_expr.when(all_match, dtype)
        type_exprs.append(type_expr.otherwise("string").alias(field))
    return df.agg(*type_exprs).first().asDict() if fields else {}


def _strict_cast_sql(field: str, name: str, dtype: str) -> str:
    """Build SQL that casts a string column to `dtype` and fails on invalid values, regardless of session settings."""
    if dtype == "string":
        return f"{field} AS {quote_identifier(name)}"
    message_sql = f"concat('record ', {NO_IN_FILE}, ' of ', {FILE}, {sql_string(f' has no {dtype} in {name}: ')}, {field})"
    return f"if({field} != '', coalesce(try_cast({field} AS {dtype}), raise_error({message_sql})), NULL) AS {quote_identifier(name)}"


def _normalize_header(header: str) -> str:
    return re.sub(r"[\W_]+", "", header.lower())


def _to_snake_case(header: str) -> str:
    return re.sub(r"\W+", "_", header.lower()).strip("_")
