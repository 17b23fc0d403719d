"""SQL fragments shared by the reference queries (DuckDB dialect)."""

from __future__ import annotations

# Lenient integer reading: trimmed sign, digits and optional fraction; integer part.
_INTEGER_TEXT = r"^[+-]?[0-9]+([.][0-9]+)?$"


def lenient_int_sql(col: str, sql_type: str = "INTEGER") -> str:
    return (
        f"(CASE WHEN regexp_matches(trim({col}), '{_INTEGER_TEXT}') "
        f"THEN TRY_CAST(regexp_extract(trim({col}), '^([+-]?[0-9]+)', 1) AS {sql_type}) END)"
    )


def hour_start_sql(col: str) -> str:
    return f"to_timestamp(floor(epoch({col}) / 3600) * 3600)"


def tokens_sql(col: str = "value") -> str:
    return f"list_filter(string_split({col}, ' '), lambda t: t <> '')"
