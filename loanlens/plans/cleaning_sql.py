"""SQL text of statement cleaning, for stating job results in plain SQL.

``clean_select(table)`` is a SELECT over the raw 33 text columns of ``table``
that yields the cleaned statement, with the same rules as
``loanlens.operators.statement.clean_statement``.
"""

from __future__ import annotations

from loanlens import schema as S

NUMBER_REGEX = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
DATE_REGEX = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def stripped_sql(c: str) -> str:
    return f"NULLIF(trim({c}), '')"


def number_sql(c: str, sql_type: str) -> str:
    s = stripped_sql(c)
    return f"CASE WHEN regexp_full_match({s}, '{NUMBER_REGEX}') THEN TRY_CAST({s} AS {sql_type}) END"


def date_sql(c: str) -> str:
    s = f"split_part({stripped_sql(c)}, ' ', 1)"
    return (
        f"CASE WHEN regexp_full_match({s}, '{DATE_REGEX}') "
        f"THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) END"
    )


def typed_sql(name: str, src: str | None = None) -> str:
    c = src or f'"{name}"'
    if name in S.DATE_COLUMNS:
        return date_sql(c)
    if name in S.AMOUNT_COLUMNS:
        return number_sql(c, "DOUBLE")
    if name == S.RATE_COLUMN:
        return number_sql(c, "FLOAT")
    return stripped_sql(c)


def clean_select(table: str) -> str:
    cols = ",\n  ".join(f'{typed_sql(c)} AS "{c}"' for c in S.STATEMENT_COLUMNS)
    return f"SELECT\n  {cols}\nFROM {table}"


def column_list(prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{c}"' for c in S.STATEMENT_COLUMNS)
