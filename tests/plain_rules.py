"""Plain-Python statements of the parsing and cleaning rules, for checking the Spark jobs row by row."""

from __future__ import annotations

import re
from datetime import date

import numpy as np

from loanlens import schema as S

_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_DATE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def split_records(text: str) -> list[list[str | None]]:
    """Records and fields of CSV text: quotes honoured, CR LF or LF line ends, empty fields NULL."""
    records, fields, field = [], [], []
    in_quotes = started = False
    i, n = 0, len(text)

    def close_field():
        value = "".join(field)
        fields.append(value if value != "" else None)

    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    field.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                field.append(ch)
            i += 1
            continue
        if ch == '"' and not started:
            in_quotes = started = True
        elif ch == ",":
            close_field()
            field, started = [], False
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            close_field()
            records.append(fields)
            fields, field, started = [], [], False
            if ch == "\r":
                i += 1
        else:
            field.append(ch)
            started = True
        i += 1
    if field or fields:
        close_field()
        records.append(fields)
    return records


def split_fields(value: str) -> list[str | None]:
    """Fields of one CSV value: commas outside quotes split, doubled quotes stand for one,
    every other character (line breaks and carriage returns included) is kept."""
    fields, field = [], []
    in_quotes = started = False
    i, n = 0, len(value)
    while i < n:
        ch = value[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and value[i + 1] == '"':
                    field.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                field.append(ch)
        elif ch == '"' and not started:
            in_quotes = started = True
        elif ch == ",":
            fields.append("".join(field) or None)
            field, started = [], False
        else:
            field.append(ch)
            started = True
        i += 1
    fields.append("".join(field) or None)
    return fields


def strip(v: str | None) -> str | None:
    if v is None:
        return None
    s = v.strip(" ")
    return s if s != "" else None


def clean_value(name: str, v: str | None):
    s = strip(v)
    if s is None:
        return None
    if name in S.DATE_COLUMNS:
        m = _DATE.fullmatch(s.split(" ", 1)[0])
        if not m:
            return None
        try:
            return date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    if name in S.AMOUNT_COLUMNS or name == S.RATE_COLUMN:
        if not _NUMBER.fullmatch(s):
            return None
        x = float(s)
        return float(np.float32(x)) if name == S.RATE_COLUMN else x
    return s


def clean_record(fields: list[str | None]) -> tuple:
    padded = (list(fields) + [None] * 33)[:33]
    return tuple(clean_value(c, v) for c, v in zip(S.STATEMENT_COLUMNS, padded))
