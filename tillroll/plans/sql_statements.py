"""Independent DuckDB statements of what the jobs compute, used as test oracles.

Each ``sql/<job>.sql`` file states one job's result in plain SQL over the raw
tables (registered as views under their table names). Files may refer to the
cleaned tables (``clean_orders``, ``clean_products``, ...) and a few other
derived results by name; :func:`sql_for` prepends those as common table
expressions, in dependency order, so every statement is self-contained.

Two placeholders keep the files short: ``PARSE_DATE(column)`` expands to the
mixed-layout date reading and ``UK_PHONE_PATTERN`` / ``UUID_PATTERN`` to the
quoted patterns.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from tillroll.functions.text import UK_PHONE_PATTERN
from tillroll.operators.integrity import UUID_PATTERN

SQL_DIR = Path(__file__).with_name("sql")

# Derived results other statements may refer to by name.
DERIVED = (
    "normalize_weights", "clean_orders", "clean_dates", "clean_users", "clean_cards",
    "clean_stores", "clean_products", "sale_timestamps", "mean_gap_by_year_all",
    "customer_history",
)

# Date layouts in DuckDB terms, tried in order: (shape, strptime format).
_Y, _MD, _MON = "[0-9]{4}", "[0-9]{1,2}", "[A-Za-z]+"
DUCKDB_DATE_LAYOUTS = (
    (f"{_Y}-{_MD}-{_MD}", "%Y-%m-%d"),
    (f"{_Y}/{_MD}/{_MD}", "%Y/%m/%d"),
    (f"{_Y} {_MON} {_MD}", "%Y %B %d"),
    (f"{_MON} {_Y} {_MD}", "%B %Y %d"),
    (f"{_MD} {_MON} {_Y}", "%d %B %Y"),
    (f"{_MON} {_MD}, {_Y}", "%B %d, %Y"),
    (f"{_Y} {_MON} {_MD}", "%Y %b %d"),
    (f"{_MON} {_Y} {_MD}", "%b %Y %d"),
    (f"{_MD} {_MON} {_Y}", "%d %b %Y"),
    (f"{_MON} {_MD}, {_Y}", "%b %d, %Y"),
    (f"{_MD}/{_MD}/{_Y}", "%m/%d/%Y"),
    (f"{_MD}/{_MD}/{_Y}", "%d/%m/%Y"),
    ("[0-9]{8}", "%Y%m%d"),
    (f"{_Y}-{_MD}-{_MD} {_MD}:{_MD}:{_MD}", "%Y-%m-%d %H:%M:%S"),
    (f"{_Y}-{_MD}-{_MD}T{_MD}:{_MD}:{_MD}", "%Y-%m-%dT%H:%M:%S"),
)


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _parse_date(column: str) -> str:
    value = f"trim({column})"
    attempts = ", ".join(
        f"CASE WHEN regexp_full_match({value}, {_quote(shape)}) "
        f"THEN try_strptime({value}, {_quote(fmt)}) END"
        for shape, fmt in DUCKDB_DATE_LAYOUTS)
    return f"CAST(coalesce({attempts}) AS DATE)"


def _expand(text: str) -> str:
    text = re.sub(r"PARSE_DATE\((\w+)\)", lambda m: _parse_date(m.group(1)), text)
    text = text.replace("UK_PHONE_PATTERN", _quote(UK_PHONE_PATTERN))
    return text.replace("UUID_PATTERN", _quote(UUID_PATTERN))


@cache
def _body(name: str) -> str:
    return _expand((SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";"))


def _needs(name: str, seen: list[str]) -> None:
    body = _body(name)
    for dep in DERIVED:
        if dep != name and dep not in seen and re.search(rf"\b{dep}\b", body):
            _needs(dep, seen)
            if dep not in seen:
                seen.append(dep)


def available() -> list[str]:
    """Names of the jobs with a SQL statement of their result."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql_for(name: str) -> str:
    """A self-contained DuckDB statement for job ``name``."""
    deps: list[str] = []
    _needs(name, deps)
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if re.match(r"(?is)^\s*with\s", body):
        return "WITH " + ctes + ",\n" + re.sub(r"(?is)^\s*with\s", "", body, count=1)
    return "WITH " + ctes + "\n" + body
