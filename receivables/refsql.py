"""Reference SQL: each query's result stated in plain SQL, as a check on the Spark plans.

Each ``<name>.sql`` file beside an operator's code defines one relation named
after the file. A first line ``-- uses: a, b`` names the relations it reads
besides the ledger tables; ``statement(name)`` chains them into one ``WITH``
statement. ``{as_of}`` and other ``{placeholders}`` are filled with literals.
The SQL is written for DuckDB over the ledger tables registered as views.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).parent


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for folder in ("operators", "plans", "sources") for p in (_ROOT / folder).glob("*.sql")}


def names() -> list[str]:
    return sorted(_files())


def _parse(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        deps = [d.strip() for d in first[len("-- uses:"):].split(",") if d.strip()]
        return deps, rest.strip().rstrip(";")
    return [], text.strip().rstrip(";")


def statement(name: str, **params: str) -> str:
    """One SQL statement computing ``name``, with its dependencies as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _parse(n)[0]:
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_parse(n)[1]}\n)" for n in order[:-1]]
    body = _parse(name)[1]
    text = (f"WITH {', '.join(ctes)}\n{body}" if ctes else body)
    values = {"as_of": "2024-06-30 12:00:00", **params}
    for k, v in values.items():
        text = text.replace("{" + k + "}", v)
    return text
