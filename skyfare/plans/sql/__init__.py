"""Plain-SQL statements of what several jobs compute, in DuckDB's dialect.

They serve as independent restatements for testing: each file states a job's
result over the raw tables (registered as views under their own names).
A ``{name}`` placeholder stands for another file of this folder, inlined as
a subquery; ``{hub_pairs}`` stands for the curated hub list.
"""

from __future__ import annotations

import re
from pathlib import Path

from skyfare import constants as C

HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z][a-z_0-9]*)\}")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def hub_pairs_sql() -> str:
    return ", ".join(f"('{c}', '{a}')" for c, airports in C.HUB_AIRPORTS.items() for a in airports)


def statement(name: str) -> str:
    """The SQL of ``name`` with every placeholder inlined."""
    text = (HERE / f"{name}.sql").read_text()

    def inline(m: re.Match) -> str:
        ref = m.group(1)
        if ref == "hub_pairs":
            return hub_pairs_sql()
        return statement(ref).rstrip().rstrip(";")

    return _PLACEHOLDER.sub(inline, text)
