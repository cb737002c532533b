"""DuckDB statements that state what some queries return, used to test them.

Each ``<query>.sql`` file is one SELECT over the stored tables, registered as
views under their table names.  A ``{name}`` placeholder stands for the text of
another statement of this folder, so a statement can build on an earlier one
(the hourly grid on the cleaned readings, the labels on the hourly grid).
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def names() -> list[str]:
    """Queries that have a statement here."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """The full text of a statement with every placeholder expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: "\n" + statement(m.group(1)) + "\n", text)
