"""What the queries return, stated a second time in DuckDB SQL so that tests can compare the two.

Each file here is one SELECT over the input tables and is named for what it computes. A ``-- uses:``
line lists the other files that it reads as tables. ``{name}`` stands for the text of another file,
which then reads the tables that the surrounding WITH defines.
"""

from __future__ import annotations

import re
from importlib.resources import files


def select(name: str) -> str:
    """One file's SELECT, which expects the tables of ``uses`` to exist."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]{2,})\}", lambda inner: f"(\n{select(inner[1])})", text)


def resolve_dependencies(name: str) -> list[str]:
    """Every file that ``name`` reads, directly or not, each after those that it reads itself."""
    direct = [
        used
        for line in re.findall(r"^-- uses: (.+)$", select(name), re.MULTILINE)
        for used in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            needed for used in direct for needed in [*resolve_dependencies(used), used]
        )
    )


def build_statement(name: str) -> str:
    """A statement for ``name`` that needs nothing but the input tables."""
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{select(step)})"
        for step in [*resolve_dependencies(name), name]
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def has_sql_file(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()
