"""Reference SQL for the plans, for checking them against an independent engine.

Each query's SQL lives in ``sql/<query>.sql``, written for DuckDB over the
source tables registered as views under their own names. A file may start
with ``-- needs: a, b`` to use other queries' results as common table
expressions (for example ``returns_latest``); they are prepended in
dependency order. Other folders of SQL files may build on these.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _find(name: str, dirs: Sequence[Path]) -> Path:
    for d in dirs:
        p = Path(d) / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(f"no SQL for {name!r}")


def _split(text: str) -> tuple[list[str], str]:
    lines = text.strip().splitlines()
    needs: list[str] = []
    if lines and lines[0].startswith("-- needs:"):
        needs = [n.strip() for n in lines[0][len("-- needs:"):].split(",") if n.strip()]
        lines = lines[1:]
    return needs, "\n".join(lines).strip().rstrip(";")


def sql_for(name: str, dirs: Sequence[Path] = (SQL_DIR,)) -> str:
    """The full, standalone SQL of one query, looked up in ``dirs`` in order."""
    order: list[str] = []
    bodies: dict[str, str] = {}

    def visit(n: str) -> None:
        needs, body = _split(_find(n, dirs).read_text())
        bodies[n] = body
        for dep in needs:
            if dep not in bodies:
                visit(dep)
                order.append(dep)

    visit(name)
    body = bodies[name]
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{bodies[d]}\n)" for d in order)
    for start in ("WITH RECURSIVE ", "WITH "):
        if body.upper().startswith(start):
            return f"{start}{ctes},\n{body[len(start):]}"
    return f"WITH {ctes}\n{body}"


def oracle_queries(folder: Path = SQL_DIR, dirs: Sequence[Path] = ()) -> dict[str, str]:
    """SQL of every query with a file in ``folder`` (dependencies also searched in ``dirs``)."""
    search = (folder, *dirs, SQL_DIR)
    return {p.stem: sql_for(p.stem, search) for p in sorted(Path(folder).glob("*.sql"))}
