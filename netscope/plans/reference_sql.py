"""DuckDB statements that state what some jobs return, for cross-engine tests.

Each ``sql/<job>.sql`` file holds the statement for the job of that name; it
reads the input tables as views under their own names.  A first line
``-- uses: packets`` (or ``flows``, ``beats``) prepends the shared common
table expressions of ``sql/_packets.sql`` (and so on) that type the raw text
the same way the jobs do.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _compose(text: str) -> str:
    first = text.splitlines()[0] if text else ""
    body = _body(text)
    if not first.startswith("-- uses:"):
        return body
    uses = [u.strip() for u in first.split(":", 1)[1].split(",") if u.strip()]
    ctes = ",\n".join(_body((SQL_DIR / f"_{u}.sql").read_text()) for u in uses)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def load() -> dict[str, str]:
    return {p.stem: _compose(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}


ORACLE_SQL: dict[str, str] = load()
