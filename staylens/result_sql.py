"""Result SQL: a plain SQL statement of what a job returns, kept beside its code.

Each ``.sql`` file in a ``sql/`` folder of the package is named after the job
whose result it states.  The statements read the input tables as views of the
same names (listing_lines, listing_files, report_lines, report_catalog) and
are written for DuckDB, so a job can be checked against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators/sql", "plans/sql", "streaming/sql")


def available() -> dict[str, Path]:
    """Job name -> path of its result SQL file."""
    out: dict[str, Path] = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            out[path.stem] = path
    return out


def load(name: str) -> str:
    """The result SQL of one job."""
    return available()[name].read_text()
