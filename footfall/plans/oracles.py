"""Reference SQL for the reports, as a test of their results.

Each ``sql/NAME.sql`` file states in DuckDB SQL what report ``NAME`` returns,
over the archive tables registered as views under their table names. The
shared relations (data lines, typed requests, watched keys, the directory)
are in ``sql/_prelude.sql`` and are prepended to every statement. Reports whose
result depends on sketch estimates are stated with exact distinct counts,
which the sketches reproduce on small groups.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
PRELUDE = "_prelude.sql"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name)) as fh:
        return fh.read()


def _continue(body: str) -> str:
    """Append a statement to the prelude: its own ``WITH`` list continues the prelude's."""
    lines = body.splitlines()
    for i, line in enumerate(lines):
        stripped = line.strip()
        if not stripped or stripped.startswith("--"):
            continue
        if stripped.upper().startswith("WITH "):
            lines[i] = line.replace(stripped[:5], ", ", 1)
        break
    return "\n" + "\n".join(lines) + "\n"


def with_prelude(body: str) -> str:
    """A complete statement: the shared relations followed by ``body``."""
    return _read(PRELUDE) + _continue(body)


def oracle_queries() -> dict[str, str]:
    """Report name to a complete DuckDB statement."""
    prelude = _read(PRELUDE)
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = prelude + _continue(_read(name))
    return out
