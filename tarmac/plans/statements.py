"""SQL statements of report results, one ``<query name>.sql`` file each in ``sql/``.

Each file states a report's result in plain SQL over views named after the
input tables (``delay_causes``, ``flight_segments``, ``aircraft_types``). The
tests run it in DuckDB on small tables and compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the ``sql`` folder."""
    folder = resources.files("tarmac.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
