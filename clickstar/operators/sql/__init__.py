"""DuckDB statements of what some queries return, one ``<query>.sql`` file each.

They read the same Parquet tables registered as views under their table names
and serve as independent checks of the Spark jobs.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name → DuckDB SQL text for every statement in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
