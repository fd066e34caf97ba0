"""SQL answers of the jobs, one ``<job>.sql`` file per job beside this module.

Each file states in plain SQL (DuckDB dialect, tables as views named like
the parquet datasets) what the job of the same name returns; the test suite
compares the DataFrame jobs with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
