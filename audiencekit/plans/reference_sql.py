"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside the jobs.

Each ``<name>.sql`` file beside a job computes the result of the job of the same name
over views named after the tables. Tests run it in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


PACKAGES = ("audiencekit.plans", "audiencekit.streaming")


def _files():
    for package in PACKAGES:
        for path in resources.files(package).iterdir():
            if path.name.endswith(".sql"):
                yield path


def reference_sql(name: str) -> str:
    for path in _files():
        if path.name == f"{name}.sql":
            return path.read_text(encoding="utf-8")
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _files())
