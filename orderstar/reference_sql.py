"""DuckDB statements that state what a query returns, kept beside its code.

Each query with an exact answer has a ``<query>.sql`` file next to the module
that builds it. The statements read the raw tables as views under their own
names; the tests run them with DuckDB and compare the Spark result with them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("orderstar.operators", "orderstar.plans", "orderstar.sources", "orderstar.streaming")


def available() -> dict[str, str]:
    """Every reference statement in the library, by query name."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def statement(name: str) -> str:
    """The reference statement of one query."""
    return available()[name]
