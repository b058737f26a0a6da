"""Expected-result SQL (DuckDB dialect) stating what jobs return.

Each ``<query>.sql`` file reads the input tables as views named ``candles``,
``load_runs``, ``raw_bars``, ``instruments`` and ``staged_bars`` and returns
the same rows as the job of that name; the test suite compares the two.
Shared pieces live in ``_<piece>.sql`` files and are pulled in with a line
``-- include: <piece>``.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include: "


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        if line.startswith(_INCLUDE):
            out.append(_expand(_read("_" + line[len(_INCLUDE):].strip())))
        else:
            out.append(line)
    return "\n".join(out)


def load(name: str) -> str:
    """The SQL of query ``name`` with its includes expanded."""
    return _expand(_read(name))


def names() -> list[str]:
    return sorted(
        item.name[:-4]
        for item in resources.files(__package__).iterdir()
        if item.name.endswith(".sql") and not item.name.startswith("_")
    )


def load_all() -> dict[str, str]:
    return {n: load(n) for n in names()}
