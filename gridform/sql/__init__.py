"""Reference SQL (DuckDB dialect) stating what queries return.

Each ``<query>.sql`` file beside this module is an independent statement of a
query's result over the input tables registered as views under their names;
the tests run both engines and compare.  A file whose first line names a script
in ``common`` goes on from that script's table expressions.
"""

from __future__ import annotations

from importlib import resources


AFTER = "-- after "


def oracle_queries() -> dict[str, str]:
    files = resources.files(__name__)

    def whole(text: str) -> str:
        if not text.startswith(AFTER):
            return text
        first, rest = text.split("\n", 1)
        return files.joinpath(first.removeprefix(AFTER)).read_text() + rest

    return {f.name[:-4]: whole(f.read_text()) for f in files.iterdir() if f.name.endswith(".sql")}
