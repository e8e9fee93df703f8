"""Load the reference SQL implementations of the queries, written in DuckDB's dialect.

Each package keeps them in its ``sql`` folder. They read each dataset from a view of the same name
and favour clarity over scalability. Tests compare the output of the Spark jobs against them.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def load_sql(name: str) -> str:
    """Read ``<name>.sql`` and expand its includes."""
    paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one SQL file named {name}, found {len(paths)}.")
    return expand_includes(paths[0].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each ``{{ name }}`` in the statement with the contents of ``<name>.sql``."""
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(match[1]), statement)
