"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

The statements favour clarity over scalability. In a SQL file, the placeholder ``{{name}}`` expands
to the statement or expression in ``name.sql``.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load ``name.sql`` and recursively expand its placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
