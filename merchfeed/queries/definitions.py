"""Reference SQL definitions of the queries, in DuckDB's dialect.

They favour clarity over scalability, and the tests compare the Spark results against them. Input
tables must be registered as views of the same names. A `${name}` placeholder expands to the
definition in `name.sql`.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def definition(name: str) -> str:
    """Return the SQL for a definition, with all placeholders expanded recursively."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            identifier: f"(\n{definition(identifier)})"
            for identifier in template.get_identifiers()
        }
    )
