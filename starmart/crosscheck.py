"""Reference SQL for cross-checking query results with DuckDB.

Each statement is a file in the ``sql`` directory next to the code it checks. Statements refer to
the tables of a data directory by file name, and a ``$name`` placeholder expands to the statement
with that name.
"""

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    template = Template(SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {dependency: statement(dependency) for dependency in template.get_identifiers()}
    )
