"""Reference implementations of the queries in plain DuckDB SQL, over views named after the tables.

The statements use no tiling or other optimizations, so they serve as an independent check of the queries
and as their exact specification. They are only suitable for small datasets.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__name__)


def list_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_query_sql(query_name: str) -> str:
    """Load `<query_name>.sql` and expand its includes."""
    return expand_includes(_read_sql_file(f"{query_name}.sql"))


def expand_includes(statement: str) -> str:
    """Recursively replace each `$name` placeholder with the contents of `shared/<name>.sql`."""
    template = Template(statement)
    return template.substitute(
        {
            name: expand_includes(_read_sql_file(f"shared/{name}.sql"))
            for name in template.get_identifiers()
        }
    )


def _read_sql_file(relative_path: str) -> str:
    return _SQL_DIR.joinpath(relative_path).read_text(encoding="utf-8").strip()
