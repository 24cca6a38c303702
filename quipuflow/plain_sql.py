"""Load the `.sql` files stored next to the queries, which are reference implementations in plain DuckDB SQL.

A file may start with `-- uses: a, b` to read the results of other files as tables.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def list_sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_standalone_sql(name: str) -> str:
    """Build the SQL for `name` with its dependencies as CTEs. It reads views named after the standard tables."""
    sql_files, ctes = list_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            header, _, sql = sql.partition("\n")
            for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
