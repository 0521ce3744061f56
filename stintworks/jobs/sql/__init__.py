"""Reference DuckDB SQL for each job, used by the tests to validate the Spark results.

A query reads the source exports as views and declares dependencies on other queries in a
``-- uses:`` line. The SQL is written for clarity and makes no attempt to scale.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def build_statement(query_name: str) -> str:
    """Build the SQL for ``query_name``, with all its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
            for line in sql.splitlines():
                if line.startswith(_USES_DIRECTIVE):
                    for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                        add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(query_name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {query_name}"
