"""Independent DuckDB SQL reference implementations of each query, used by the tests to validate the Spark jobs.

Each file declares its dependencies in a comment such as ``-- uses: plan_lines, issuer_panel``.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile("^-- uses: (.*)$", re.MULTILINE)


def definition(name: str) -> str:
    """Build a self-contained SQL statement for the named query over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            body = (
                resources.files(__name__)
                .joinpath(f"{cte_name}.sql")
                .read_text(encoding="utf-8")
            )
            for dependencies in _USES_PATTERN.findall(body):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = body

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
