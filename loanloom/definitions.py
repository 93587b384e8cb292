"""Reference SQL definitions of the queries.

Each package has one ``sql/<name>.sql`` file per query that defines its expected result in DuckDB SQL, written for
clarity rather than scale. The tests validate the Spark jobs against these definitions. A definition references
sources and other definitions by name, and run parameters through placeholders such as ``$as_of`` and ``$tolerance``.
"""

import re
from dataclasses import asdict
from functools import cache
from pathlib import Path
from string import Template

from loanloom.params import Params


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_standalone_sql(name: str, params: Params = Params(), **overrides: str) -> str:
    """Build a self-contained SQL statement for a definition. ``overrides`` adds definitions or replaces sources."""
    sql_by_name = definitions() | overrides
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[cte_name]):
            if (
                dependency in sql_by_name
                and dependency != cte_name
                and dependency not in ctes
            ):
                add_cte(dependency)
        ctes[cte_name] = sql_by_name[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return Template(f"WITH {cte_sql}\nSELECT * FROM {name}").substitute(asdict(params))
