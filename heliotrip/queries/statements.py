"""Single-node reference implementations of the queries in DuckDB SQL, used to verify the Spark results.

Each file in `sql/` contains one SELECT over the input tables and any dependencies declared on its first
line as `-- uses: a, b`. Files in `sql/steps/` are intermediate steps used only by other statements. A step
`variant_x` is a template for `raw_x`, `clean_x` and `edited_x`, which differ only in their metadata.
`merged_x` evaluates any statement `x` against the readings after late-arriving files have been merged.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_DEPENDENCY_PREFIX = "-- uses:"
_READING_STATEMENTS = ("dedupe_readings", "repair_durations")


def names() -> set[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for a statement and its transitive dependencies, keyed by name in topological order."""
    resolved: dict[str, str] = {}

    def visit(statement_name: str) -> None:
        if statement_name not in resolved:
            sql = _load_sql(statement_name)
            first_line = sql.partition("\n")[0]
            if first_line.startswith(_DEPENDENCY_PREFIX):
                for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(
                    ","
                ):
                    visit(dependency.strip())
            resolved[statement_name] = sql

    visit(name)
    return resolved


def build_standalone_sql(name: str) -> str:
    """Build a query that depends only on the input tables by including a statement's dependencies as CTEs."""
    return _build_cte_query(resolve_dependencies(name), name)


def _build_cte_query(statements: dict[str, str], name: str) -> str:
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql(name: str) -> str:
    for path in (_SQL_DIR / f"{name}.sql", _SQL_DIR / "steps" / f"{name}.sql"):
        if path.exists():
            return path.read_text(encoding="utf-8")
    variant, _, step = name.partition("_")
    if variant == "merged":
        overrides = dict.fromkeys(
            _READING_STATEMENTS,
            "SELECT * EXCLUDE (origin) FROM merge_late_deliveries\n",
        )
        return f"{_DEPENDENCY_PREFIX} merge_late_deliveries\n{_build_cte_query(resolve_dependencies(step) | overrides, step)}\n"
    template = (_SQL_DIR / "steps" / f"variant_{step}.sql").read_text(encoding="utf-8")
    return template.replace("variant_", f"{variant}_")
