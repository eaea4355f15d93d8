"""DuckDB SQL equivalents of selected plans, querying views named after the source tables.

Each file is named after its plan and may use the CTEs defined in ``_terms.sql``. Plans that parse payloads
have no SQL file: they parse JSON strictly, whereas DuckDB is lenient and also lacks binary decoders.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)

SQL_PLANS = sorted(
    f.name.removesuffix(".sql")
    for f in _SQL_DIR.iterdir()
    if not f.name.startswith("_")
)


def load_plan_sql(plan_name: str) -> str:
    """Return the complete SQL statement for a plan, including the shared CTEs."""
    ctes, query = (
        _SQL_DIR.joinpath(f"{name}.sql").read_text() for name in ("_terms", plan_name)
    )
    return f"{ctes}SELECT * FROM (\n{query})"
