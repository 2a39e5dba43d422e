"""Reference SQL that defines each job's expected output independently of its implementation."""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def load_expected_sql(name: str) -> str:
    """Load the DuckDB query ``sql/<name>.sql``, expanding each ``{{other}}`` into a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", template
    )
