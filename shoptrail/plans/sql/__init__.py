"""Reference SQL for the reports, in DuckDB's dialect.

Each ``<query>.sql`` file states what one job returns, over views named like
the stored tables. Files may start with ``-- uses: geo`` to get the shared
address and block CTEs of ``_geo.sql`` prefixed (``{id_col}`` there picks the
block column that holds the country id). Tests compare jobs with these.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``, with shared CTEs expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses: geo"):
        id_col = first.split("id_col=")[1].strip() if "id_col=" in first else "registered_country_geoname_id"
        geo = (_HERE / "_geo.sql").read_text().replace("{id_col}", id_col)
        body = "\n".join(text.splitlines()[1:]).strip()
        return f"{geo.rstrip()}\n{body}"
    return text


def oracle_queries() -> dict[str, str]:
    """Every reference SQL by query name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
