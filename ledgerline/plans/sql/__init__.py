"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file is a complete query over the source tables,
registered as views under their names.  Files may start with
``-- include: <name>`` lines; the named ``_<name>.sql`` fragments are common
table expressions (for example the merged sources or the enriched fact)
placed in front of the query's own ``WITH`` list.  The test suite compares
each query's rows with its reference SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _fragment(name: str) -> str:
    return (_HERE / f"_{name}.sql").read_text().strip()


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    includes = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- include:"):
            includes.append(line.split(":", 1)[1].strip())
        else:
            body.append(line)
    query = "\n".join(body).strip()
    if not includes:
        return query
    ctes = ",\n".join(_fragment(n) for n in includes)
    if query.upper().startswith("WITH "):
        return f"WITH {ctes},\n{query[5:]}"
    return f"WITH {ctes}\n{query}"


def reference_queries() -> dict[str, str]:
    return {
        p.stem: reference_sql(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")
    }
