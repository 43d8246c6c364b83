"""Reference SQL (DuckDB dialect) stating what each read-only job returns.

Each ``<name>.sql`` computes the same rows as the job of that name over the raw
tables registered as views under their own names. Files may start with
``-- include: <part>``; the named parts (``_*.sql``) are common CTEs put in
front of the query's own ``WITH`` list.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The full SQL text of ``name``, with its included parts."""
    return _compose(_read(name))


def _compose(text: str) -> str:
    parts = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- include:"):
            parts.append(_read(line.split(":", 1)[1].strip()).strip().rstrip(","))
        else:
            body.append(line)
    query = "\n".join(body).strip()
    if not parts:
        return query
    common = "WITH " + ",\n".join(parts)
    if query.upper().startswith("WITH"):
        return common + ",\n" + query[4:].lstrip()
    return common + "\n" + query


def with_parts(query: str, *parts: str) -> str:
    """``query`` (SQL text) preceded by the named common parts."""
    header = "\n".join(f"-- include: {p}" for p in parts)
    return _compose(header + "\n" + query)


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
