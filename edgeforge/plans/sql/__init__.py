"""Reference SQL for the jobs, one statement per file, named for what it computes.

Each file is a self-contained query over the raw tables registered as
views under their own names. A first line ``-- uses: a, b`` names other
files whose results it reads; :func:`load` inlines them as common table
expressions, so every statement here can run on its own in any engine
with the same SQL dialect (the files are written for DuckDB).
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return []
    return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]


def _ordered_deps(name: str, seen: list[str] | None = None) -> list[str]:
    seen = [] if seen is None else seen
    for dep in _uses(_read(name)):
        if dep not in seen:
            _ordered_deps(dep, seen)
            seen.append(dep)
    return seen


def load(name: str) -> str:
    """The statement for ``name`` with its dependencies inlined."""
    body = _read(name)
    deps = _ordered_deps(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
