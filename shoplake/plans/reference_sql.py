"""Reference SQL (DuckDB dialect) stating what each query returns.

The ``sql/`` folder holds one SELECT per query, written directly from the
query's definition over the source tables.  Queries may name other queries as
if they were tables; ``reference_sql`` inlines those as common table
expressions.  Two shorthands keep the files readable:

* ``{clean:x}``   – strip the listed space characters, '' becomes NULL;
* ``{ratio:a:b:k}`` – a / b in double precision rounded to k places, NULL on
  a zero or NULL base (``+ 0.0`` turns a negative zero into zero).

The tests run these statements in DuckDB and compare with the Spark plans.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from ..functions.cleaning import TRIM_CODE_POINTS

SQL_DIR = Path(__file__).with_name("sql")
_TEMPLATE = re.compile(r"\{(clean|ratio):([^{}]*)\}")
_TRIM_SQL = " || ".join(f"chr({cp})" for cp in TRIM_CODE_POINTS)


def _expand(body: str) -> str:
    def repl(m: re.Match) -> str:
        kind, arg = m.group(1), m.group(2)
        if kind == "clean":
            return f"nullif(trim({arg}, {_TRIM_SQL}), '')"
        num, den, places = arg.rsplit(":", 2) if arg.count(":") >= 2 else (arg, "1", "0")
        return (
            f"(round(cast(({num}) as double) / nullif(cast(({den}) as double), 0), {int(places)}) + 0.0)"
        )

    return _TEMPLATE.sub(repl, body)


@lru_cache(maxsize=None)
def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return _expand("\n".join(lines)).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _deps(name: str, known: set[str]) -> list[str]:
    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", _body(name)))
    return sorted((words & known) - {name})


def reference_sql(name: str) -> str:
    """The full statement for ``name`` with every referenced query inlined."""
    known = set(available())
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for d in _deps(n, known):
            visit(d)
        order.append(n)

    visit(name)
    ctes = [f"{n} as (\n{_body(n)}\n)" for n in order[:-1]]
    body = _body(name)
    if ctes and re.match(r"(?is)^with\s", body):
        return "with " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    head = ("with " + ",\n".join(ctes) + "\n") if ctes else ""
    return head + body
