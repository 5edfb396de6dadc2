"""Reference SQL for the jobs, for checking them with an independent engine.

Each ``<name>.sql`` file beside this module states in plain SQL (DuckDB
dialect, over the store's tables as views) what the job of that name
returns. Shared pieces live in ``_*.sqlpart`` files and are spliced in as
``$notes`` (one row per path, folded token lists ``tt``/``tc``) and
``$requests`` (the search log with folded query tokens ``q``); the accent
folding table is spliced in as ``$accented``/``$bases`` and the Unicode
white-space class as ``$ws``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from quire.functions.text import ACCENT_BASES, ACCENTED_LATIN, WHITE_SPACE_CLASS

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    parts = {p.stem.lstrip("_"): p.read_text().strip() for p in HERE.glob("_*.sqlpart")}
    text = Template((HERE / f"{name}.sql").read_text()).safe_substitute(parts)
    return Template(text).safe_substitute(accented=ACCENTED_LATIN, bases=ACCENT_BASES, ws=WHITE_SPACE_CLASS)
