"""Models and jobs built from the operators."""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of a reference query kept beside the models (``<name>.sql``)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
