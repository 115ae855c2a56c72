"""Jobs of the retail flows, and SQL that restates what each computes."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """Text of ``<name>.sql`` kept beside the job code: plain SQL over the input
    tables that states the job's result, used to test the Spark job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
