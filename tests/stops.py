"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from gridtally.sources.tables import Table


@contextmanager
def stopped_at(owner: object, method: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after `method` runs, and assert that the block triggers it."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def stopped_while_replacing(table: Table) -> Iterator[None]:
    """Simulate a worst-case crash: the old files are deleted and only one new row is written."""
    original_replace = table._replace
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            table, "_replace", lambda df, parts: original_replace(df.limit(1), parts)
        )
        with stopped_at(table, "_replace", after=True):
            yield


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.data_path).rglob("*.parquet"))


def get_rewritten_dates(table: Table, files_before: set[Path]) -> set[str]:
    changed_files = list_data_files(table) ^ files_before
    return {
        path.relative_to(table.data_path).parts[0].split("=")[1]
        for path in changed_files
    }
