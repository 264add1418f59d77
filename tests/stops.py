"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from bankgauge.sources.warehouse import Warehouse


@contextmanager
def stopped_while_writing(table: str) -> Iterator[None]:
    """Inject and expect a failure after the table is written but before it is marked complete."""
    original_mark_complete = Warehouse.mark_complete

    def fail_on_target_table(warehouse, folder, *args, **kwargs):
        if f"/{table}/" in f"{folder}/":
            raise InterruptedError("stopped by the test")
        original_mark_complete(warehouse, folder, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "mark_complete", fail_on_target_table)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
