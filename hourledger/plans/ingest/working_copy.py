"""Create a working copy of the store so that jobs do not modify their input."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from hourledger.feeds import Feed
from hourledger.parallel import run_concurrently
from hourledger.sources.store import Store, Tables

Prepared = TypeVar("Prepared")


def get_required_tables(feeds: Sequence[Feed]) -> list[str]:
    """Return the names of the target and lookup tables needed to load the given feeds."""
    lookup_tables = [lookup.table for feed in feeds for lookup in feed.lookups]
    return [*(feed.table for feed in feeds), *lookup_tables]


def prepare_working_copy(
    source: Tables,
    table_names: Iterable[str],
    store_dir: str | None,
    concurrent_task: Callable[[Store], Prepared],
) -> tuple[Store, Prepared]:
    """Open the store at `store_dir`, or create one, and copy in any named tables it is missing.

    `concurrent_task` runs during the copy, so it must not depend on these tables. Its result is
    returned along with the store.
    """
    store = Store.create(source.spark, store_dir)
    _, task_result = run_concurrently(
        source.spark,
        lambda: store.copy_missing(source, *table_names),
        lambda: concurrent_task(store),
    )
    return store, task_result
