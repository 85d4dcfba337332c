"""Arrow batches cut into pieces, so that a task's memory does not follow the session's batch size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd


def pieces(batches: Iterable[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in the same order, at most ``rows`` at a time; empty batches are left out."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]
