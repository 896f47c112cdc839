"""Small pieces of the row batches that Spark hands to Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

#: Rows whose results a task holds at a time.
ROWS = 200


def in_slices(batches: Iterator[pd.DataFrame], rows: int = ROWS) -> Iterator[pd.DataFrame]:
    """The same rows in order, at most ``rows`` at a time.

    For functions whose output is much larger than their input, such as pixels or parsed pages:
    what a task holds then depends on the size of a row, not on how many rows a batch has.
    """
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]
