"""Results over all parts of a conversation, taken in order without holding the conversation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def fold_parts(parts: DataFrame, order: list[str], new: Callable[[], object], schema: str) -> DataFrame:
    """One row per conv_id from its rows of ``parts`` in the given order.

    ``new()`` makes an object whose ``add(row)`` takes one part and whose
    ``result()`` gives the columns after conv_id.  Parts stream by one at a time.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if state is None or row.conv_id != conv:
                    if state is not None:
                        done.append((conv, *state.result()))
                    conv, state = row.conv_id, new()
                state.add(row)
            yield pd.DataFrame(done, columns=names)
        if state is not None:
            yield pd.DataFrame([(conv, *state.result())], columns=names)

    names = [column.split()[0] for column in schema.split(",")]
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInPandas(fold, schema)
