"""The newest submissions of each user as keyed state.

Users are dealt to a fixed number of groups, and all users of a group are
updated at once. One call for each user would take most of the time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Groups of users. A checkpoint is bound to this number.
GROUPS = 1 << 11

#: Stands for a missing number. As a time, it is older than any other.
MISSING = np.iinfo(np.int64).min


def newest(rows: pa.Table | pa.RecordBatch, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the newest ``limit`` submissions of every user are, newest first, and the place of each from 1.

    Of copies of one submission the first-landed counts. Those without a time
    come last; equal times go to the larger id.
    """
    users = pa.chunked_array([rows.column("username")]) if isinstance(rows, pa.RecordBatch) else rows.column("username")
    users = users.combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
    landed, seconds, ids = (rows.column(name).to_numpy() for name in ("landed", "sec", "submission_id"))
    changes = lambda values: np.append(True, values[1:] != values[:-1])[:len(values)]
    order = np.lexsort((landed, ids, users))
    order = order[changes(users[order]) | changes(ids[order])]
    order = order[np.lexsort((ids[order], seconds[order], users[order]))[::-1]]
    at = np.arange(len(order))
    places = at - np.maximum.accumulate(np.where(changes(users[order]), at, 0)) + 1
    return order[places <= limit], places[places <= limit]


def newest_in_batches(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep, of each Arrow batch, every user's newest ``limit`` submissions in it."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(np.sort(newest(batch, limit)[0])))

    return keep


class NewestSubmissions(StatefulProcessor):
    """Holds the newest ``limit`` submissions of each user of a group, and gives a user's whole list whenever rows of that
    user arrive."""

    SCHEMA = pa.schema([("username", pa.string()), ("submission_id", pa.int64()), ("title_slug", pa.string()), ("status_display", pa.string()),
                        ("lang", pa.string()), ("landed", pa.int64()), ("sec", pa.int64())])

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.lists = handle.getValueState("lists", "rows binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pa.concat_tables(pa.Table.from_pandas(part, self.SCHEMA, preserve_index=False) for part in rows)
        stored = self.lists.get()
        known = pa.ipc.open_stream(stored[0]).read_all() if stored else self.SCHEMA.empty_table()
        together = pa.concat_tables([known, arrived])
        kept, places = newest(together, self.limit)
        lists = together.take(pa.array(kept))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.SCHEMA) as writer:
            writer.write_table(lists)
        self.lists.update((sink.getvalue().to_pybytes(),))
        touched = pc.is_in(lists.column("username"), arrived.column("username"))
        yield lists.append_column("recent_rank", pa.array(places, pa.int32())).filter(touched).to_pandas()
