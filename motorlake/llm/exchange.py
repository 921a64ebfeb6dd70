"""Pack small entries into rows of arrays to shuffle them between document blocks and hash shards.

The overhead of a shuffled row far exceeds an entry of a few bytes, so all entries between one block and one shard are
packed into one row. However, block size is fixed while the number of shards grows, so at terabyte scale such a row
would hold a single entry. In that case the shuffle runs in two stages. Each sender packs one row per ``fan`` receivers,
and a relay repacks the rows of ``fan`` senders into one row per receiver. With ``fan`` set to the square root of the
shard count, a relay holds about as much data as one block sends, and a row still has hundreds of entries at 100 TB.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BLOCK, SHARD = ENDS = ("block", "shard")
POSITION_COLUMN = "place"


@dataclass(frozen=True)
class Exchange:
    """Packs tables of ``block``, ``shard`` and value columns. With a ``fan`` of 1, rows go directly to their receiver.

    Otherwise a row's peer column (``shard`` for a block, ``block`` for a shard) identifies only a group of peers, and
    each entry stores its peer's index within that group in ``place``.
    """

    fan: int = 1

    def schema(self, base_schema: str) -> str:
        """Return the schema of packed rows, given the DDL of their key columns and value arrays."""
        return (
            base_schema
            if self.fan == 1
            else f"{base_schema}, {POSITION_COLUMN} array<smallint>"
        )

    def pack(self, entries: pa.Table, peer_col: str) -> pa.Table:
        """Pack each run of consecutive entries for the same peer group into one row."""
        keys = {name: entries[name].to_numpy() for name in ENDS}
        values = {
            name: entries[name].combine_chunks()
            for name in entries.column_names
            if name not in ENDS
        }
        if self.fan > 1:
            keys[peer_col], positions = np.divmod(keys[peer_col], self.fan)
            values[POSITION_COLUMN] = pa.array(positions).cast(pa.int16())
        run_starts = np.flatnonzero(
            np.diff(keys[BLOCK], prepend=-1) | np.diff(keys[SHARD], prepend=-1)
        )
        list_offsets = pa.array(np.append(run_starts, len(entries)), pa.int32())
        arrays = {
            name: pa.ListArray.from_arrays(list_offsets, column)
            for name, column in values.items()
        }
        return pa.table({name: ids[run_starts] for name, ids in keys.items()} | arrays)

    def unpack(self, rows: pa.Table, peer_col: str) -> pa.Table:
        """Flatten packed rows into one row per entry."""
        value_cols = [name for name in rows.column_names if name not in ENDS]
        sizes = pc.list_value_length(rows[value_cols[0]]).to_numpy()
        keys = {name: np.repeat(rows[name].to_numpy(), sizes) for name in ENDS}
        values = {name: pc.list_flatten(rows[name]) for name in value_cols}
        if self.fan > 1:
            keys[peer_col] = (
                keys[peer_col] * self.fan + values.pop(POSITION_COLUMN).to_numpy()
            )
        return pa.table(keys | values)

    def relay(self, df: DataFrame, sender_col: str, receiver_col: str) -> DataFrame:
        """Repack the senders' rows so that each row is keyed by a single receiver."""
        if self.fan == 1:
            return df

        def repack(rows: pa.Table) -> pa.Table:
            return self.pack(
                self.unpack(rows, receiver_col).sort_by(receiver_col), sender_col
            )

        return df.groupBy(
            expr(f"{sender_col} div {self.fan}"), receiver_col
        ).applyInArrow(repack, df.schema)
