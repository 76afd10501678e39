"""Late materialization: select wide rows without shuffling them individually.

A shuffled row takes many times the space that it has in a Parquet file. So joins and rankings run
on a few key columns and each row's address in its file, and the other columns are fetched last.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger.operators.masks import (
    build_bitmasks,
    count_set_bits,
    is_bit_set,
    mask_index,
)
from homeledger.operators.ranking import Order, keep_one_per_key
from homeledger.sources.scratch import materialize, release_shuffles

ROW_ADDRESS_COLUMNS = ("_file", "_row")

# A block is a contiguous range of rows in one file, sized to fit one Spark bitmap.
_BLOCK_KEYS = ("_file", "_block")
_BLOCK_ROWS = 32_768

# Small enough for a task to sort in memory when writing date partitions.
_TASK_ROWS = 4 * _BLOCK_ROWS

# Either limit keeps a broadcast to about 32 MB.
_MOST_BROADCAST_ROWS = 250_000
_MOST_BROADCAST_BITMAPS = 8_192

# Types whose values are preserved exactly when used as grouping keys.
_GROUPED_TYPES = {"boolean", "int", "bigint", "date", "string"}


def are_many(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to justify extra steps that reduce shuffle size."""
    return df.count() > _MOST_BROADCAST_ROWS


def with_row_address(df: DataFrame) -> DataFrame:
    """Add the file path hash and row index, if ``df`` is read directly from Parquet files."""
    if "_row" in df.columns:
        return df
    try:
        return df.selectExpr(
            "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
        )
    except AnalysisException:
        return df


@dataclass(frozen=True)
class WideRows:
    """Rows of ``stored`` referenced by a narrow ``keys`` DataFrame via ``ROW_ADDRESS_COLUMNS``."""

    stored: DataFrame
    keys: DataFrame

    @classmethod
    def of(cls, df: DataFrame, *keys: Column | str) -> "WideRows":
        """Wrap ``df``, which must not repeat any file row. Other sources are materialized first."""
        stored = with_row_address(df)
        if "_row" not in stored.columns:
            stored = with_row_address(materialize(df))
        return cls(stored, stored.select(*keys, *ROW_ADDRESS_COLUMNS))

    def transform(self, func: Callable[..., DataFrame], *args: object) -> "WideRows":
        """Apply ``func`` to the keys only. It may filter rows and add columns."""
        return WideRows(self.stored, func(self.keys, *args))

    def first_per_key(
        self, key_cols: Sequence[str], order_by: Order, tiebreak_col: str
    ) -> "WideRows":
        """Keep the first row per key, ordered by ``order_by`` and then the stored ``tiebreak_col``.

        That column is fetched only for tied rows. The returned keys exclude stored columns.
        """
        data_cols = self.stored.drop(*ROW_ADDRESS_COLUMNS).columns
        window = Window.partitionBy(*key_cols)
        ranked = self.keys.withColumn("_rank", F.rank().over(window.orderBy(*order_by)))
        top_ranked = ranked.filter("_rank = 1").withColumn(
            "_tied", F.count("*").over(window) > 1
        )
        top_ranked = materialize(top_ranked.drop("_rank", *data_cols))
        untied, tied = (
            top_ranked.filter(predicate).drop("_tied")
            for predicate in ("NOT _tied", "_tied")
        )

        fetch_cols = [name for name in data_cols if name in (*key_cols, tiebreak_col)]
        candidates = WideRows(self.stored, tied).with_keys(*fetch_cols).keys
        deduplicated = keep_one_per_key(candidates, key_cols, [tiebreak_col]).drop(
            *fetch_cols
        )
        return WideRows(self.stored, untied.unionByName(deduplicated))

    def with_keys(self, *columns: str) -> "WideRows":
        """Fetch the stored ``columns`` into the keys, replacing any other stored columns there."""
        projected = self.stored.select(
            *columns,
            F.struct(*ROW_ADDRESS_COLUMNS).alias("_address"),
            *ROW_ADDRESS_COLUMNS,
        )
        keys = (
            WideRows(projected, self.keys)
            .whole()
            .select("*", "_address.*")
            .drop("_address")
        )
        return WideRows(self.stored, keys)

    def whole(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the full stored row for each key, followed by any columns added to the keys."""
        data_cols = self.stored.drop(*ROW_ADDRESS_COLUMNS).columns
        selected = materialize((self.keys if keys is None else keys).drop(*data_cols))
        row_count = selected.count()
        if row_count <= _MOST_BROADCAST_ROWS:
            return self.stored.join(
                F.broadcast(selected), list(ROW_ADDRESS_COLUMNS)
            ).drop(*ROW_ADDRESS_COLUMNS)

        spark = selected.sparkSession
        masks = _build_broadcast_masks(selected, row_count)
        release_shuffles(spark)
        if masks is not None:
            is_selected = (F.col("_file") == F.col("_in")) & is_bit_set("_row")
            joined = self.stored.join(
                F.broadcast(masks.withColumnRenamed("_file", "_in")), is_selected
            )
            return joined.drop(*ROW_ADDRESS_COLUMNS, "_in", "_stretch", "_mask")

        block_id = F.expr(f"_row DIV {_BLOCK_ROWS}")
        stored, selected = (
            df.withColumn("_block", block_id) for df in (self.stored, selected)
        )
        num_partitions = max(
            row_count // _TASK_ROWS, spark.sparkContext.defaultParallelism
        )
        return _join_in_blocks(
            _prefilter_stored_rows(stored, selected), selected, num_partitions
        )


def _build_broadcast_masks(selected: DataFrame, row_count: int) -> DataFrame | None:
    """Encode the selected rows as bitmasks, or return None if lossy or too large to broadcast.

    Bitmasks avoid shuffling the stored rows, which justifies twice the usual broadcast limit.
    """
    if not {dtype for _, dtype in selected.dtypes} <= _GROUPED_TYPES:
        return None
    mask_id = F.xxhash64(*selected.drop("_row").columns, mask_index("_row"))
    if (
        selected.agg(F.approx_count_distinct(mask_id)).first()[0]
        > 2 * _MOST_BROADCAST_ROWS
    ):
        return None
    masks = materialize(build_bitmasks(selected, "_row"))
    return masks if count_set_bits(masks) == row_count else None


def _prefilter_stored_rows(stored: DataFrame, selected: DataFrame) -> DataFrame:
    """Filter out unselected rows before the join, if the bitmaps are small enough to broadcast."""
    if selected.select(*_BLOCK_KEYS).distinct().count() > _MOST_BROADCAST_BITMAPS:
        return stored
    bitmaps = selected.groupBy(*_BLOCK_KEYS).agg(
        F.bitmap_construct_agg(F.col("_row") % _BLOCK_ROWS)
    )
    byte_expr = (
        f"int(conv(hex(substr(_bits, int(_row % {_BLOCK_ROWS} DIV 8) + 1, 1)), 16, 10))"
    )
    is_selected = F.expr(
        f"_file = _in AND _block = _at AND getbit({byte_expr}, int(_row % 8)) = 1"
    )
    return stored.join(
        F.broadcast(bitmaps.toDF("_in", "_at", "_bits")), is_selected, "left_semi"
    )


def _join_in_blocks(
    stored: DataFrame, selected: DataFrame, num_partitions: int
) -> DataFrame:
    """Join on row address, shuffling each block of stored rows as compressed Parquet."""
    data_schema, extra_schema = (
        df.drop(*ROW_ADDRESS_COLUMNS, *_BLOCK_KEYS).schema for df in (stored, selected)
    )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_ids, block_ids = (batch[name].to_numpy() for name in _BLOCK_KEYS)
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (block_ids[1:] != block_ids[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                chunk = batch[start:end]
                sink = pa.BufferOutputStream()
                pq.write_table(
                    pa.table(chunk), sink, compression="zstd", write_statistics=False
                )
                payload = pa.array([sink.getvalue().to_pybytes()])
                yield chunk.select(_BLOCK_KEYS)[:1].append_column("piece", payload)

    def deserialize_and_join(chunks: pa.Table, selected_keys: pa.Table) -> pa.Table:
        tables = []
        for payload in chunks["piece"]:
            chunk = pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
                use_threads=False
            )
            indices = pc.index_in(selected_keys["_row"], chunk["_row"])
            rows = chunk.select(data_schema.names).take(indices.drop_null())
            extras = selected_keys.filter(indices.is_valid()).select(extra_schema.names)
            tables.append(
                pa.table(
                    [*rows.columns, *extras.columns],
                    [*data_schema.names, *extra_schema.names],
                )
            )
        return pa.concat_tables(tables)

    chunks = stored.mapInArrow(
        serialize_blocks, "_file long, _block long, piece binary"
    )
    left, right = (
        df.repartition(num_partitions, *_BLOCK_KEYS).groupBy(*_BLOCK_KEYS)
        for df in (chunks, selected)
    )
    return left.cogroup(right).applyInArrow(
        deserialize_and_join, StructType([*data_schema, *extra_schema])
    )
