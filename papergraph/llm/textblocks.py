"""Texts packed into compressed files of bounded size, for steps that read them more than once.

Spark deals and joins the list of blocks, a short row each; tasks read a block's file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from papergraph.llm.files import open_file, write_file
from papergraph.operators.common import materialize
from papergraph.session import run_dir

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20


def _pack(folder: str, columns: list[str], most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, held, size, turn = TaskContext.get().partitionId(), [], 0, 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as out:
                out.write_table(table)
            packed = zstandard.ZstdCompressor(level=3).compress(sink.getvalue().to_pybytes())
            path = write_file(folder, f"block-{task:06d}-{turn:05d}", ".arrow.zst", [packed])
            return pa.RecordBatch.from_arrays([pa.array([(task << 32) + turn], pa.int64()), pa.array([path])], ["block", "path"])

        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256).select(columns)
                held.append(batch)
                size += batch.get_total_buffer_size() if batch.num_rows == whole.num_rows else batch.nbytes
                if size >= most:
                    yield block()
                    held, size, turn = [], 0, turn + 1
        if held:
            yield block()
    return run


def read_block(path: str) -> pa.Table:
    """The rows of a block, with the columns that were stored."""
    with open_file(path) as f:
        return pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(f.read())).read_all().combine_chunks()


def store_blocks(texts: DataFrame, most: int = BLOCK_BYTES) -> DataFrame:
    """Store the rows of ``texts`` in files of about ``most`` bytes; returns their list (block, path)."""
    folder = run_dir(texts.sparkSession, "blocks")
    return materialize(texts.mapInArrow(_pack(folder, texts.columns, most), "block long, path string"))


def join_blocks(blocks: DataFrame, rows: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``work`` makes of each block's list entry and the ``rows`` meant for it.

    The number of tasks is given, as the list looks too small to be worth more than one.
    """
    tasks = max(1, min(blocks.count(), 10_000))
    left, right = (side.repartition(tasks, "block").groupBy("block") for side in (blocks, rows))
    return left.cogroup(right).applyInArrow(work, schema)
