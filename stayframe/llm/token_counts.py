"""Token counts of the documents in flat token files that have no index.

Such a file is nothing but token ids of a fixed width, with a separator id after each
document. Blocks of all files are searched for separators in parallel. A document that
runs over block boundaries is stitched together by a prefix scan over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tokens that a task holds at once.
BLOCK_TOKENS = 1 << 21


def read_tokens(uri: str, first: int, n: int, dtype: np.dtype) -> np.ndarray:
    """n tokens of a file from the given one on; fewer at the end of the file."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        data = file.read_at(n * dtype.itemsize, first * dtype.itemsize)
    return np.frombuffer(data, dtype, len(data) // dtype.itemsize)


def separator_positions(files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Rows (file, block, n_tokens, positions) with the places of the separators in each block."""
    width = np.dtype(dtype)
    last = F.ceil(F.col("bytes") / (width.itemsize * block_tokens)).cast("long") - 1
    blocks = files.where(F.col("bytes") >= width.itemsize).select("file", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist(), strict=True):
                tokens = read_tokens(file, block * block_tokens, block_tokens, width)
                found = np.flatnonzero(tokens == separator) + block * block_tokens
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block]), pa.array([block * block_tokens + len(tokens)]), pa.array([found], pa.list_(pa.int64()))], ["file", "block", "end", "positions"])

    return blocks.repartition("file", "block").mapInArrow(search, "file string, block long, end long, positions array<long>")


def token_counts(files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Rows (file, document, n_tokens): tokens of the document-th document of each file, from 0.

    files has the columns file (a URI that every node can read) and bytes (its size); other
    columns are ignored, and a file given twice counts once. The separator itself isn't
    counted; two separators in a row enclose an empty document. Tokens after the last
    separator are a document too. Empty files have no documents, and bytes after the last
    whole token are ignored.
    """
    blocks = separator_positions(files.select("file", "bytes").dropna().distinct(), separator, dtype, block_tokens)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    is_last = F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()
    stitched = blocks.select(
        "file",
        "positions",
        F.coalesce(F.max(F.try_element_at("positions", F.lit(-1))).over(before), F.lit(-1).cast("long")).alias("previous"),
        F.coalesce(F.sum(F.size("positions")).over(before), F.lit(0)).alias("n_before"),
        F.when(is_last, F.col("end")).alias("file_end"),
    )
    # In the last block, the end of the file closes a document that no separator has closed.
    ends = F.when(F.col("file_end") - 1 > F.coalesce(F.try_element_at("positions", F.lit(-1)), "previous"), F.concat("positions", F.array("file_end"))).otherwise(F.col("positions"))
    starts = F.concat(F.array("previous"), F.col("ends"))
    return (
        stitched.withColumn("ends", ends)
        .select("file", "n_before", F.posexplode(F.arrays_zip(F.col("ends"), F.slice(starts, 1, F.size("ends")).alias("starts"))).alias("at", "span"))
        .select("file", (F.col("n_before") + F.col("at")).alias("document"), (F.col("span.ends") - F.col("span.starts") - 1).alias("n_tokens"))
    )
