"""Token ids of a corpus as flat binary files for training.

Documents lie in id order over numbered files.  ``<name>.tokens`` holds ids as unsigned
little-endian integers and nothing else (16 bits if the vocabulary fits, else 32);
``<name>.offsets`` holds 64-bit integers: where each document begins in the file, and the end.
The table ``files`` has each file's ``base``, the number of ids in all files before it, from a
prefix sum over the files; the table ``documents`` has each document's file and place.  A
reader maps the files into memory and touches only the pages that it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.words import WordEncoder

#: Documents handed on at a time, which bounds the memory of a reading task.
ROWS = 1000


class TextEncoder:
    """Encodes texts with a saved tokenizer to ids in the files' format."""

    def __init__(self, saved: str):
        self.words = WordEncoder(saved)
        self.dtype = "<u2" if self.words.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def encode(self, text: str) -> bytes:
        return self.words.encode(text).astype(self.dtype).tobytes()


def opened(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    local = folder.removeprefix("file:")
    return (pafs.LocalFileSystem(), "/" + local.lstrip("/")) if local != folder or folder.startswith("/") else pafs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every document, add ``end_id`` and write the ids under ``folder``, in ascending id order.

    ``folder`` must be new and in a store that all executors reach and pyarrow can write.  A null
    text is encoded as the empty text.  Null ids come first; rows with equal ids stay side by side.
    An attempt of a task writes files of its own names, and the tables name those of the
    attempts that counted, so a lost executor leaves at most files that no table names.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as saved:
        shared = spark.sparkContext.broadcast(TextEncoder(saved.read()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, name = shared.value, TaskContext.get().partitionId(), uuid.uuid4().hex
        end, offsets, tokens = np.array([end_id], encoder.dtype).tobytes(), [0], None
        store, path = opened(folder)
        for batch in batches:
            if tokens is None:
                store.create_dir(f"{path}/tokens")
                tokens = store.open_output_stream(f"{path}/tokens/{name}.tokens")
            first = len(offsets) - 1
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "") + end
                tokens.write(ids)
                offsets.append(offsets[-1] + len(ids) // len(end))
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * n), pa.array([part] * n, pa.int32()), pa.array(range(first, first + n), pa.int64()), pa.array(np.diff(offsets[first:]))],
                ["id", "file", "part", "place", "n_tokens"],
            )
        if tokens is not None:
            tokens.close()
            with store.open_output_stream(f"{path}/tokens/{name}.offsets") as out:
                out.write(np.array(offsets, "<i8").tobytes())

    ordered = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    id_type = ordered.schema["id"].dataType.simpleString()
    ordered.mapInArrow(write, f"id {id_type}, file string, part int, place bigint, n_tokens bigint").write.parquet(f"{folder}/documents")
    files = spark.read.parquet(f"{folder}/documents").groupBy("file", "part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).withColumn("dtype", F.lit(shared.value.dtype)).write.parquet(f"{folder}/files")


def mapped(store: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where it lies in a mounted folder, else fetched."""
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document of ``folder`` back.

    Returns ``id``; ``start bigint``, the number of ids of all documents before it; ``n_tokens bigint``;
    and ``ids binary``, unsigned little-endian 32-bit integers whatever the width in the files.
    """
    docs = spark.read.parquet(f"{folder}/documents")
    files = spark.read.parquet(f"{folder}/files").select("file", "base", "dtype")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        name = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                starts, sizes, ids = [], [], []
                for file, place, base, dtype in zip(*(part.column(i).to_pylist() for i in range(1, 5)), strict=True):
                    if file != name:
                        name = file
                        tokens = mapped(store, f"{path}/tokens/{file}.tokens", dtype)
                        offsets = mapped(store, f"{path}/tokens/{file}.offsets", "<i8")
                    begin, end = map(int, offsets[place : place + 2])
                    starts.append(base + begin)
                    sizes.append(end - begin)
                    ids.append(tokens[begin:end].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], ["id", "start", "n_tokens", "ids"])

    placed = docs.join(files, "file").select("id", "file", "place", "base", "dtype")
    id_type = docs.schema["id"].dataType.simpleString()
    return placed.mapInArrow(read, f"id {id_type}, start bigint, n_tokens bigint, ids binary")
