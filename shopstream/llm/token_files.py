"""A tokenized corpus as flat binary files that a training job can memory-map.

Every shard has three files: ``.ids`` holds the token ids of its documents one
after another as unsigned integers (16 bits where the vocabulary allows, else
32), ``.offsets`` one signed 64-bit integer per document and one for the end,
and ``.keys`` the documents' 64-bit keys.  Offsets count from the shard's own
start.  The Parquet table ``shards`` beside them lists the shards in order with
the number of ids and documents before each, so that position = base + offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm.tokenizing import encoded_texts

SHARDS = "shard int, name string, id_bytes int, documents long, ids long, first_document long, first_id long"
#: Stands for a null key in the key file.
NO_KEY = -(2 ** 63)


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder and folder.startswith("file:"):
        folder = folder.removeprefix("file:")
    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write every document's token ids, then ``end_id``, in ascending order of ``key``.

    ``folder`` must be shared by all executors.  A task writes files under a name
    of its own and reports it, so files of a lost or repeated attempt are never
    listed.  A null text counts as empty, a null key comes first, rows that share
    a key are all kept, other columns are ignored, and an empty table gives an
    empty list of shards.
    """
    spark = documents.sparkSession
    id_bytes = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 2 ** 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _filesystem(folder)
        system.create_dir(path, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex[:12]}"
        lengths, keys = [], []
        with system.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch.column("key").fill_null(NO_KEY).to_numpy(zero_copy_only=False))
                for _, ids in encoded_texts(batch, "text", tokenizer):
                    ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                    out.write(ids.astype(f"<u{id_bytes}").tobytes())
                    lengths.append(len(ids))
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype("<i8")
        for kind, values in (("offsets", offsets), ("keys", np.concatenate([*keys, []]).astype("<i8") if not keys
                                                    else np.concatenate(keys).astype("<i8"))):
            with system.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "documents": len(lengths),
                                           "ids": int(offsets[-1])}])

    ordered = (documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    done = sorted(ordered.mapInArrow(write, "shard long, name string, documents long, ids long").collect())
    done = [r for r in done if r.documents]
    before = list(accumulate(((r.documents, r.ids) for r in done), lambda a, b: (a[0] + b[0], a[1] + b[1]),
                             initial=(0, 0)))
    rows = [(i, r.name, id_bytes, r.documents, r.ids, *b) for i, (r, b) in enumerate(zip(done, before))]
    spark.createDataFrame(rows, SHARDS).coalesce(1).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: ``key``, ``start`` (ids before it) and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, end id included.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _filesystem(folder)

        def load(name: str, dtype: str) -> np.ndarray:
            with system.open_input_file(f"{path}/{name}") as f:
                return np.frombuffer(f.read_buffer(), dtype)

        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids = load(f"{shard['name']}.ids", f"<u{shard['id_bytes']}")
            offsets, keys = load(f"{shard['name']}.offsets", "<i8"), load(f"{shard['name']}.keys", "<i8")
            for at in range(0, len(keys), 500):
                ends = offsets[at:at + 501].tolist()
                part = keys[at:at + 500]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part, pa.int64(), mask=part == NO_KEY),
                    pa.array(offsets[at:at + len(part)] + shard["first_id"], pa.int64()),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                ], ["key", "start", "ids"])

    shards = spark.read.schema(SHARDS).parquet(f"{folder}/shards")
    tasks = max(1, min(shards.count(), 10_000))
    return shards.repartition(tasks, "shard").mapInArrow(read, "key long, start long, ids binary")
