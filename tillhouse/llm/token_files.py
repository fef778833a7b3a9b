"""A sharded corpus of token ids on shared storage, for streaming or random access in training.

Directory layout::

    shards/   bit-packed ids (see `bit_packing`); sorting by file name gives ``doc_id`` order
    index/    Parquet: doc_id, shard, offset (token offset within the shard), n_tokens
    listing/  Parquet: shard, shard_start (global token offset of the shard); written last

Each task attempt writes uniquely named shards, and only shards in the committed index are read.
A lost executor or a retried task therefore leaves at most some orphaned files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    as_uint32_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
)
from tillhouse.llm.batches import SLICE_BYTES, byte_sizes, slice_by_size
from tillhouse.llm.bit_packing import (
    BLOCK_IDS,
    PackedReader,
    PackedWriter,
    min_bit_width,
)
from tillhouse.session import ship_library
from tillhouse.sources.files import SharedPath

TOKENS_PER_SHARD = 2**27
_TOKENS_PER_SLICE = 2**20
_INDEX_SCHEMA = "doc_id bigint, shard string, offset bigint, n_tokens bigint"
_SHARD_LISTING_SCHEMA = "shard string, shard_start bigint"


def write_token_files(
    documents: DataFrame,
    content: Column,
    corpus_dir: str,
    vocabulary_size: int,
    end_id: int | None = None,
    encode: Callable[[pa.Array], pa.Array] | None = None,
    shard_ids: int = TOKENS_PER_SHARD,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write each document's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    ``content`` is an array of token ids, or text that ``encode`` tokenizes in the write task.
    Shards roll over at a document boundary once they hold about ``shard_ids`` tokens.

    Every row is written: null ``doc_id`` values sort first and duplicates are adjacent. A null
    array is treated as empty. A null token id, or one that overflows the bit width, fails the job.
    ``corpus_dir`` must be new.
    """
    spark = documents.sparkSession
    ship_library(spark)
    if SharedPath(spark, corpus_dir).children():
        raise FileExistsError(corpus_dir)
    SharedPath(spark, f"{corpus_dir}/shards").make_folder()
    write_partition = partial(
        _write_shards,
        location=_get_shard_uri(spark, corpus_dir),
        bits=min_bit_width(vocabulary_size),
        end_id=end_id,
        encode=encode,
        shard_ids=shard_ids,
        block_ids=block_ids,
    )
    sorted_docs = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    contents = sorted_docs.select(
        F.col("doc_id").cast("long"), content.alias("content")
    )
    contents.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{corpus_dir}/index"
    )

    # The unpartitioned window sees one row per shard: under a million for 100 TB of text.
    shard_sizes = (
        _read_index(spark, corpus_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{corpus_dir}/listing"
    )


def read_token_files(
    spark: SparkSession,
    corpus_dir: str,
    predicate: Column | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset) and ``ids`` for each document.

    ``predicate`` filters on ``doc_id``; blocks with no matching document are skipped.
    With ``as_bytes``, ``ids`` is a binary column of little-endian uint32 values, not an array.
    """
    ship_library(spark)
    index = _read_index(spark, corpus_dir)
    doc_locations = (index if predicate is None else index.filter(predicate)).join(
        spark.read.schema(_SHARD_LISTING_SCHEMA).parquet(f"{corpus_dir}/listing"),
        "shard",
    )
    read_partition = partial(
        _read_shards, location=_get_shard_uri(spark, corpus_dir), as_bytes=as_bytes
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return (
        doc_locations.withColumn("start", F.col("shard_start") + F.col("offset"))
        .sortWithinPartitions("shard", "offset", "n_tokens")
        .mapInArrow(read_partition, f"doc_id bigint, start bigint, ids {ids_type}")
    )


def _read_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{corpus_dir}/index")


def _get_shard_uri(spark: SparkSession, corpus_dir: str) -> str:
    """Return the shard directory as a URI supported by PyArrow filesystems."""
    location = quote(SharedPath(spark, f"{corpus_dir}/shards").absolute(), safe=":/@")
    return location.replace("s3a://", "s3://", 1)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    location: str,
    bits: int,
    end_id: int | None,
    encode: Callable[[pa.Array], pa.Array] | None,
    shard_ids: int,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, shard_dir = fs.FileSystem.from_uri(location)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid4().hex[:12]
    writer, shard_name, shard_count = None, "", 0
    for batch in batches:
        for row_slice in slice_by_size(
            byte_sizes(batch["content"]), min(SLICE_BYTES, shard_ids)
        ):
            if writer is None:
                shard_name = f"{partition_id:07d}-{shard_count:05d}-{attempt_id}.tok"
                shard_count = shard_count + 1
                stream = filesystem.open_output_stream(f"{shard_dir}/{shard_name}")
                writer = PackedWriter(stream, bits, block_ids)
            content = batch["content"][row_slice]
            ids, lengths = _append_end_id(
                encode(content) if encode else content, end_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": pa.repeat(shard_name, len(lengths)),
                    "offset": writer.count + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                }
            )
            writer.write(ids)
            if writer.count >= shard_ids:
                writer.close()
                writer = None
    if writer is not None:
        writer.close()


def _append_end_id(
    id_lists: pa.Array, end_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id``, if set, to each document; return the flat ids and document lengths."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lengths = list_lengths(id_lists)
    if end_id is None:
        return ids, lengths
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def _read_shards(
    batches: Iterator[pa.RecordBatch], location: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, shard_dir = fs.FileSystem.from_uri(location)
    for batch in batches:
        for run in _contiguous_runs(batch):
            with filesystem.open_input_file(
                f"{shard_dir}/{run['shard'][0].as_py()}"
            ) as stream:
                reader = PackedReader(stream)
                for row_slice in slice_by_size(
                    run["n_tokens"].to_numpy(), _TOKENS_PER_SLICE
                ):
                    offsets = lengths_to_offsets(run["n_tokens"][row_slice].to_numpy())
                    ids = reader.read(
                        run["offset"][row_slice.start].as_py(), int(offsets[-1])
                    )
                    id_lists = list_array(offsets, ids.view(np.int32))
                    id_lists = as_uint32_bytes(id_lists) if as_bytes else id_lists
                    yield run[row_slice].select(["doc_id", "start"]).append_column(
                        "ids", id_lists
                    )


def _contiguous_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield runs of documents that are contiguous within a shard and can be read sequentially."""
    shard_indices = batch["shard"].dictionary_encode().indices.to_numpy()
    offsets = batch["offset"].to_numpy()
    lengths = batch["n_tokens"].to_numpy()
    is_run_start = np.diff(shard_indices, prepend=-1) != 0
    is_run_start[1:] |= offsets[1:] != offsets[:-1] + lengths[:-1]
    for start, end in pairwise([*np.flatnonzero(is_run_start).tolist(), len(batch)]):
        yield batch[start:end]
