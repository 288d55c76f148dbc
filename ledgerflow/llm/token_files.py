"""Read and write token ids as compressed, checksummed blocks, sorted by ascending document id.

The output directory contains ``blocks``, with one file per shard of consecutive blocks, and ``shards``, which
stores each shard's token offset and is written last. Both are Parquet, so Spark commits them safely on any file
system. Each ``block`` is a binary value that can be decoded independently. Its layout is little-endian::

    magic "TOK1" | CRC-32 of the remaining bytes | CRC-32 of the ids | vocabulary size | document count | index bytes
    index, zlib-compressed: delta-encoded document ids (64 bits), null flags, token counts
    token ids, range coded
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import column
from ledgerflow.llm import range_coder
from ledgerflow.llm.arrays import (
    WorkerSingleton,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from ledgerflow.llm.expressions import text_or_empty
from ledgerflow.llm.frames import limit_arrow_batches
from ledgerflow.llm.vocabulary import (
    Encoder,
    supports_word_cache,
    library_encoder,
    read_tokenizer_json,
)
from ledgerflow.operators.joins import lookup
from ledgerflow.operators.ordered import with_running_sum
from ledgerflow.operators.skew import estimate_input_bytes
from ledgerflow.session import MAX_PARTITIONS, SHUFFLE_PARTITIONS

IDS_PER_BLOCK = 1 << 21

_MAGIC = b"TOK1"
_SEAL, _HEADER = "<4sI", "<IIII"
_SEAL_BYTES = struct.calcsize(_SEAL)
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCKS_SCHEMA = "shard int, first_id long, n_ids long, n_documents int, block binary"
_SHARDS_SCHEMA = "shard int, ids_before long"
_TEXT_BYTES_PER_BATCH = 3 << 20


class CorruptBlockError(ValueError):
    """Raised when a block fails its integrity checks."""


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Encode each full text with the tokenizers library, append ``end_id``, and write to the new directory ``path``.

    A block ends with the document that brings it to ``block_ids`` tokens. Null or empty text yields only ``end_id``.
    The key must be an integer. Nulls sort first, and rows with duplicate keys are all written in deterministic order.
    """
    spark = documents.sparkSession
    limit_arrow_batches(spark)
    definition = read_tokenizer_json(tokenizer_file)
    encoder = WorkerSingleton(
        spark, library_encoder, definition, supports_word_cache(definition)
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            _encode_batch(batch, encoder.get(), end_id)
            for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH)
        )
        token_offset = 0
        for rows in _group_into_blocks(encoded, block_ids):
            num_tokens = len(rows["ids"].flatten())
            block = pack_block(rows["key"], rows["ids"])
            metadata = {
                "first_id": [token_offset],
                "n_ids": [num_tokens],
                "n_documents": pa.array([len(rows)], pa.int32()),
            }
            yield pa.record_batch(
                {"shard": rows["shard"][:1], **metadata, "block": [block]}
            )
            token_offset += num_tokens

    texts = documents.select(
        column(key).cast("long").alias("key"), text_or_empty(text).alias("text")
    )
    ordered = texts.repartitionByRange(
        _estimate_shard_count(texts), "key", F.xxhash64("text")
    )
    ordered = ordered.sortWithinPartitions("key", F.xxhash64("text")).withColumn(
        "shard", F.spark_partition_id()
    )
    ordered.mapInArrow(pack_shard, _BLOCKS_SCHEMA).write.parquet(
        f"{path}/blocks", compression="none"
    )

    shard_totals = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
        .withColumn("all", F.lit(1))
    )
    running_totals = with_running_sum(
        shard_totals, ["all"], ["shard"], "n_ids", "through"
    )
    running_totals.select(
        "shard", (F.col("through") - F.col("n_ids")).alias("ids_before")
    ).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, key: str = "doc_id", packed: bool = False
) -> DataFrame:
    """Return one row per document: ``key``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers. A corrupt block
    fails the read with ``CorruptBlockError``.
    """

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in zip(
                batch["start"].to_pylist(), batch["block"], strict=True
            ):
                keys, token_lists = unpack_block(block.as_py())
                ids, offsets = flatten_lists(token_lists)
                if packed:
                    buffers = [
                        None,
                        *map(
                            pa.py_buffer,
                            (
                                (4 * offsets).astype(np.int32),
                                _ids_to_bytes(ids.to_numpy()),
                            ),
                        ),
                    ]
                    token_lists = pa.Array.from_buffers(pa.binary(), len(keys), buffers)
                yield pa.record_batch(
                    {
                        "key": keys,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": token_lists,
                    }
                )

    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    blocks_with_offsets = lookup(_read_blocks(spark, path), shards, ["shard"], "inner")
    blocks = blocks_with_offsets.select(
        (F.col("ids_before") + F.col("first_id")).alias("start"), "block"
    )
    schema = f"key long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return blocks.mapInArrow(unpack_blocks, schema).withColumnRenamed("key", key)


def pack_block(keys: pa.Array, token_lists: pa.ListArray) -> bytes:
    """Serialize document keys and token ids into a block."""
    values, offsets = flatten_lists(token_lists)
    ids = values.to_numpy()
    key_deltas = np.diff(keys.fill_null(0).to_numpy(), prepend=0)
    index_columns = (
        key_deltas.astype("<i8"),
        np.asarray(keys.is_null()),
        np.diff(offsets).astype("<u4"),
    )
    index = zlib.compress(b"".join(array.tobytes() for array in index_columns))
    vocab_size = int(ids.max()) + 1
    header = struct.pack(
        _HEADER, zlib.crc32(_ids_to_bytes(ids)), vocab_size, len(keys), len(index)
    )
    body = header + index + range_coder.encode(ids, vocab_size)
    return struct.pack(_SEAL, _MAGIC, zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, pa.ListArray]:
    """Deserialize a block into keys and token ids, verifying checksums before and after decoding."""
    body = block[_SEAL_BYTES:]
    if not body or block[:_SEAL_BYTES] != struct.pack(_SEAL, _MAGIC, zlib.crc32(body)):
        raise CorruptBlockError("The bytes of a block do not match its checksum")
    checksum, vocab_size, num_documents, index_bytes = struct.unpack_from(_HEADER, body)
    index = zlib.decompress(body[_HEADER_BYTES : _HEADER_BYTES + index_bytes])
    keys = np.frombuffer(index, "<i8", num_documents).cumsum()
    null_mask = np.frombuffer(index, bool, num_documents, 8 * num_documents)
    offsets = lengths_to_offsets(
        np.frombuffer(index, "<u4", num_documents, 9 * num_documents)
    )
    ids = range_coder.decode(
        body[_HEADER_BYTES + index_bytes :], int(offsets[-1]), vocab_size
    )
    if zlib.crc32(_ids_to_bytes(ids)) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return pa.array(keys, mask=null_mask), to_list_array(ids, offsets)


def _ids_to_bytes(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _estimate_shard_count(texts: DataFrame) -> int:
    """Estimate one shard per input split, or use the shuffle partition count if the input size is unknown or huge."""
    spark = texts.sparkSession
    num_splits = math.ceil(
        estimate_input_bytes(texts) / spark._jconf.filesMaxPartitionBytes()
    )
    if num_splits > 32 * MAX_PARTITIONS:
        return int(spark.conf.get(SHUFFLE_PARTITIONS))
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(1, math.ceil(num_splits / parallelism))


def _encode_batch(
    batch: pa.RecordBatch, encode: Encoder, end_id: int
) -> pa.RecordBatch:
    ids, offsets = flatten_lists(encode(batch["text"]))
    terminated_ids = to_list_array(
        np.insert(ids.to_numpy(), offsets[1:], end_id),
        offsets + np.arange(len(offsets)),
    )
    return batch.drop_columns("text").append_column("ids", terminated_ids)


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (offsets := flatten_lists(buffer["ids"])[1])[-1] >= block_ids:
            end = np.searchsorted(offsets, block_ids)
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer
