"""Token ids of a corpus in ORC files.

Documents are written in ascending id order, one shard per task.  ORC stores the ids in
integer runs; its row indexes and the Bloom filter on document ids let readers skip stripes,
and several tasks can read the stripes of one file.  ``offset`` is the document's place in
its shard, so that a reader can address any token of the corpus.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.llm.encoding import encoder

# Rows handed on at once by a task: long lists of ids should not pile up.
ROWS = 256


def orc_options(id_col: str) -> dict[str, str]:
    return {"orc.compress": "ZSTD", "orc.stripe.size": str(32 << 20), "orc.row.index.stride": "1000",
            "orc.bloom.filter.columns": id_col, "orc.bloom.filter.fpp": "0.01"}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write ``id_col``, ``shard``, ``offset``, ``token_ids``.

    A null text has only the end id.  Rows that repeat an id are all written, next to each
    other; null ids come first.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        encode_text, offset = encoder(tokenizer).encode, 0
        for batch in batches:
            for row in range(0, len(batch), ROWS):
                part = batch.slice(row, ROWS)
                ids = [encode_text(t or "") + end for t in part.column(1).to_pylist()]
                ends = np.cumsum([len(x) // 4 for x in ids])
                bounds = np.concatenate(([0], ends)).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(offset + bounds[:-1].astype(np.int64)), lists],
                    names=[id_col, "shard", "offset", "token_ids"])
                offset += int(ends[-1])

    schema = (T.StructType().add(id_col, docs.schema[id_col].dataType).add("shard", "integer")
              .add("offset", "long").add("token_ids", T.ArrayType(T.IntegerType())))
    (docs.select(id_col, text).repartitionByRange(id_col).sortWithinPartitions(id_col)
     .withColumn("shard", F.spark_partition_id()).mapInArrow(encode, schema)
     .write.options(**orc_options(id_col)).orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored columns and ``start``: the tokens of all documents before this one."""
    stored = spark.read.orc(folder)
    # One row per shard: shards are as many as the tasks that wrote them.
    sizes = stored.groupBy("shard").agg(F.max(F.col("offset") + F.size("token_ids")).alias("n"))
    before, bases = 0, []
    for shard, n in sorted(sizes.collect()):
        bases.append((shard, before))
        before += n
    shards = spark.createDataFrame(bases, "shard int, base long")
    return (stored.join(F.broadcast(shards), "shard")
            .withColumn("start", F.col("base") + F.col("offset")).drop("base"))


def with_checksums(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit integers."""
    def checksum(batches):
        for batch in batches:
            lists = batch.column(2)
            bounds = lists.offsets.to_numpy()
            values = memoryview(np.ascontiguousarray(lists.values.to_numpy())).cast("B")
            sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(bounds).astype(np.int64)),
                 pa.array(sums, pa.int64())], names=[id_col, "start", "n_tokens", "ids_crc32"])

    schema = (T.StructType().add(id_col, tokens.schema[id_col].dataType).add("start", "long")
              .add("n_tokens", "long").add("ids_crc32", "long"))
    return tokens.select(id_col, "start", "token_ids").mapInArrow(checksum, schema)
