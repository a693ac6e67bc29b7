"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Pieces are dealt at random to groups of bounded size, which are packed side by side by
best-fit decreasing.  A lower bound from dual-feasible functions certifies the number of
sequences.  Sequences with gaps are opened again, and their pieces meet in new groups that
are packed anew, until the bound is met or a round saves nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.llm.common import saved
from gridseries.llm.encoding import encoder
from gridseries.llm.token_files import ROWS
from gridseries.operators.joins import broadcast_if_small
from gridseries.session import new_run_dir

# Pieces in a group, about.
GROUP = 1 << 14


def cut_documents(docs: DataFrame, capacity: int, tokenizer: str, end_id: int,
                  id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, ``piece``, ``start``, ``length``, ``token_ids``.

    The end id counts as the document's last token.  Only the first piece of a longer
    document may be short.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encode_text = encoder(tokenizer).encode
        for batch in batches:
            for row in range(0, len(batch), ROWS):
                part = batch.slice(row, ROWS)
                ids = [encode_text(t or "") + end for t in part.column(1).to_pylist()]
                rows, pieces, starts, lengths = [], [], [], []
                for i, n in enumerate(len(x) // 4 for x in ids):
                    for piece, stop in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                        start = max(0, stop - capacity)
                        rows.append(i)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(stop - start)
                bounds = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), lists], names=schema.names)

    schema = (T.StructType().add(id_col, docs.schema[id_col].dataType).add("piece", "integer")
              .add("start", "long").add("length", "long").add("token_ids", T.ArrayType(T.IntegerType())))
    return docs.select(id_col, text).mapInArrow(cut, schema)


def fewest_sequences(counts: np.ndarray) -> int:
    """A lower bound for the sequences needed; ``counts[x]`` pieces have x tokens.

    For each threshold k the dual-feasible function takes pieces over capacity - k as full
    sequences and leaves out those under k.
    """
    capacity = len(counts) - 1
    tokens = np.concatenate(([0], np.cumsum(counts * np.arange(capacity + 1))))
    pieces = np.concatenate(([0], np.cumsum(counts)))
    k = np.arange(capacity // 2 + 1)
    total = capacity * (pieces[-1] - pieces[capacity - k + 1]) + tokens[capacity - k + 1] - tokens[k]
    return int(-(-total.max() // capacity))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece by best-fit decreasing, and the gap of each sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps, gaps = 0, []  # bit g of open_gaps: there is a sequence with gap g
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                open_gaps ^= 1 << gap
        else:
            chosen, gap = len(gaps), capacity
            gaps.append(0)
        sequence[i], offset[i] = chosen, capacity - gap
        gap -= length
        gaps[chosen] = gap
        by_gap[gap].append(chosen)
        open_gaps |= 1 << gap
    return sequence, offset, np.array(gaps, np.int64)


def _pack_round(pieces: DataFrame, n: int, capacity: int, round_no: int) -> DataFrame:
    """Pack ``n`` pieces in groups; adds ``sequence_id``, ``offset`` and the sequence's ``gap``."""
    # Even few pieces are dealt anew in later rounds, so that others meet.
    groups = max(2 if round_no else 1, -(-n // GROUP))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset, gaps = best_fit(lengths, capacity)
        base = ((round_no << 24) + table.column("group")[0].as_py()) << 24
        return (table.drop_columns(["group"]).append_column("sequence_id", pa.array(base + sequence))
                .append_column("offset", pa.array(offset)).append_column("gap", pa.array(gaps[sequence])))

    schema = T.StructType(list(pieces.schema.fields))
    for name in ("sequence_id", "offset", "gap"):
        schema = schema.add(name, "long")
    place = F.pmod(F.xxhash64(F.lit(round_no), F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("group", place).groupBy("group").applyInArrow(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces (with a ``length`` of 1 to ``capacity``): adds ``sequence_id`` and ``offset``."""
    pieces = saved(pieces)
    # Pieces by length: at most one row for each possible length.
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    bound = fewest_sequences(counts)
    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    waiting, n, done, finished, round_no = pieces.filter(F.col("length") < capacity), int(counts[:-1].sum()), \
        int(counts[-1]), [full], 0
    before = reopened = None
    while n:
        packed = saved(_pack_round(waiting, n, capacity, round_no))
        sequences, closed, left = packed.agg(
            F.sum((F.col("offset") == 0).cast("long")), F.sum(((F.col("offset") == 0) & (F.col("gap") == 0)).cast("long")),
            F.sum((F.col("gap") > 0).cast("long"))).first()
        if before is not None and done + sequences > before:
            finished.append(reopened)  # the pieces stay where the last round had put them
            break
        if done + sequences == bound or done + sequences == before:
            finished.append(packed.drop("gap"))
            break
        before = done + sequences
        finished.append(packed.filter("gap = 0").drop("gap"))
        reopened = packed.filter("gap > 0").drop("gap")
        waiting, n, done = reopened.select(pieces.columns), left, done + closed
        round_no += 1
    out = finished[0]
    for part in finished[1:]:
        out = out.union(part)
    return out


def pack_documents(docs: DataFrame, capacity: int, tokenizer: str, end_id: int,
                   id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents cut and placed: one row per piece, with its ``token_ids``, ``sequence_id`` and ``offset``.

    The pieces of a sequence follow each other from offset 0 without a gap.  A null text has
    only the end id.  Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "pieces")
    # The token ids wait in the shared folder; only lengths take part in the packing.
    cut = cut_documents(docs, capacity, tokenizer, end_id, id_col, text)
    cut.withColumn("piece_key", F.monotonically_increasing_id()).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    places = pack_pieces(pieces.select("piece_key", "length"), capacity).drop("length")
    return pieces.join(broadcast_if_small(places), "piece_key").drop("piece_key")
