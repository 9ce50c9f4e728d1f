"""Exact duplicates, found by merging counting quotient filters and verified byte by byte."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.llm.common import Scratch, join_saved
from kernelframe.sources.tables import read_table

# Fingerprints a task gathers before it packs them into a filter.
FILTER_ROWS = 1 << 22
# Fingerprints of one filter block, the range of fingerprints that one task merges.
BLOCK_ROWS = 1 << 20

FILTER_SCHEMA = "block long, size long, slots binary, remainders binary, repeated binary, counts binary"


def pack_filter(prints: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """A counting quotient filter of sorted distinct fingerprints below 2**bits.

    The upper part of a fingerprint, its quotient, is a slot number and isn't
    stored: ``slots`` says in unary how many remainders each slot holds, which
    takes about two bits per fingerprint.  The lower parts follow in order, in
    as few bytes as hold them.  Only counts above one are kept.
    """
    n = len(prints)
    quotient_bits = min(max(n - 1, 1).bit_length(), bits)
    rest = bits - quotient_bits
    slot = (prints >> np.uint64(rest)).astype(np.int64)
    unary = np.zeros(n + (1 << quotient_bits), np.uint8)
    unary[np.arange(n) + slot] = 1
    remainders = (prints & np.uint64((1 << rest) - 1)).astype("<u8")
    repeated = np.flatnonzero(counts > 1)
    return {"size": n, "slots": np.packbits(unary).tobytes(),
            "remainders": remainders.view(np.uint8).reshape(n, 8)[:, :-(-rest // 8)].tobytes(),
            "repeated": repeated.astype("<u4").tobytes(), "counts": counts[repeated].astype("<i8").tobytes()}


def unpack_filter(packed: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts, exactly as they were packed."""
    n = packed["size"]
    rest = bits - min(max(n - 1, 1).bit_length(), bits)
    slot = np.flatnonzero(np.unpackbits(np.frombuffer(packed["slots"], np.uint8))) - np.arange(n)
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :-(-rest // 8)] = np.frombuffer(packed["remainders"], np.uint8).reshape(n, -(-rest // 8))
    counts = np.ones(n, np.int64)
    counts[np.frombuffer(packed["repeated"], "<u4")] = np.frombuffer(packed["counts"], "<i8")
    return (slot.astype(np.uint64) << np.uint64(rest)) | wide.view("<u8").ravel(), counts


def merge_counts(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with their counts added up."""
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    firsts = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]])) if len(prints) else np.zeros(0, np.int64)
    return prints[firsts], np.add.reduceat(counts[order], firsts) if len(firsts) else counts


def repeated_prints(prints: DataFrame, n_rows: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Fingerprints that occur more than once in a column of 64-bit numbers.

    Each task packs its rows into one filter per block, a range of
    fingerprints.  A block's filters merge without loss, as they hold whole
    fingerprints in order.  The number of blocks grows with the rows, so a
    merge stays small, and a fingerprint shared by most rows enters it once
    per filter.
    """
    block_bits = max((n_rows // block_rows).bit_length(), 1)
    bits = 64 - block_bits

    def pack(gathered):
        found, counts = merge_counts(np.concatenate(gathered).view(np.uint64), np.ones(sum(map(len, gathered)), np.int64))
        blocks = (found >> np.uint64(bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        inner = found & np.uint64((1 << bits) - 1)
        rows = [{"block": int(blocks[a]), **pack_filter(inner[a:b], counts[a:b], bits)}
                for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(found)])]
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("block", pa.int64()), ("size", pa.int64()), *((c, pa.binary()) for c in ("slots", "remainders", "repeated", "counts"))]))

    def build(batches):
        gathered = []
        for batch in batches:
            gathered.append(batch.column(0).to_numpy(zero_copy_only=False))
            if sum(map(len, gathered)) >= FILTER_ROWS:
                yield pack(gathered)
                gathered = []
        if sum(map(len, gathered)):
            yield pack(gathered)

    def merge(filters: pa.Table) -> pa.Table:
        parts = [unpack_filter(row, bits) for row in filters.to_pylist()]
        found, counts = merge_counts(*(np.concatenate(side) for side in zip(*parts)))
        block = np.uint64(filters.column("block")[0].as_py()) << np.uint64(bits)
        return pa.table({"print": (found[counts > 1] | block).view(np.int64)})

    return prints.mapInArrow(build, FILTER_SCHEMA).groupBy("block").applyInArrow(merge, "print long")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group documents with identical texts; of each group the row with the largest id stays.

    Returns (doc_id, keep_id, group_size, kept, text_sha256) per row.  A null
    text counts as empty.  Of rows that share id and text exactly one stays,
    so a document loaded twice is kept once.  Rows without an id stay only if
    no copy has one; their group's keep_id is then null.

    Only documents whose fingerprint occurs more than once are compared by
    their bytes.  Copies are counted where they lie before they are shuffled.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "print", F.xxhash64("text"))
    rows = scratch.save(texts.select("doc_id", "print", F.sha2("text", 256).alias("text_sha256"),
                                     F.monotonically_increasing_id().alias("row")), "rows")
    suspects = scratch.save(repeated_prints(rows.select("print"), rows.count(), block_rows), "suspects")
    same = scratch.save(join_saved(texts, suspects, "print").groupBy("print", "text").agg(F.count("*").alias("n"))
                        .where("n > 1").select(F.sha2("text", 256).alias("text_sha256")), "same")
    last = F.max(F.struct("doc_id", "row"))
    groups = scratch.save(join_saved(rows, same, "text_sha256").groupBy("text_sha256").agg(
        last.alias("last"), F.count("*").alias("n")), "groups")
    grouped = join_saved(rows, groups, "text_sha256", "left")
    alone = F.col("n").isNull()
    return grouped.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("last.row"))).alias("kept"), "text_sha256")


def exact_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies, and which copy stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))
