"""SimHash fingerprints and groups of near-duplicate documents."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.llm.common import Scratch, join_saved
from kernelframe.llm.components import connected_components
from kernelframe.sources.tables import read_table

# Shingles hashed at a time, which bounds memory on very long texts.
CHUNK = 1 << 16
# Postings up to this many fingerprints are compared pairwise; longer ones
# are linked through shared neighbours, which never compares pairs.
PAIRWISE = 32

# Index keys: every set of four byte positions whose numbers XOR to 0.  Any two
# positions lie outside three of these sets together, any one outside seven.
BYTE_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
# Postings that two fingerprints surely share if they differ in one or two bits.
MIN_SHARED = {1: 7, 2: 3}

# Row b: the eight bits of byte b, lowest first.
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included, as a signed number.

    Words are split at ASCII blanks with A-Z lower-cased.  Fewer words than a
    shingle form one; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle_words + 1, 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist()))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[at:at + CHUNK]], dtype="<u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
        counts += (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS).ravel()
    bits = np.packbits(counts * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row, fingerprints as signed 64-bit numbers."""
    def run(batches):
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _byte_keys(fingerprint: Column) -> Column:
    """Posting keys: each set of byte positions with the bytes found there."""
    masks = [_signed(sum(0xFF << 8 * i for i in positions)) for positions in BYTE_SETS]
    return F.array(*[F.struct(F.lit(i).alias("slot"), fingerprint.bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)])


def frequent_pairs(postings: DataFrame, min_shared: int) -> DataFrame:
    """(a, b) of all fingerprints a < b that meet in at least ``min_shared`` postings."""
    lists = postings.groupBy("slot", "key").agg(F.collect_list("fingerprint").alias("others"))
    met = lists.select("others", F.explode("others").alias("a")).select(
        "a", F.explode(F.filter("others", lambda other: other > F.col("a"))).alias("b"))
    return met.groupBy("a", "b").agg(F.count("*").alias("shared")).where(F.col("shared") >= min_shared).select("a", "b")


def _neighbour_keys(fingerprint: Column, max_bits: int) -> Column:
    """Keys that two fingerprints share exactly if they differ in at most max_bits bits.

    For two bits: the fingerprint and all that differ from it in one bit.  For
    one bit: the fingerprint with each bit cleared in turn, and which it was.
    """
    bits = [_signed(1 << b) for b in range(64)]
    if max_bits == 2:
        keys = [(0, fingerprint)] + [(0, fingerprint.bitwiseXOR(F.lit(b))) for b in bits]
    else:
        keys = [(i, fingerprint.bitwiseAND(F.lit(~b))) for i, b in enumerate(bits)]
    return F.array(*[F.struct(F.lit(slot).alias("slot"), key.alias("key")) for slot, key in keys])


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, pairwise: int = PAIRWISE,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` (0 to 2) differing bits.

    Returns (doc_id, fingerprint, component_id), the last being the smallest
    doc_id reachable over links.  Texts without words share fingerprint zero
    and are linked like any others.  Rows without an id take part, but can't
    name a group that has other rows; repeated rows are returned repeated.

    Equal fingerprints are merged first, so exact copies cost one entry.  An
    index lists fingerprints by the bytes at four positions; pairs that meet
    in as many postings as a link guarantees have their bits compared.  A
    pair with a long posting in common is found through shared neighbours.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(simhash(docs, shingle_words, id_col, text_col), "prints")
    distinct = scratch.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "distinct")
    if max_bits == 0:
        return join_saved(prints, distinct.withColumnRenamed("rep", "component_id"), "fingerprint").select(
            "doc_id", "fingerprint", "component_id")

    fp = F.col("fingerprint")
    postings = distinct.select("fingerprint", F.explode(_byte_keys(fp)).alias("k")).select("fingerprint", "k.*")
    sizes = scratch.save(postings.groupBy("slot", "key").agg(F.count("*").alias("n")).where("n > 1"), "sizes")
    shared = join_saved(postings, sizes, ["slot", "key"])
    links = frequent_pairs(shared.where(F.col("n") <= pairwise), MIN_SHARED[max_bits]).where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)

    crowded = scratch.save(shared.where(F.col("n") > pairwise).select("fingerprint").distinct(), "crowded")
    around = crowded.select("fingerprint", F.explode(_neighbour_keys(fp, max_bits)).alias("k")).groupBy("k").agg(
        F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
    links = links.unionByName(around.select(F.explode("near").alias("a"), F.array_min("near").alias("b")))

    found = connected_components(links, scratch)
    linked = scratch.save(distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "rep", F.coalesce("component", "fingerprint").alias("component")), "linked")
    lowest = scratch.save(linked.groupBy("component").agg(F.min("rep").alias("component_id")), "lowest")
    groups = scratch.save(join_saved(linked, lowest, "component").select("fingerprint", "component_id"), "groups")
    return join_saved(prints, groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
