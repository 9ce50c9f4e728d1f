"""Search for benchmark passages in documents, paraphrases included."""

from __future__ import annotations

import math
import re
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.llm.quality import WORD_BYTES
from kernelframe.sources.tables import read_table

# Words per passage; from one passage to the next in items and in documents.
PASSAGE, ITEM_STEP, STEP = 16, 8, 4
# Directions the latent space keeps, and passes that sharpen them.
RANK, PASSES = 128, 3
# Words from the rare end of an item that have to stand together before it is looked for
# there.  The number changes the time, not the result.
CLUES = 5
# Words of a text looked through for such places at a time.
SPAN = 1024
# Benchmark items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
# Slices in which tasks return their part of a vocabulary-sized matrix.
SLICES = 16


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def _starts(n: int, step: int) -> np.ndarray:
    """Passage starts that cover n words, the last passage ending with the text."""
    return np.append(np.arange(0, max(n - PASSAGE, 0), step), max(n - PASSAGE, 0))


def word_frequencies(docs: DataFrame, words: list[bytes]) -> tuple[int, np.ndarray]:
    """Number of documents, and how many hold each of the given words."""
    shared = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(words)})

    def run(batches):
        index, seen, total = shared.value, np.zeros(len(shared.value), dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[[index[w] for w in index.keys() & set(split_words(text))]] += 1
                total += 1
        keys = np.append(np.flatnonzero(seen), len(seen))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int32()), pa.array(np.append(seen, total)[keys], pa.int64())], ["word", "n"])

    counts = np.zeros(len(words) + 1, dtype=np.int64)
    for word, n in docs.select("text").mapInArrow(run, "word int, n long").groupBy(
            "word").agg(F.sum("n")).collect():
        counts[word] = n
    return int(counts[-1]), counts[:-1]


def latent_basis(passages: DataFrame, idf: np.ndarray, rank: int = RANK, passes: int = PASSES) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix A, by randomised iteration.

    ``passages`` has one array of word numbers per row.  Each pass multiplies
    a thin matrix V by A'A: tasks hold some rows of A and return their part of
    the product in slices, which are added by slice.  Only the thin matrix,
    whose size depends on the vocabulary, reaches the driver.
    """
    spark, n_words = passages.sparkSession, len(idf)
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((n_words, min(rank, n_words))))[0]
    cuts = np.linspace(0, n_words, SLICES + 1).astype(int)
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(basis)

        def run(batches):
            v = shared.value
            product = np.zeros_like(v)
            for batch in batches:
                for ids in batch.column(0):
                    ids = ids.values.to_numpy()
                    np.add.at(product, ids, idf[ids, None] * (idf[ids] @ v[ids]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()),
                 pa.array([product[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["slice", "part"])

        def add(group: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(part) for part in group["part"])
            return pd.DataFrame({"slice": group["slice"].iloc[:1], "part": [total.tobytes()]})

        summed = passages.mapInArrow(run, "slice int, part binary").groupBy("slice").applyInPandas(
            add, "slice int, part binary").collect()
        product = np.concatenate([np.frombuffer(r["part"]) for r in sorted(summed)]).reshape(basis.shape)
        basis = np.linalg.qr(product)[0]
        shared.unpersist()
    return basis


def common_order(masks: dict[int, int], length: int, region: list[int]) -> int:
    """Longest common subsequence of an item and a region, as a bit set.

    ``masks`` maps each word of the item to the bits of its places.  Cleared
    bits of the result mark the item's places that lengthen the subsequence,
    so the count within any first part of the item is right as well.
    """
    full = (1 << length) - 1
    open_places = full
    for word in region:
        if match := masks.get(word, 0) & open_places:
            open_places = ((open_places + match) | (open_places - match)) & full
    return open_places


def _margin(length: int) -> int:
    """Words before and after the expected place of an item that are compared with it."""
    return ITEM_STEP + length // 8


def _clues(masks: dict[int, int], length: int, min_overlap: float, idf: np.ndarray) -> tuple[list[int], int]:
    """The rarest words of an item, and how many of them stand wherever the item reaches ``min_overlap``.

    At most length - needed places of the item may be missing, so of any
    larger set of places the rest is there.
    """
    needed = max(math.ceil(min_overlap * length - 1e-6), 1)
    words, spare = [], length - needed
    for word in sorted(masks, key=lambda w: (-idf[w - 1], w)):
        words.append(word)
        spare -= masks[word].bit_count()
        if -spare >= min(CLUES, needed):
            break
    return words, -spare


class BenchmarkIndex:
    """Latent vectors and word places of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, list[bytes], int]], vocabulary: dict, idf: np.ndarray,
                 basis: np.ndarray, min_overlap: float):
        self.vocabulary, self.items, self.min_overlap = vocabulary, [], min_overlap
        # Number 0 stands for every word that no item holds.
        self.latent = np.vstack([np.zeros(basis.shape[1]), idf[:, None] * basis]).astype(np.float32)
        passages, clues, least = [], [], []
        for item_id, words, answer in items:
            ids = [vocabulary[w] for w in words]
            masks: dict[int, int] = {}
            for place, word in enumerate(ids):
                masks[word] = masks.get(word, 0) | 1 << place
            for start in _starts(len(ids), ITEM_STEP).tolist():
                passages.append((len(self.items), start, self.latent[ids[start:start + PASSAGE]].sum(axis=0)))
            rare, n = _clues(masks, len(ids), min_overlap, idf)
            clues += [(word, len(self.items)) for word in rare]
            least.append(n)
            self.items.append((item_id, masks, len(ids), answer))
        clue_words, self.clue_items = np.array(sorted(clues)).T
        self.clue_count = np.bincount(clue_words, minlength=len(idf) + 1)
        self.clue_start = np.cumsum(self.clue_count) - self.clue_count
        self.least, self.length = np.array(least), np.array([length for _, _, length, _ in self.items])
        self.owner = np.array([p[0] for p in passages])
        self.offset = np.array([p[1] for p in passages])
        vectors = np.array([p[2] for p in passages])
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def likely_places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items and the first and last word at which each could begin, in order.

        A region compared with an item can reach the overlap only if it holds
        a number of the item's clues.  Wherever so many stand close enough
        together, the item may begin at any word whose region holds them all.
        """
        margin = _margin(self.length)
        width = self.length + 2 * margin
        widest = int(width.max())
        span, found = max(SPAN, widest), []
        for at in range(0, len(ids), span):
            part = ids[at:at + span + widest]
            count = self.clue_count[part]
            place = np.repeat(np.arange(at, at + len(part)), count)
            nth = self.clue_items[np.arange(len(place)) + np.repeat(self.clue_start[part] - np.cumsum(count) + count, count)]
            order = np.argsort(nth, kind="stable")
            place, nth = place[order], nth[order]
            last = np.arange(len(nth)) + self.least[nth] - 1
            first = np.flatnonzero(last < len(nth))
            last = last[first]
            close = (nth[first] == nth[last]) & (place[last] - place[first] < width[nth[first]])
            first, last, nth = place[first[close]], place[last[close]], nth[first[close]]
            found.append((nth, last - self.length[nth] - margin[nth] + 1, first + margin[nth]))
        nth, low, high = map(np.concatenate, zip(*found))
        order = np.lexsort((low, nth))
        return nth[order], low[order], high[order]

    def search(self, text: str | None, min_cosine: float, min_answer: float) -> list[tuple]:
        """(item_id, start word, cosine, overlap, answer overlap) of each item found in a text."""
        words = split_words(text)
        if not words:
            return []
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        starts = _starts(len(ids), STEP)
        nth_item, low, high = self.likely_places(ids)
        if not len(nth_item):
            return []
        change = np.zeros(len(starts) + 1, dtype=np.int64)
        np.add.at(change, np.searchsorted(starts, low), 1)
        np.add.at(change, np.searchsorted(starts, high + np.maximum(self.length[nth_item] - PASSAGE, 0), "right"), -1)
        starts = starts[np.cumsum(change[:-1]) > 0]
        # One number for item and word; no word lies further than this before or after the text.
        far = len(ids) + 2 * int(self.length.max()) + ITEM_STEP
        keys = nth_item * 3 * far + low
        best: dict[int, tuple] = {}
        for at in range(0, len(starts), 1024):
            part = starts[at:at + 1024]
            places = np.minimum(part[:, None] + np.arange(PASSAGE), len(ids))
            vectors = np.add.reduce(self.latent[np.append(ids, 0)[places.T]])
            cosines = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9) @ self.vectors.T
            rows, cols = np.nonzero(cosines >= min_cosine)
            owners, begins = self.owner[cols], part[rows] - self.offset[cols]
            # Both ends grow from place to place, so the last one that starts early enough decides.
            place = np.searchsorted(keys, owners * 3 * far + begins, "right") - 1
            likely = (place >= 0) & (nth_item[place] == owners) & (begins <= high[place])
            tried = set()
            for row, col, nth, begin in zip(*(x[likely].tolist() for x in (rows, cols, owners, begins))):
                if (nth, begin // STEP) in tried:
                    continue
                tried.add((nth, begin // STEP))
                item_id, masks, length, answer = self.items[nth]
                margin = _margin(length)
                first = max(begin - margin, 0)
                region = ids[first:max(begin + length + margin, 0)].tolist()
                # The item's places whose word stands anywhere in the region bound both overlaps.
                reach = 0
                for word in masks.keys() & set(region):
                    reach |= masks[word]
                if (reach.bit_count() / length < self.min_overlap - 1e-9
                        or (reach >> (length - answer)).bit_count() / answer < min_answer - 1e-9):
                    continue
                left = common_order(masks, length, region)
                overlap = 1 - left.bit_count() / length
                answered = 1 - (left >> (length - answer)).bit_count() / answer
                if overlap >= self.min_overlap and answered >= min_answer and overlap > best.get(nth, (0,) * 4)[3]:
                    best[nth] = (item_id, first, float(cosines[row, col]), overlap, answered)
        return list(best.values())


def _answer_words(text: str, n_words: int) -> int:
    """Words of an item's last sentence, at least one."""
    last = re.split(r"[.?!\n]+", text.rstrip(" .?!\n\r\t"))[-1]
    return min(max(len(split_words(last)), 1), n_words)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.55, min_overlap: float = 0.6,
                            min_answer: float = 0.5, min_words: int = 5,
                            items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or reworded.

    Returns one row (doc_id, item_id, start_word, cosine, overlap,
    answer_overlap) per document and item.  Overlapping passages of every
    document are compared with those of the items in a latent space of their
    TF-IDF vectors, with document frequencies taken over all documents.  A
    candidate counts if ``min_overlap`` of the item's words stand there in the
    same order, and ``min_answer`` of those of its last sentence.

    Null or empty texts match nothing, on either side; items under
    ``min_words`` words are too common to look for; repeated items are
    reported once, repeated documents each time.  The benchmark is searched in
    blocks of bounded size, each in one pass over the documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = max(1, math.ceil(items.count() / items_per_pass))
    schema = "doc_id long, item_id long, start_word int, cosine double, overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for nth in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == nth)
        rows = [(r["item_id"], split_words(r["text"]), r["text"]) for r in own.orderBy("item_id", "text").collect()]
        rows = [(i, words, _answer_words(text, len(words))) for i, words, text in rows if len(words) >= max(min_words, 1)]
        if not rows:
            continue
        names = sorted({w for _, words, _ in rows for w in words})
        total, seen = word_frequencies(docs, names)
        idf = np.log((total + 1.0) / (seen + 1.0)) + 0.05
        number = {w: i + 1 for i, w in enumerate(names)}
        passages = [([number[w] - 1 for w in words[a:a + PASSAGE]],) for _, words, _ in rows for a in _starts(len(words), ITEM_STEP).tolist()]
        basis = latent_basis(spark.createDataFrame(passages, "words array<int>"), idf)
        index = spark.sparkContext.broadcast(BenchmarkIndex(rows, number, idf, basis, min_overlap))

        def run(batches, index=index):
            for batch in batches:
                hits = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                        for hit in index.value.search(text, min_cosine, min_answer)]
                columns = list(zip(*hits)) or [()] * 6
                types = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 [part.split(" ")[0] for part in schema.split(", ")])

        found = found.unionByName(docs.mapInArrow(run, schema))
    return found


def benchmark_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item found in it."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
