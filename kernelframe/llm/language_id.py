"""Language identification from character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.functions.columns import uniform
from kernelframe.llm.ftrl import FtrlSoftmax, fit_temperature, softmax
from kernelframe.sources.tables import read_table

UNDETERMINED = "und"
# N-grams of one to three characters fall into this many buckets.
BUCKETS = 1 << 15
# Labelled documents per language the classifier is fitted on, at most about.
SAMPLE_PER_LANGUAGE = 1500


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's character 1- to 3-grams, lower-cased, and how often each occurs."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    one = c * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (c[1:] + np.uint32(1))) * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ (c[2:] + np.uint32(2))) * np.uint32(0xC2B2AE3D)
    counts = np.bincount(np.concatenate([one, two, three]) >> np.uint32(17), minlength=BUCKETS)
    index = np.flatnonzero(counts)
    return index, counts[index]


def _features(index: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF of one text, scaled to length one."""
    value = (1.0 + np.log(counts)) * idf[index]
    return value / max(np.sqrt(value @ value), 1e-12)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts and, per bucket, how many hold one of its n-grams.

    Each task returns one count per bucket, so what is shuffled doesn't
    depend on the number of documents.
    """
    def run(batches):
        seen, total = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    seen[ngram_counts(text)[0]] += 1
                    total += 1
        keys = np.append(np.flatnonzero(seen), BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int32()), pa.array(np.append(seen, total)[keys], pa.int64())], ["bucket", "n"])

    rows = texts.mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS + 1, dtype=np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return int(counts[BUCKETS]), counts[:BUCKETS]


def _sampled_features(docs: DataFrame, per_language: int) -> list:
    """(label, buckets, counts) of a repeatable sample of labelled documents."""
    totals = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return []
    rate = F.lit(0.0)
    for lang, n in totals.items():
        rate = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(rate)

    def run(batches):
        for batch in batches:
            rows = [(lang, *ngram_counts(text)) for lang, text in
                    zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if text]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                 pa.array([r[2].astype(np.float32) for r in rows], pa.list_(pa.float32()))], ["lang", "index", "counts"])

    picked = docs.where(uniform(3, F.col("doc_id")) < rate).select("lang", "text")
    table = picked.mapInArrow(run, "lang string, index array<int>, counts array<float>").toArrow()
    return [(lang, index.values.to_numpy(), counts.values.to_numpy())
            for lang, index, counts in zip(table["lang"].to_pylist(), table["index"], table["counts"])]


def train_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 2) -> dict:
    """Fit languages, weights, document frequencies and temperature on labelled documents.

    ``docs`` has doc_id, text and lang.  Document frequencies cover all of
    it; the classifier sees about ``per_language`` documents of each language,
    a fifth of which only sets the temperature.  Texts that are null or empty
    and rows without a language teach nothing; without any rows the model
    knows no language and answers "und".
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    total, seen = document_frequencies(docs.select("text"))
    idf = np.log((1.0 + total) / (1.0 + seen)) + 0.1
    rows = sorted(_sampled_features(docs, per_language), key=lambda r: (r[0], len(r[1]), float(r[2].sum()), r[1].tobytes()))
    languages = sorted({r[0] for r in rows})
    labels = np.array([languages.index(r[0]) for r in rows], dtype=np.int64)
    values = [(index, _features(index, counts, idf)) for _, index, counts in rows]
    model = FtrlSoftmax(BUCKETS, max(len(languages), 1), l1=0.05)
    held = np.arange(len(rows)) % 5 == 4
    weights = model.fit([v for v, h in zip(values, held) if not h], labels[~held], epochs)
    logits = np.array([value @ weights[index] for (index, value), h in zip(values, held) if h])
    temperature = fit_temperature(logits, labels[held])
    return {"languages": languages, "weights": (weights / temperature).astype(np.float32), "idf": idf}


def predict_language(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row; "und" with score 0 for a text that is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        languages, weights, idf = (shared.value[k] for k in ("languages", "weights", "idf"))
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                if not languages or not text or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0))
                    continue
                index, counts = ngram_counts(text)
                chances = softmax(_features(index, counts, idf) @ weights[index])
                best = int(np.argmax(chances))
                found.append((languages[best], float(chances[best])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, set aside for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
