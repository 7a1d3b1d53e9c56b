"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  The weights are learned
with follow-the-regularised-leader under an elastic-net penalty, which leaves most
of them at zero, and a temperature makes the probabilities match the hit rate on
rows that the weights have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.llm.characters import letter_texts, ngram_buckets
from healthspark.llm.textbatches import extended_schema
from healthspark.sources.tables import read_table

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
BUCKETS = 1 << 13
#: Labelled texts from which the weights are learned, at most.
TRAINING_ROWS = 3000


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return tfidf(buckets, counts, self.idf) @ self.weights[buckets]

    def predict(self, buckets: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if len(buckets) == 0 or not self.languages:
            return UNDETERMINED, 0.0
        chances = softmax(self.logits(buckets, counts) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def tfidf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF weights of one text's buckets."""
    weights = np.log1p(counts) * idf[buckets]
    return weights / max(np.linalg.norm(weights), 1e-12)


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-gram buckets of each whole text, and how often each occurs."""
    for codes in letter_texts(column):
        counts = np.bincount(ngram_buckets(codes, NGRAM_SIZES, BUCKETS), minlength=BUCKETS)
        buckets = np.flatnonzero(counts)
        yield buckets, counts[buckets]


def _bucket_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each bucket occurs; the last row counts the texts."""
    seen = np.zeros(BUCKETS + 1, dtype=np.int64)
    for batch in batches:
        for buckets, _ in text_features(batch.column("text")):
            seen[buckets] += 1
            seen[BUCKETS] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(seen)], names=["bucket", "n"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(text_features(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("lang"),
                pa.array([buckets.astype(np.int32) for buckets, _ in found], pa.list_(pa.int32())),
                pa.array([counts.astype(np.int32) for _, counts in found], pa.list_(pa.int32())),
            ],
            names=["lang", "buckets", "counts"],
        )


def learn_weights(
    examples: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    buckets: int,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.02,
    passes: int = 5,
) -> np.ndarray:
    """Multinomial weights by FTRL-proximal updates with an elastic-net penalty.

    ``examples`` are pairs of feature buckets, out of ``buckets``, and their values.
    ``targets`` has each example's chances of the classes.
    """
    lead = np.zeros((buckets, targets.shape[1]))
    squares = np.zeros_like(lead)

    def current(rows: np.ndarray | slice) -> np.ndarray:
        z = lead[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[rows])) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            rows, values = examples[i]
            weights = current(rows)
            gradient = np.outer(values, softmax(values @ weights) - targets[i])
            grown = squares[rows] + gradient**2
            lead[rows] += gradient - (np.sqrt(grown) - np.sqrt(squares[rows])) / rate * weights
            squares[rows] = grown
    return current(slice(None))


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that gives held-back labels the highest likelihood."""
    def loss(temperature: float) -> float:
        chances = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -float(np.log(np.maximum(chances, 1e-12)).mean())

    return min(np.geomspace(0.05, 5, 60).tolist(), key=loss) if len(labels) else 1.0


def train_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn to tell the languages of ``labelled`` (``doc_id, text, lang``) apart.

    Document frequencies come from every row.  The weights come from at most
    ``rows`` of them, those with the smallest hashes of ``doc_id``, of which a
    fifth sets the temperature.  Rows without a ``lang``, ``doc_id`` or letter
    are passed over.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    frequencies = labelled.select("text").mapInArrow(_bucket_documents, "bucket long, n long")
    seen = np.zeros(BUCKETS + 1)
    for row in frequencies.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        seen[row.bucket] = row.n
    idf = np.log((1 + seen[BUCKETS]) / (1 + seen[:BUCKETS])) + 0.1

    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = labelled.join(F.broadcast(chosen.distinct()), "doc_id").select("lang", "text")
    table = sample.mapInArrow(_features, "lang string, buckets array<int>, counts array<int>").toArrow()
    table = table.sort_by([("lang", "ascending")])
    found = [
        (np.asarray(b.values), np.asarray(c.values), lang.as_py())
        for lang, b, c in zip(table["lang"], table["buckets"], table["counts"])
        if len(b.values)
    ]
    languages = sorted({lang for _, _, lang in found})
    examples = [(buckets, tfidf(buckets, counts, idf)) for buckets, counts, _ in found]
    labels = np.array([languages.index(lang) for _, _, lang in found], dtype=np.int64)
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)))
    back = np.arange(len(labels)) % 5 == 4
    targets = np.eye(len(languages))[labels[~back]]
    learned = learn_weights([e for e, b in zip(examples, back) if not b], targets, BUCKETS)
    model = LanguageModel(languages, idf, learned)
    if back.any():
        logits = np.array([values @ learned[buckets] for (buckets, values), b in zip(examples, back) if b])
        model.temperature = best_temperature(logits, labels[back])
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, from the whole ``text``.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if the model was trained on no rows.  Other columns are kept, but for
    earlier ones with these two names.
    """
    documents = documents.drop("lang_pred", "score")
    schema = extended_schema(documents, lang_pred="string", score="double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(*features) for features in text_features(batch.column("text"))]
            columns = [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(predict, schema)


def with_held_out(documents: DataFrame) -> DataFrame:
    """Add ``held_out``: a fifth of all rows by the checksum of ``doc_id``, and those without one."""
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return documents.withColumn("held_out", F.coalesce(checksum % 5 == 0, F.lit(True)))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from four fifths of them."""
    documents = with_held_out(read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang"))
    model = train_language_model(documents.where("not held_out"))
    return identify_languages(documents.select("doc_id", "text", "held_out"), model).drop("text")
