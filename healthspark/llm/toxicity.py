"""Toxicity scores by weak supervision.

Many voters judge a text: lexicons of whole words and of word beginnings, and
patterns of shouting.  A generative model of a hidden label estimates how often each
voter is right, and how voters repeat each other, from their votes alone.  Its
posterior labels train a sparse linear classifier, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.llm.language import learn_weights
from healthspark.llm.textbatches import NOT_ALPHANUMERIC, U64, Words, distinct, extended_schema, text_slices
from healthspark.sources.tables import read_table

#: Labelled texts that shape the lexicons and the classifier, at most.
TRAINING_ROWS = 6000
BUCKETS = 1 << 18
#: Word beginnings, in bytes, that have lexicons of their own beside whole words.
BEGINNINGS = (4, 5, 6)
#: Lexicons of each kind; entries are dealt out among them.
LEXICONS = 3
#: A lexicon entry stands in this many toxic texts at least, and mostly in these.
ENTRY_TEXTS = 4
ENTRY_PRECISION = 0.8
TOXIC_FROM = 0.3
BIAS = 10.0
KINDS = 1 + len(BEGINNINGS)


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct feature buckets of each whole text; a bucket's remainder tells its kind."""
    for first, last, data, offsets in text_slices(column):
        words = Words(data, offsets, NOT_ALPHANUMERIC)
        kinds = [words.hashes, *(words.beginnings(size) for size in BEGINNINGS)]
        buckets = np.stack([(h % U64(BUCKETS // KINDS)) * U64(KINDS) + U64(k) for k, h in enumerate(kinds)], axis=1)
        for i in range(last - first):
            yield distinct(buckets[words.first[i] : words.first[i + 1]].ravel()).astype(np.int64)


def shouting(column: pa.Array) -> np.ndarray:
    """Pattern votes of each text: runs of exclamation marks, and runs of capitals."""
    texts = pc.fill_null(column, "")
    patterns = (r"!!!", r"\b[A-Z]{3,}\b[^a-z]*\b[A-Z]{3,}\b")
    return np.stack([pc.match_substring_regex(texts, p).to_numpy(zero_copy_only=False) for p in patterns], axis=1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text")
        features = pa.array([f.astype(np.int32) for f in text_features(text)], pa.list_(pa.int32()))
        votes = pa.array(list(shouting(text)), pa.list_(pa.bool_()))
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), features, votes], names=["toxic", "features", "votes"])


def lexicon_entries(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Buckets that stand in several toxic texts and hardly in others."""
    in_toxic, in_other = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for buckets, label in zip(features, toxic):
        (in_toxic if label else in_other)[buckets] += 1
    rates = in_toxic / max(toxic.sum(), 1), in_other / max((~toxic).sum(), 1)
    return np.flatnonzero((in_toxic >= ENTRY_TEXTS) & (rates[0] >= ENTRY_PRECISION * (rates[0] + rates[1]))
                          & (in_toxic >= ENTRY_PRECISION * (in_toxic + in_other)))


def posterior_labels(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Each text's chance of the hidden label, from a generative model of the votes.

    Expectation maximisation estimates every voter's rate of firing under either
    label.  Voters that agree beyond what the label explains repeat each other; the
    more a voter does, the less its vote weighs.
    """
    votes = votes.astype(float)
    chance = np.where(votes.sum(axis=1) >= 2, 0.9, 0.05)
    weight = np.ones(votes.shape[1])
    for step in range(rounds):
        share = np.clip(chance.mean(), 1e-4, 0.5)
        fires = (chance @ votes + 0.5) / (chance.sum() + 1)
        misfires = ((1 - chance) @ votes + 0.5) / ((1 - chance).sum() + 1)
        if step == rounds // 2:
            left = votes - np.outer(chance, fires) - np.outer(1 - chance, misfires)
            scale = np.maximum(np.sqrt((left**2).mean(axis=0)), 1e-9)
            together = np.maximum((left.T @ left) / len(left) / np.outer(scale, scale), 0)
            weight = 1 / np.maximum(together.sum(axis=1), 1)
        evidence = votes * np.log(fires / misfires) + (1 - votes) * np.log((1 - fires) / (1 - misfires))
        odds = np.log(share / (1 - share)) + evidence @ weight
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float = 0.0

    def score(self, buckets: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[buckets].sum(), -30, 30))))


def train_toxicity_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from texts and their labels (``doc_id, toxic``), from at most ``rows`` of them.

    The labels only choose the lexicon entries.  Rows without a label or ``doc_id``
    are passed over; a repeated ``doc_id`` is toxic if any of its labels says so.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    sample = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    table = (
        sample.select("toxic", "text").mapInArrow(_features, "toxic int, features array<int>, votes array<boolean>")
        .toArrow()
    )
    features = [np.asarray(row.values) for row in table["features"]]
    toxic = table["toxic"].to_numpy() > 0
    if not toxic.any() or toxic.all():
        # Nothing to tell apart: every text gets the one label's share.
        return ToxicityModel(np.zeros(BUCKETS), 5.0 if toxic.any() else -5.0)
    entries = lexicon_entries(features, toxic)
    voter = np.full(BUCKETS, -1)
    voter[entries] = entries % KINDS * LEXICONS + np.arange(len(entries)) % LEXICONS
    votes = np.zeros((len(features), KINDS * LEXICONS), dtype=bool)
    for i, buckets in enumerate(features):
        found = voter[buckets]
        votes[i, found[found >= 0]] = True
    votes = np.concatenate((votes, np.array([row.as_py() for row in table["votes"]])), axis=1)
    chance = posterior_labels(votes[:, votes.any(axis=0)])
    # Bucket BUCKETS is a constant feature, the bias.  Its size lets it learn first, so
    # that ordinary words need no weights and a text without words is not toxic.
    examples = [(np.append(buckets, BUCKETS), np.append(np.ones(len(buckets)), BIAS)) for buckets in features]
    learned = learn_weights(examples, np.stack((1 - chance, chance), axis=1), BUCKETS + 1, rate=0.1, l1=1.5, l2=0.1)
    weights = learned[:, 1] - learned[:, 0]
    return ToxicityModel(weights[:-1], BIAS * float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) to every row, from the whole ``text``.

    A null or empty text gets the score of a text without any known word.  Other
    columns are kept, but for earlier ones with these two names.
    """
    documents = documents.drop("score", "predicted")
    schema = extended_schema(documents, score="double", predicted="int")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(buckets) for buckets in text_features(batch.column("text"))], dtype=float)
            columns = [*batch.columns, pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from three quarters of the ``labels``."""

    def with_held_out(df: DataFrame) -> DataFrame:
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return df.withColumn("held_out", F.coalesce(checksum % 4 == 2, F.lit(True)))

    documents = with_held_out(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    labels = with_held_out(read_table(spark, sf_dir, "labels").select("doc_id", "toxic")).where("not held_out")
    model = train_toxicity_model(documents, labels)
    return score_toxicity(documents, model).select("doc_id", "held_out", "score", "predicted")
