"""Scoring documents for toxicity on text whose disguised words are restored.

Evidence is how much likelier a word, or the beginning of a word, is in toxic
documents than in others. A document's score comes from its strongest evidence,
so a few toxic words count the same in a long text as in a short one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.deobfuscate import Restorer, character_model
from sightline.llm.tables import require, stored
from sightline.llm.wordhash import WORD_BREAKS, blocks, mix, word_bounds, word_prefix_hashes

#: Labelled documents that the scorer is fitted on: half for the evidence, half for its weights.
FITTED_DOCUMENTS = 20_000
#: Bytes of the word beginnings that are compared; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6, 7, 8)
LEAST_TOXIC, LEAST_EVIDENCE = 3, 1.5
THRESHOLD = 0.3


class ToxicityModel(NamedTuple):
    characters: np.ndarray
    features: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray


def _restored(texts: pa.Array, restorer: Restorer) -> pa.Array:
    return pa.array([restorer.restore(t) if t else "" for t in texts.to_pylist()], pa.large_string())


def _features(data: np.ndarray, offsets: np.ndarray):
    """Per kind of beginning: a hash for each word that has it, and the word's text."""
    first, last, before = word_bounds(data, offsets, WORD_BREAKS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    for size in BEGINNINGS:
        has = last - first > size
        end = last[has] if size == 0 else first[has] + size
        yield mix(word_prefix_hashes(data, first[has], end) + np.uint64(size)), text[has]


def _feature_counts(docs: DataFrame, characters: np.ndarray) -> DataFrame:
    def count(batches):
        restorer = Restorer(characters)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in blocks(_restored(batch.column(0), restorer)):
                found = []
                for hashes, text in _features(data, offsets):
                    order = np.lexsort((text, hashes))
                    hashes, text = hashes[order], text[order]
                    new = np.ones(len(hashes), bool)
                    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                    hashes, marks = hashes[new], toxic[first + text[new]]
                    each, place = np.unique(hashes, return_inverse=True)
                    found.append((each, np.bincount(place, minlength=len(each)), np.bincount(place, marks, len(each))))
                each, docs_with, toxic_with = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_pydict(
                    {"feature": pa.array(each.view(np.int64)), "docs": pa.array(docs_with, pa.int64()), "toxic": pa.array(toxic_with.astype(np.int64))}
                )

    return docs.select("text", "toxic").mapInArrow(count, "feature long, docs long, toxic long")


def summarise(texts: pa.Array, restorer: Restorer, features: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Per text, what the score is made of: its strongest evidence, the next two words', and a constant."""
    rows = np.zeros((len(texts), 4))
    rows[:, 3] = 1
    if not len(features):
        return rows
    for first, end, data, offsets in blocks(_restored(texts, restorer)):
        place, strength = [], []
        for hashes, text in _features(data, offsets):
            at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
            hit = features[at] == hashes
            place.append(text[hit])
            strength.append(evidence[at[hit]])
        place, strength = np.concatenate(place), np.concatenate(strength)
        # equal evidence of one text is one finding, however often its word is repeated
        order = np.lexsort((-strength, place))
        place, strength = place[order], strength[order]
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (strength[1:] != strength[:-1])
        place, strength = place[new], strength[new]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        for k in range(3):
            rows[first + place[rank == k], k] = strength[rank == k]
    return rows


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    weights = np.zeros(x.shape[1])
    ridge = np.diag([0.1] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = FITTED_DOCUMENTS) -> ToxicityModel:
    """Fit the scorer on at most ``most`` labelled documents; the character model reads all of them.

    ``labels`` has doc_id and toxic (0 or 1). Without toxic labels every score is 0.
    """
    characters = character_model(docs)
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.withColumn("part", order).orderBy("part", "doc_id", "toxic").limit(most)
    half = F.pmod(F.col("part"), F.lit(2))
    sample = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").withColumn("half", half), "labelled")
    first, second = sample.where("half = 0"), sample.where("half = 1")
    total, toxic = first.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    nothing = ToxicityModel(characters, np.zeros(0, np.uint64), np.zeros(0), np.array([0, 0, 0, -30.0]))
    if not toxic:
        return nothing
    share = (F.col("toxic") + 0.1) / (toxic + 1)
    other = (F.col("docs") - F.col("toxic") + 1) / (total - toxic + 1)
    rows = (
        _feature_counts(first, characters)
        .groupBy("feature")
        .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= LEAST_TOXIC)
        .select("feature", F.log(share / other).alias("evidence"))
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .toArrow()
    )
    features, evidence = rows["feature"].to_numpy().view(np.uint64), rows["evidence"].to_numpy()
    order = np.argsort(features)
    features, evidence = features[order], evidence[order]

    def summaries(batches):
        restorer = Restorer(characters)
        for batch in batches:
            x = summarise(batch.column(0), restorer, features, evidence)
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), batch.column(1)], names=["a", "b", "c", "d", "toxic"])

    seen = second.select("text", "toxic").mapInArrow(summaries, "a double, b double, c double, d double, toxic double").toArrow()
    table = np.stack([c.to_numpy() for c in seen.columns], axis=1)
    if not len(table) or not table[:, 4].any():
        return nothing
    return ToxicityModel(characters, features, evidence, _logistic(table[:, :4], table[:, 4]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``, a probability from 0 to 1 that depends on the text alone.

    A null text scores like an empty one. A column of that name is replaced.
    """
    require(docs, "text")
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        own = ToxicityModel(*sent.value)
        restorer = Restorer(own.characters)
        parts = [summarise(texts[k : k + 500], restorer, own.features, own.evidence) for k in range(0, len(texts), 500)]
        x = np.concatenate([np.zeros((0, 4)), *parts])
        return pa.array(1 / (1 + np.exp(-np.clip(x @ own.weights, -30, 30))))

    return docs.withColumn(column, toxicity(F.col("text").cast("string")))
