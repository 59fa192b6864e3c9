"""An interpolated modified Kneser-Ney bigram model counted in Spark.

Tasks count the bigrams of their own texts and send them on as packed arrays,
split by ranges of the first word's hash. Each range is merged into a sorted
array of hashes in the shared folder, and workers map these files into memory to
score texts. The driver sees file names and counts of counts only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline import storage
from sightline.llm.hash_arrays import Shard, opened, shard_of, write_shard
from sightline.llm.tables import require, stored
from sightline.llm.wordhash import blocks, mix, word_hashes

#: Hashes that stand for a text's start and its end token.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Bigrams that a task holds before it sends them on.
HELD_BIGRAMS = 4_000_000
SHARD_SCHEMA = "kind string, shard int, name string, rows long, columns int, stats array<long>"


class LanguageModel(NamedTuple):
    """Files of the model and the totals that probabilities need."""

    folder: str
    shards: int
    files: dict[str, list[Shard]]
    tokens: int
    vocabulary: int
    bigrams: int
    discounts: np.ndarray
    word_discounts: np.ndarray
    words_by_count: np.ndarray


def token_pairs(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(previous, token, tokens before each text): every word and the end token after what precedes it."""
    texts = len(before) - 1
    starts = before + np.arange(texts + 1)
    token = np.full(starts[-1], END, np.uint64)
    is_word = np.ones(len(token), bool)
    is_word[starts[1:] - 1] = False
    token[is_word] = words
    previous = np.concatenate([[START], token[:-1]])
    previous[starts[:-1]] = START
    return previous, token, starts


def bigram_keys(previous: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hashes of bigrams that sort by the top 16 bits of the first word's hash."""
    top = previous & np.uint64(0xFFFF << 48)
    return top | (mix(previous + mix(token)) >> np.uint64(16))


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, a place of each among the given ones, and summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], order[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _unpacked(table: pa.Table, *kinds: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(f"c{k}").to_pylist()), kind) for k, kind in enumerate(kinds)]


def _count_bigrams(docs: DataFrame, shards: int) -> DataFrame:
    def count(batches):
        held, size = [], 0

        def send():
            previous, token = (np.concatenate(c) for c in zip(*held))
            _, place, counts = _merged(bigram_keys(previous, token), np.ones(len(token), np.uint32))
            previous = previous[place]
            # one entry per first word: its hash and how many bigrams follow
            order = np.argsort(previous, kind="stable")
            previous, token, counts = previous[order], token[place][order], counts[order].astype(np.uint32)
            first = np.flatnonzero(np.concatenate([[True], previous[1:] != previous[:-1]]))
            sizes = np.diff([*first, len(previous)]).astype(np.uint32)
            at = np.searchsorted(shard_of(previous, shards), np.arange(shards + 1))
            by = np.searchsorted(first, at)
            rows = [
                (k, previous[first[by[k] : by[k + 1]]].tobytes(), sizes[by[k] : by[k + 1]].tobytes(), token[at[k] : at[k + 1]].tobytes(), counts[at[k] : at[k + 1]].tobytes())
                for k in range(shards)
                if at[k] < at[k + 1]
            ]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if k else pa.int32()) for k, c in enumerate(zip(*rows))], names=["shard", "c0", "c1", "c2", "c3"]
            )

        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                previous, token, _ = token_pairs(*word_hashes(data, offsets))
                held.append((previous, token))
                size += len(token)
                if size >= HELD_BIGRAMS:
                    yield send()
                    size = 0
        if held:
            yield send()

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "shard int, c0 binary, c1 binary, c2 binary, c3 binary")


def _count_classes(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _shard_row(kind: str, shard: Shard, stats: list) -> dict:
    return {"kind": kind, "shard": shard.number, "name": shard.name, "rows": shard.rows, "columns": shard.columns, "stats": [int(s) for s in stats]}


_SHARD_TYPE = pa.schema(
    [("kind", pa.string()), ("shard", pa.int32()), ("name", pa.string()), ("rows", pa.int64()), ("columns", pa.int32()), ("stats", pa.list_(pa.int64()))]
)


def train_language_model(docs: DataFrame, shards: int | None = None) -> LanguageModel:
    """Count all texts of ``docs`` (column text; null is empty) and store the model.

    ``shards`` is the number of files per array, by default the number of shuffle
    partitions; each is merged in one task.
    """
    require(docs, "text")
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = storage.work_dir(spark, "language-model")

    def merge(table: pa.Table) -> pa.Table:
        number = table.column("shard")[0].as_py()
        firsts, sizes, token, counts = _unpacked(table.drop(["shard"]), "u8", "u4", "u8", "u4")
        previous = np.repeat(firsts, sizes)
        keys, place, counts = _merged(bigram_keys(previous, token), counts.astype(np.int64))
        previous, token = previous[place], token[place]
        bigrams = write_shard(folder, number, keys, counts[:, None])
        order = np.argsort(previous, kind="stable")
        ranked = counts[order]
        words, first = np.unique(previous[order], return_index=True)
        values = np.stack([np.add.reduceat(x, first) for x in (ranked, ranked == 1, ranked == 2, ranked > 2)], axis=1, dtype=np.int64)
        contexts = write_shard(folder, number, words, values)
        after, followed = np.unique(token, return_counts=True)
        by = np.searchsorted(shard_of(after, shards), np.arange(shards + 1))
        rows = [
            _shard_row("bigrams", bigrams, [len(keys), *_count_classes(counts)]) | {"c0": None, "c1": None},
            _shard_row("contexts", contexts, [values[:, 0].sum(), len(words)]) | {"c0": None, "c1": None},
        ]
        for k in range(shards):
            if by[k] < by[k + 1]:
                part = slice(by[k], by[k + 1])
                rows.append(
                    {"kind": "after", "shard": k, "name": None, "rows": None, "columns": None, "stats": None}
                    | {"c0": after[part].tobytes(), "c1": followed[part].astype(np.uint32).tobytes()}
                )
        return pa.Table.from_pylist(rows, _SHARD_TYPE.append(pa.field("c0", pa.binary())).append(pa.field("c1", pa.binary())))

    def merge_words(table: pa.Table) -> pa.Table:
        number = table.column("shard")[0].as_py()
        words, counts = _unpacked(table.select(["c0", "c1"]), "u8", "u4")
        words, _, counts = _merged(words, counts.astype(np.int64))
        written = write_shard(folder, number, words, counts[:, None])
        stats = [*_count_classes(counts), *(int((c).sum()) for c in (counts == 1, counts == 2, counts > 2))]
        return pa.Table.from_pylist([_shard_row("words", written, stats)], _SHARD_TYPE)

    merged = stored(
        _count_bigrams(docs, shards).groupBy("shard").applyInArrow(merge, SHARD_SCHEMA + ", c0 binary, c1 binary"), "bigram-shards"
    )
    words = merged.where("kind = 'after'").select("shard", "c0", "c1").groupBy("shard").applyInArrow(merge_words, SHARD_SCHEMA)
    rows = merged.where("kind != 'after'").drop("c0", "c1").unionByName(stored(words, "word-shards")).collect()
    files = {kind: [Shard(r["shard"], r["name"], r["rows"], r["columns"]) for r in rows if r["kind"] == kind] for kind in ("bigrams", "contexts", "words")}
    stats = {kind: np.sum([r["stats"] for r in rows if r["kind"] == kind] or [[0] * n], axis=0) for kind, n in (("bigrams", 5), ("contexts", 2), ("words", 7))}
    tokens, known = (int(x) for x in stats["contexts"])
    # contexts are all words and the start, tokens are all words and the end: as many of each
    return LanguageModel(
        folder, shards, files, tokens, known, int(stats["bigrams"][0]), discounts(stats["bigrams"][1:]), discounts(stats["words"][:4]), stats["words"][4:]
    )


def discounts(classes: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(n) for n in classes)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    taken = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *np.clip(taken, 0.01, [0.99, 1.99, 2.99])])


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of whole texts, each with an end token.

    Takes doc_id and text (null is empty) and returns per row: doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (a smoothed
    unigram model) and score (the Kneser-Ney model). Perplexity is
    10 ** (-score / n_tokens).
    """
    require(docs, "doc_id", "text")
    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches):
        arrays = {kind: opened(model.folder, tuple(files), model.shards) for kind, files in model.files.items()}
        texts_trained = arrays["contexts"].find(np.array([START]))[0, 0]
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                previous, token, starts = token_pairs(*word_hashes(data, offsets))
                distinct, place = np.unique(np.concatenate([token, [START]]), return_inverse=True)
                context = np.zeros((len(distinct), 4), np.int64)
                found = arrays["contexts"].find(distinct)
                context[:, : found.shape[1]] = found
                count = np.where(distinct == END, texts_trained, context[:, 0])[place[:-1]]
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                # how likely a word is after any other
                followed = arrays["words"].find(distinct)[:, 0]
                spare = (model.word_discounts[1:] @ model.words_by_count) / max(model.bigrams, 1) if model.bigrams else 1.0
                lower = (followed - model.word_discounts[np.minimum(followed, 3)]) / max(model.bigrams, 1) + spare / (model.vocabulary + 1)
                before = np.concatenate([place[-1:], place[:-2]])
                before[starts[:-1]] = place[-1]
                total = context[before, 0]
                pairs, at = np.unique(bigram_keys(previous, token), return_inverse=True)
                seen = arrays["bigrams"].find(pairs)[at, 0]
                weight = np.where(total > 0, (context[:, 1:] @ model.discounts[1:])[before] / np.maximum(total, 1), 1.0)
                chance = (seen - model.discounts[np.minimum(seen, 3)]) / np.maximum(total, 1) + weight * lower[place[:-1]]
                sums = [np.add.reduceat(x, starts[:-1]) for x in (count > 0, base, np.log10(chance))]
                columns = [np.diff(starts), sums[0].astype(np.int64), np.full(end - first, model.tokens), sums[1], sums[2]]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], *map(pa.array, columns)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
