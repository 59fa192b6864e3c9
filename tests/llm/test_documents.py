"""Operators on documents against brute force, on made-up texts that include odd rows."""

from __future__ import annotations

import math
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sightline import storage
from sightline.llm.components import connected_components
from sightline.llm.decontaminate import alignment_score, contaminated_documents
from sightline.llm.hash_arrays import opened, write_shard
from sightline.llm.language_model import score_texts, train_language_model
from sightline.llm.line_templates import drop_recurring_lines
from sightline.llm.near_duplicates import near_duplicates
from sightline.llm.packing import pack_documents, plan_sequences
from sightline.llm.token_counts import UnigramPieces, count_tokens, word_token_counts
from sightline.llm.tokens import WordTokenizer, tokenizer_file
from tests.llm.texts import ODD, documents, prose


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def edited(pick: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicate_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(3)
    base = prose(pick, 150)
    texts = [*ODD, *(prose(pick, pick.randrange(1, 60)) for _ in range(80)), *[base] * 30, *(edited(pick, base, n % 7) for n in range(120))]
    pick.shuffle(texts)
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(documents(spark, texts), percent=85).collect()
    assert sorted(map(tuple, found)) == [(n, len(s), g, n == g) for n, (s, g) in enumerate(zip(sets, group))]
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_a_bucket_of_many_short_near_copies_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("sightline.llm.near_duplicates.BLOCK_TEXTS", 50)
    pick = random.Random(4)
    page = prose(pick, 60).split()
    copies = [" ".join([*page[:-1], f"end{n}"]) for n in range(400)]
    rows = near_duplicates(documents(spark, [*copies, *(prose(pick, 60) for _ in range(20))]), percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == {n: 0 if n < 400 else n for n in range(420)}


def test_hash_arrays_hold_counts_of_any_size(spark):
    folder = storage.work_dir(spark, "hash-arrays-test")
    keys = np.array([3, 5, 1 << 62], np.uint64)
    for counts in ([1, 2, 3], [1, 6_000_000_000, 3]):
        values = np.array([counts, counts], np.int64).T
        arrays = opened(folder, (write_shard(folder, 0, keys, values),), 1)
        assert arrays.find(np.array([4, 5, 1 << 62], np.uint64)).tolist() == [[0, 0], [counts[1]] * 2, [3, 3]]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(200, 260)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: 100 for n in range(100, 161)} | {n: 7 for n in [7, *range(200, 260)]}


def test_packing_cuts_only_long_texts_and_leaves_no_gap(spark):
    pick = random.Random(1)
    texts = [*ODD, "<|endoftext|> A<|ENDOFTEXT|>b", "it's  Σίσυφος İ ½ don't.,", *(prose(pick, pick.randrange(900)) for _ in range(60))]
    path = tokenizer_file("word_bpe_49k.json")
    rows = pack_documents(documents(spark, texts), path, 512).collect()
    plain, expected = Tokenizer.from_file(path), []
    for n, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(n, k // 512, k, len(ids[k : k + 512]), zlib.crc32(ids[k : k + 512].tobytes())) for k in range(0, len(ids), 512)]
    assert sorted(tuple(r)[:5] for r in rows) == expected
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert pack_documents(documents(spark, []), path).isEmpty()


def test_ids_of_words_equal_those_of_the_whole_text(monkeypatch):
    monkeypatch.setattr("sightline.llm.tokens.CACHED_WORDS", 100)
    pick, path = random.Random(5), tokenizer_file("word_bpe_49k.json")
    parts = ["the", "Straße", "ÉTÉ", "e\u0301", "İ", "漢字", "'s", "'", ".", ",", "»", "###", "|>", "<|endoftext|>", "<|ENDOFTEXT|>", "7", "½", " ", "\n", "\u00a0", "\x1c"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(3000)]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert WordTokenizer(path).encode(t.encode() for t in texts) == [np.array(w.ids, "<u4").tobytes() for w in whole]


def test_a_short_text_is_encoded_as_fast_when_many_words_are_known():
    tokenizer = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    letters = str.maketrans("0123456789", "aeioubdlnt")
    tokenizer.encode([" ".join(map(str, range(200_000))).translate(letters).encode()])
    began = time.process_time()
    for _ in range(500):
        tokenizer.encode([b"a few words"])
    assert time.process_time() - began < 0.2


def test_two_pieces_take_the_place_of_one_where_they_fit_more_tightly():
    # greedy filling gives 6 + 3 and a gap of 1; 2 + 2 fills it
    slots = plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert {(length, offset) for length, _, _, sequence, offset in slots if sequence == 0} == {(6, 0), (2, 6), (2, 8)}


def test_language_model_equals_its_formula_and_sums_to_one(spark):
    pick = random.Random(2)
    texts = [*ODD, *(prose(pick, pick.randrange(80), 40) for _ in range(50))]
    learned = [[*(t or "").encode().lower().split(), "end"] for t in texts[:40]]
    pairs = Counter(pair for words in learned for pair in zip(["start", *words], words))
    counts = Counter(word for words in learned for word in words)
    follows = Counter(word for _, word in pairs)

    def taken(values):
        n = Counter(values)
        if not (n[1] and n[2] and n[3]):
            return [0, 0.5, 0.5, 0.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(d, 0.01), k - 0.01) for k, d in ((1, 1 - 2 * y * n[2] / n[1]), (2, 2 - 3 * y * n[3] / n[2]), (3, 3 - 4 * y * n[4] / n[3])))]

    of_pairs, of_words = taken(pairs.values()), taken(follows.values())
    spare = sum(of_words[min(n, 3)] for n in follows.values()) / len(pairs) / (len(counts) + 1)

    def chance(before, word):
        lower = (follows[word] - of_words[min(follows[word], 3)]) / len(pairs) + spare
        after = [n for (first, _), n in pairs.items() if first == before]
        if not after:
            return lower
        n = pairs[before, word]
        return (n - of_pairs[min(n, 3)] + sum(of_pairs[min(m, 3)] for m in after) * lower) / sum(after)

    assert sum(chance("start", word) for word in [*counts, "unseen"]) == pytest.approx(1)
    docs = documents(spark, texts)
    for row in score_texts(docs, train_language_model(docs.where("doc_id < 40"), shards=3)).collect():
        words = [*(texts[row.doc_id] or "").encode().lower().split(), "end"]
        if len(words) < 1000:
            assert row.score == pytest.approx(sum(math.log10(chance(*pair)) for pair in zip(["start", *words], words)))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
    untrained = score_texts(docs, train_language_model(docs.where("false"), shards=3))
    assert {r.score for r in untrained.collect()} == {0}


def test_token_counts_are_those_of_the_best_segmentation(spark):
    pieces = UnigramPieces({"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁ab": -3.5, "ba": -2.9, "aba": -6.0, "bab": -4.0})

    def best(rest: str) -> tuple[float, int]:
        if not rest:
            return 0.0, 0
        size = len(rest[0].encode())
        options = [(size * pieces.byte_score, -size, rest[1:])] + [(s, -1, rest[len(p) :]) for p, s in pieces.scores.items() if rest.startswith(p)]
        return max((s + best(left)[0], n + best(left)[1]) for s, n, left in options)

    words = {"".join(random.Random(n).choices("abcé", k=n % 8 + 1)) for n in range(60)}
    assert word_token_counts(words, pieces) == {w: -best("▁" + w)[1] for w in words}
    counted = count_tokens(documents(spark, ODD), tokenizer_file("piece_bpe_32k.model")).orderBy("doc_id").collect()
    assert [r.n_words for r in counted] == [len((t or "").split()) for t in ODD]
    assert [r.n_tokens for r in counted[:3]] == [0, 0, 0] and counted[3].n_tokens == counted[4].n_tokens > 0


def test_benchmark_passages_are_found_exact_and_edited(spark):
    pick = random.Random(8)
    items = [prose(pick, 40, 10**6) for _ in range(5)]
    swapped = items[1].split()
    swapped[10], swapped[25:27] = "other", []
    texts = [*ODD, f"{prose(pick, 300)} {items[0].upper()}, {prose(pick, 50)}", f"{prose(pick, 30)}\n{' '.join(swapped)}", " ".join(items[2].split()[:12]), items[3], items[3]]
    benchmark = spark.createDataFrame([*enumerate(items), (None, items[3]), (90, None), (91, ""), (92, "one two")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r.similarity for r in contaminated_documents(docs, benchmark).collect()}
    n = len(ODD)
    assert set(found) == {(n, 0), (n + 1, 1), (n + 3, 3), (n + 4, 3)}
    assert found[n, 0] == 1 and 0.6 < found[n + 1, 1] < 1
    assert contaminated_documents(docs, benchmark.where("false")).isEmpty()


def test_long_passages_and_much_edited_copies_of_benchmark_items_are_found(spark):
    pick = random.Random(9)
    items = [prose(pick, 300, 10**6), prose(pick, 60, 10**6)]
    quoted = " ".join(items[0].split()[80:230])
    changed = " ".join(prose(pick, 1, 10**6) if n % 12 in (0, 2, 4, 10) else word for n, word in enumerate(items[1].split()))
    short = " ".join(items[0].split()[:10])
    docs = documents(spark, [f"{prose(pick, 50)} {text} {prose(pick, 50)}" for text in (quoted, changed, short)])
    found = contaminated_documents(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1)}


def test_alignment_equals_the_full_table():
    pick = np.random.default_rng(4)
    for _ in range(40):
        a, b = pick.integers(0, 4, 9), pick.integers(0, 4, 14)
        table = np.zeros((10, 15), int)
        for i in range(1, 10):
            for j in range(1, 15):
                equal = 1 if a[i - 1] == b[j - 1] else -1
                table[i, j] = max(0, table[i - 1, j - 1] + equal, table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert alignment_score(a, b) == table.max()


def test_recurring_lines_go_and_lines_of_copies_stay(spark):
    pick = random.Random(6)
    notice = "Page {} of our little handbook for all new readers of it"
    hosts = [f"{prose(pick, 30)}\n{notice.format(n)}\n}}\n{prose(pick, 20)}" for n in range(6)]
    copied = f"{prose(pick, 25)}\n{prose(pick, 15)}"
    texts = [*ODD, *hosts, *[copied] * 9]
    docs = documents(spark, texts)
    found = drop_recurring_lines(docs)
    assert found.columns == [*docs.columns, "dropped_lines"]
    expected = [t and "\n".join(line for line in t.split("\n") if "handbook" not in line) for t in texts]
    rows = found.orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected
    assert [r.dropped_lines for r in rows] == [int(t in hosts) for t in texts]
    assert drop_recurring_lines(documents(spark, [])).isEmpty()


def test_lines_shared_with_many_copies_or_by_two_documents_go(spark):
    pick = random.Random(7)
    passage, header, footer, pair = prose(pick, 12), prose(pick, 40), prose(pick, 35), prose(pick, 9)
    body = [prose(pick, 30), prose(pick, 25)]
    copies = [f"{body[0]}\n{passage}\n{body[1]}"] * 20
    copies += [f"{edited(pick, body[0], 2)}\n{passage}\n{edited(pick, body[1], n % 3)}" for n in range(10)]
    others = [f"{prose(pick, 20)}\n{passage}" for _ in range(4)]
    site = [f"{header}\n{prose(pick, 15)}\n{footer}" for _ in range(5)]
    two = [f"{prose(pick, 20)}\n{pair}" for _ in range(2)]
    texts = [*copies, *others, *site, *two, passage]
    shared = {passage, header, footer, pair}
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["\n".join(line for line in t.split("\n") if line not in shared) for t in texts]


def test_only_lines_alike_as_a_whole_share_a_template(spark):
    pick = random.Random(8)
    opening, notice = prose(pick, 8), prose(pick, 14)
    texts = [f"{prose(pick, 20)}\n{n} {n * 7} {n * 9}\n{opening} {prose(pick, 30)}\n{notice} {prose(pick, 2)}" for n in range(8)]
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t.rsplit("\n", 1)[0] for t in texts]


def test_short_lines_go_and_lines_with_words_of_their_own_stay(spark):
    pick = random.Random(9)
    opening = prose(pick, 24)
    texts = [f"{prose(pick, 20)}\nRead more\n{opening} {prose(pick, 16)}" for _ in range(12)]
    docs = documents(spark, texts).selectExpr("*", "1 as unwanted", "2 as places", "3 as content", "4 as dropped_lines")
    rows = drop_recurring_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t.replace("Read more\n", "") for t in texts]
    assert {(r.unwanted, r.places, r.content, r.dropped_lines) for r in rows} == {(1, 2, 3, 1)}


def test_missing_columns_are_named(spark):
    with pytest.raises(ValueError, match="text"):
        near_duplicates(spark.range(3).withColumnRenamed("id", "doc_id"))
    assert os.environ["TOKENIZER_DIR"]
