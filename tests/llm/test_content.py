"""Toxicity, personal data, web archives and vector search on made-up rows."""

from __future__ import annotations

import hashlib
import io
import random
import re

import numpy as np
import pyarrow.fs
import zstandard
from pyspark.sql import functions as F

from sightline import storage
from sightline.llm.deobfuscate import Restorer, character_model
from sightline.llm.exact_search import exact_top_k, usable_vector
from sightline.llm.personal_data import base_spans, find_personal_data, known_examples, passes_luhn, scan_texts
from sightline.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from sightline.llm.warc import archived_pages, parse_record, read_records, read_seek_table, write_archive
from tests.llm.texts import ODD, documents

ENGLISH = "the quiet village idiot lost his stupid lantern near a moron of a clown while trash and other pathetic things were found by the river".split()


def sentence(pick: random.Random, words: int, *extra: str) -> str:
    own = [pick.choice([w for w in ENGLISH if w not in ("idiot", "stupid", "moron")]) for _ in range(words)]
    for word in extra:
        own.insert(pick.randrange(len(own)), word)
    return " ".join(own)


def test_disguised_words_are_restored(spark):
    """The disguised insults are made up for this test."""
    restorer = Restorer(character_model(documents(spark, [" ".join(ENGLISH)] * 5)))
    disguised = {"1d10t": "idiot", "i d i o t": "idiot", "idiooooot": "idiot", "m0r0n": "moron", "$tup1d": "stupid", "tr@sh": "trash"}
    assert {word: restorer.restore(word) for word in disguised} == disguised
    assert restorer.restore("the quiet*** river, 12:30") == "the quiet*** river, 12:30"


def test_toxicity_holds_on_texts_it_has_not_seen(spark):
    """Insults, plain in training and disguised in the held-out texts, are made up for this test."""
    pick = random.Random(5)
    learned = [sentence(pick, 60, *(["idiot", "stupid", "moron"][n % 3 :] if n % 4 == 0 else [])) for n in range(400)]
    unseen = [sentence(pick, 200, *(["1d10t", "m0r0n"] if n % 2 else [])) for n in range(40)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = documents(spark, learned + unseen + ODD)
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).orderBy("doc_id").collect()
    assert all(0 <= r.toxicity <= 1 for r in scored)
    assert [r.toxicity >= THRESHOLD for r in scored[400:440]] == [n % 2 == 1 for n in range(40)]
    assert not any(r.toxicity >= THRESHOLD for r in scored[440:])
    unlabelled = score_toxicity(docs, fit_toxicity(docs, labels.where("false")))
    assert unlabelled.agg(F.max("toxicity")).first()[0] < 1e-9


def plain_spans(text: str) -> list[tuple]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (pattern, holds) in enumerate(patterns) for m in re.finditer(pattern, text) if holds(m)]


def test_base_spans_are_those_of_the_plain_patterns():
    """Random strings of the characters that the patterns look at."""
    pick = random.Random(9)
    for _ in range(4000):
        text = "".join(pick.choices("a.@-+ (0123459)é", weights=[4, 4, 2, 2, 2, 2, 1, *[3] * 7, 1, 1], k=pick.randrange(60)))
        assert base_spans(text) == plain_spans(text)
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_personal_data_keeps_base_spans_and_adds_likely_ones(spark):
    """All addresses and numbers are made up for this test."""
    pick = random.Random(7)
    texts = [f"é call +1 ({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)} or write to u{n}@mail.example.com today" for n in range(300)]
    rows = find_personal_data(documents(spark, [*texts, *ODD, None])).orderBy("doc_id").collect()
    for row, text in zip(rows, [*texts, *ODD, None]):
        base = [f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for k, a, b in plain_spans(text or "")]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        spans = row.spans.split(",") if row.spans else []
        assert set(base) <= set(spans) and row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_looser_forms_of_personal_data_are_found(spark):
    """Addresses and numbers, plain and spelt out, are made up for this test."""
    pick = random.Random(11)

    def number() -> str:
        return f"({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)}"

    plain = [f"{sentence(pick, 8)} u{n}@mail.example.com {sentence(pick, 5)} +1 {number()} {sentence(pick, 6)}" for n in range(300)]
    loose = [f"{sentence(pick, 7)} person{n} (at) mail (dot) example (dot) com {sentence(pick, 5)} 1 {number()} {sentence(pick, 4)}" for n in range(200)]
    clean = [f"{sentence(pick, 6)} at home.The 2021-03-{n % 28 + 1:02d} {sentence(pick, 5)} 1990-1995 see us at example.com {sentence(pick, 3)}" for n in range(200)]
    rows = find_personal_data(documents(spark, plain + loose + clean)).orderBy("doc_id").collect()
    found = [row.spans.split(",") if row.spans else [] for row in rows]
    for kind, pattern in (("email", r"person.* com"), ("phone", r"1 \(.*-[0-9]{4}")):
        whole = ["{}:{}:{}".format(kind, *re.search(pattern, text).span()) in spans for text, spans in zip(loose, found[300:500])]
        assert sum(whole) >= 0.9 * len(loose)
    assert sum(map(bool, found[500:])) <= 0.02 * len(clean)


def test_looser_forms_are_learnt_from_every_example(spark):
    # Addresses made up for the test; each is rewritten into eight forms.
    texts = [f"write to name{n}@mail{n % 7}.example today" for n in range(3000)]
    scanned = scan_texts(documents(spark, texts)).withColumn("row", F.monotonically_increasing_id())
    made = scanned.select(F.sum(F.size("examples"))).first()[0]
    assert made > 20_000
    assert known_examples(scanned).agg(F.sum("weight")).first()[0] == made


def test_archives_are_seekable_and_read_back_whole(spark):
    long = "<p>é</p>" * 40
    html = [None, "", "short", "short", long, long, long, "\r\n\r\n" * 30, "x" * 3_000_000, long + "!"]
    pages = spark.createDataFrame([(9 - n, "http://a b/\n", h, "x") for n, h in enumerate(html)], "page_id long, url string, html string, bundle string")
    first = {}
    for n, h in sorted((9 - n, h or "") for n, h in enumerate(html)):
        first.setdefault(h, n)
    expected = []
    for n, h in sorted((9 - n, h or "") for n, h in enumerate(html)):
        of = first[h] if len(h.encode()) >= 100 and first[h] != n else None
        expected.append((n, len(h.encode()), hashlib.sha256(h.encode()).hexdigest(), "response" if of is None else "revisit", of))
    assert sorted(map(tuple, archived_pages(pages).collect())) == expected
    folder = storage.work_dir(spark, "archive-test")
    index = write_archive(pages, folder)
    assert bytes(read_records(index.where("page_id = 0"), folder).first().payload).decode() == html[9]
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    for row in index.select("bundle").distinct().collect():
        data = store.open_input_file(f"{root}/{row.bundle}").read()
        packed, sizes = zip(*read_seek_table(io.BytesIO(data)))
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
        assert len(whole) == sum(sizes) and sum(packed) < len(data)
        assert parse_record(whole)[0]["WARC-Type"] in ("response", "revisit")
    assert archived_pages(pages.where("false")).isEmpty()


def test_pages_that_repeat_an_id_keep_their_own_payloads(spark):
    html = ["short", "a" * 120, "a" * 120, "b" * 130, "b" * 130]
    pages = spark.createDataFrame(list(zip([1, 1, 1, 1, 2], ["u"] * 5, html)), "page_id long, url string, html string")
    found = archived_pages(pages).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, 120, "response", None), (1, 120, "response", None), (1, 130, "response", None), (1, 5, "response", None), (2, 130, "revisit", 1),
    ]


def test_large_components_are_multiplied_exactly(spark):
    pick = np.random.default_rng(4)
    vectors = pick.integers(-(1 << 28), 1 << 28, (300, 60)).tolist()
    vectors[7] = vectors[8] = [(1 << 28) - 1] * 60
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    queries = [0, 7, 100]
    expected = []
    for query in queries:
        best = sorted((-sum(a * b for a, b in zip(v, vectors[query])), n) for n, v in enumerate(vectors) if n != query)[:10]
        expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(best, 1)]
    assert sorted(map(tuple, exact_top_k(df, df.where(F.col("vec_id").isin(queries))).collect())) == expected


def test_vector_search_equals_all_products(spark):
    pick = np.random.default_rng(3)
    vectors = [row.tolist() for row in pick.integers(-900, 900, (700, 12))] + [[5] * 12] * 30 + [[], [7], [0] * 12]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    full = np.zeros((len(vectors), 12), int)
    for n, vector in enumerate(vectors):
        full[n, : len(vector)] = vector
    expected = []
    for query in range(0, len(vectors), 50):
        best = sorted((-int(full[n] @ full[query]), n) for n in range(len(vectors)) if n != query)[:10]
        expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(best, 1)]
    assert sorted(map(tuple, exact_top_k(df, df.where("vec_id % 50 = 0")).collect())) == expected
    few = df.where("vec_id < 4")
    assert exact_top_k(few, few).count() == 12
    assert exact_top_k(df.where("false"), df.where("false")).isEmpty()


def test_vectors_with_missing_or_infinite_components_are_told_apart(spark):
    rows = [([1.0, 2.0],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],)]
    found = spark.createDataFrame(rows, "v array<double>").select(usable_vector(F.col("v"))).collect()
    assert [r[0] for r in found] == [True, False, False, False, False, True]
