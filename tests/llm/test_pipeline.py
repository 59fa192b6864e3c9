"""What each filtering stage of the corpus pipeline keeps, on made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
from tests.conftest import tables
from tests.llm.texts import prose

SCHEMA = "doc_id long, text string, n_chars int, toxicity double"


def test_stages_drop_what_they_are_for_and_keep_the_rest(spark, scratch):
    """The insults and the benchmark item are made up for this test."""
    pick = random.Random(8)
    texts = [prose(pick, 80) for _ in range(60)]
    item = prose(pick, 40)
    toxic = [" ".join(["idiot moron", prose(pick, 40), "idiot"]) for _ in range(20)]
    rows = [*texts, *toxic, texts[0], f"{prose(pick, 60)} {item} {prose(pick, 60)}", None, "", "one"]
    docs = spark.createDataFrame([(n, t, len(t or ""), 0.5) for n, t in enumerate(rows)], SCHEMA)
    spark.createDataFrame([(n, int(60 <= n < 80)) for n in range(80)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    columns = spark.read.parquet(tables("sf0.001/benchmark.parquet")).schema
    values = [item if f.dataType.simpleString() == "string" else 1 if f.dataType.simpleString() in ("int", "bigint") else None for f in columns]
    spark.createDataFrame([tuple(values)], columns).write.parquet(f"{scratch}/benchmark.parquet")
    dropped = {"drop_toxic": set(range(60, 80)), "drop_boilerplate": set(), "drop_near_duplicates": {80}, "drop_benchmark_leaks": {81}}
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        found = kept.select("doc_id", "toxicity").collect()
        assert {r.doc_id for r in found} == set(range(len(rows))) - dropped[name], name
        assert {r.toxicity for r in found} == {0.5}
        assert stage(spark, docs.where("false"), scratch).isEmpty()
