"""The corpus pipeline as a whole: what each stage drops, changes and keeps."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.tokens import vocabulary_path

COPY, LEAKED, PERSONAL, MISSING, EMPTY = range(900_001, 900_006)


def test_all_stages(spark, sf0001, scratch, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    clean = spark.read.parquet(f"{sf0001}/labels.parquet").where("toxic = 0").join(docs, "doc_id")
    original, other = clean.orderBy(F.length("text").desc(), "doc_id").select("doc_id", "text").limit(2).collect()
    leaked = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").first()["text"]
    # Made-up documents: a copy, a benchmark text, one with invented contact details, one without text, an empty one.
    personal = f"{other['text']} Write to jane.doe@example.com from 203.0.113.7 today."
    texts = {COPY: original["text"], LEAKED: leaked, PERSONAL: personal, MISSING: None, EMPTY: ""}
    planted = spark.createDataFrame([(n, t, "en", "made-up", len(t or "")) for n, t in texts.items()], docs.schema)
    docs.where(F.col("doc_id") != other["doc_id"]).union(planted).write.parquet(f"{scratch}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    monkeypatch.setattr(corpus_pipeline, "fresh_path", lambda _, name: f"{scratch}/{name}")

    pieces = corpus_pipeline.run(spark, scratch).collect()

    kept, previous = {}, f"{scratch}/documents.parquet"
    names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    for name in names:
        stage = spark.read.parquet(f"{scratch}/{name}")
        assert stage.columns == docs.columns
        assert stage.select("doc_id").subtract(spark.read.parquet(previous).select("doc_id")).isEmpty()
        kept[name], previous = {r["doc_id"]: r["text"] for r in stage.collect()}, f"{scratch}/{name}"
    toxic = {r[0] for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("toxic = 1").select("doc_id").collect()}
    assert len(toxic & kept["toxicity"].keys()) < len(toxic) / 2
    assert {original["doc_id"], COPY, LEAKED, PERSONAL} <= kept["toxicity"].keys()
    assert len({original["doc_id"], COPY} & kept["near_duplicates"].keys()) == 1
    assert len({MISSING, EMPTY} & kept["near_duplicates"].keys()) == 1
    assert LEAKED in kept["near_duplicates"] and LEAKED not in kept["decontamination"]
    assert kept["personal_data"].keys() == kept["decontamination"].keys()
    redacted = kept["personal_data"][PERSONAL]
    assert redacted.startswith(other["text"][:200]) and redacted.endswith(" today.")
    assert "jane" not in redacted and "203.0" not in redacted

    # Every id of every redacted text lies in one piece, and pieces follow one another in their sequence.
    tokenizer, sequences, documents = Tokenizer.from_file(vocabulary_path()), defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        documents[piece["doc_id"]].append(piece)
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert documents.keys() == kept["personal_data"].keys()
    for number, text in kept["personal_data"].items():
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], 0
        for piece in sorted(documents[number], key=lambda p: p["start"]):
            mine = np.array(ids[at:at + piece["length"]], "<u4")
            assert (piece["start"], piece["ids_crc32"]) == (at, crc32(mine.tobytes()))
            at += piece["length"]
        assert at == len(ids)
