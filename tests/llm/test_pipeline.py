"""The document pipeline on small made-up rows."""

import os
import random

import corpus_pipeline
from quotelake.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_equal_rows_share_their_passes_of_the_mix(spark):
    rows = spark.createDataFrame([(1, "a b c", "x", "s", 5)] * 3, SCHEMA)
    assert corpus_pipeline.mix_sources(spark, rows, "").count() == 3


def test_stages_keep_clean_documents_once_and_stand_an_empty_table(spark, tmp_path):
    rng = random.Random(9)
    long, longer, unnamed = (" ".join(f"word{rng.randrange(400)}" for _ in range(n)) for n in (200, 3000, 300))
    texts = [(0, None), (1, ""), (2, "too short"), (10, long), (11, long + " end"), (12, longer), (12, longer), (None, unnamed), (13, "same again " * 60)]
    rows = [(i, t, "x", None, len(t or "")) for i, t in texts]
    for name, table in (("some", rows), ("none", [])):
        spark.createDataFrame(table, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some")
    first = packed.where("piece = 0").select("doc_id").collect()
    assert sorted((r.doc_id for r in first), key=str) == [10, 12, None]
    assert packed.where("offset + length > 2048").isEmpty()
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").isEmpty()


def test_packing_tasks_hold_lengths_but_no_token_ids(spark, monkeypatch):
    packed, pack_pieces = [], packing.pack_pieces
    monkeypatch.setattr(packing, "pack_pieces", lambda pieces, *rest, **named: packed.append(pieces.columns) or pack_pieces(pieces, *rest, **named))
    texts = [(1, "one two " * 1500), (1, "one two " * 1500), (2, "three"), (None, "four")]
    docs = spark.createDataFrame([(i, t, "x", "s", len(t)) for i, t in texts], SCHEMA)
    result = corpus_pipeline.pack_sequences(spark, docs, "")
    rows = result.collect()
    assert len(packed) == 1 and "ids" not in packed[0]
    assert all(len(r.ids) == 4 * r.length for r in rows)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:])) and places[0][1] == 0
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.TOKENIZER))
    assert sorted(map(str, pieces.collect())) == sorted(map(str, result.select(pieces.columns).collect()))
