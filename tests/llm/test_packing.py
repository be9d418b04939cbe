import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from changeloom.llm.packing import END_ID, hilbert_keys, packed, word_tokenizer


@pytest.mark.parametrize("length", [64, 2048])
def test_pieces_hold_every_id_once(docs, length):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    distinct = docs.select("doc_id", "text").distinct()
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, END_ID], "<u4") for r in distinct.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed(distinct, word_tokenizer(), length).collect():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for own, total in [*((pieces[k], len(ids[k])) for k in ids), *((s, None) for s in sequences.values())]:
        at = 0
        for start, size in sorted(own):
            assert start == at
            at += size
        assert at == total if total else at == length or at < length and at & (at - 1) == 0


def test_hilbert_curve_moves_one_step_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(grid, bits=3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_tables_have_no_sequences(empty):
    assert packed(empty, word_tokenizer()).count() == 0


def test_stages_keep_columns_and_clean_documents(spark, docs):
    """Two texts come without an id, one of them twice, and a third equals that of a document with an id."""
    river, stone = (" ".join(f"{name}{k}" for k in range(80)) for name in ("river", "stone"))
    texts = [river, stone, stone, docs.filter("doc_id = 20").first().text]
    docs = docs.union(spark.createDataFrame([(None, t, "en", "d", None, None, None, 7) for t in texts], docs.schema))
    table, left, unnamed = docs, [], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, "").cache()
        assert table.columns == docs.columns
        left.append({r.doc_id for r in table.select("doc_id").collect()})
        unnamed.append(sorted(r.text for r in table.filter("doc_id is null").collect()))
    lettered = {r.doc_id for r in docs.collect() if any(map(str.isalpha, r.text or ""))}
    by_text = {}
    for r in docs.filter(docs.text.isNotNull()).collect():
        same = (r.doc_id, by_text.get(" ".join(r.text.split()), r.doc_id))
        by_text[" ".join(r.text.split())] = min((k for k in same if k is not None), default=None)
    assert left[0] == lettered
    assert left[1] == lettered & set(by_text.values())
    assert len(left[1] - left[2]) == 4  # "One" and three near copies
    assert left[3] <= left[2]
    assert unnamed[0] == sorted(texts)
    assert unnamed[1] == unnamed[2] == sorted(set(texts[:3]))
    assert set(unnamed[3]) <= set(unnamed[2])
    assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() > 0


def test_texts_stay_where_no_language_is_known(spark, docs):
    plain = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.known_languages(spark, plain, "")
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in docs.collect() if any(map(str.isalpha, r.text or "")))
    assert left.filter("lang is not null").count() == 0


def test_mix_takes_documents_without_an_id(spark):
    """A single source is asked for one and a half times its words, so each text comes once at least."""
    texts = [f"letter {k} " + "word " * 50 for k in range(40)]
    table = spark.createDataFrame([(None if k % 2 else k, t, "a") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    found = [r.text for r in corpus_pipeline.mixed_texts(spark, table, "").collect()]
    assert set(found) == set(texts)
    assert 50 <= len(found) <= 70
