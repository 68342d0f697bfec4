"""The registered corpus queries and the pipeline's stages over whole small tables, against plain versions."""

import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridform.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, root):
    return {r.doc_id: r for r in queries.table(spark, root, "documents").collect()}


def test_packed_sequences_are_gapless_and_their_checksums_right(spark, root, documents):
    rows = queries.packed_sequences(spark, root).toPandas()
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(documents[doc_id].text or "", add_special_tokens=False).ids, 1], "<u4")
        cuts = [ids[k:k + 4096] for k in range(0, len(ids), 4096)]
        assert pieces[["start", "length", "ids_crc32"]].values.tolist() == [[4096 * k, len(c), crc32(c)] for k, c in enumerate(cuts)]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 4096


def test_contaminated_documents_equal_a_plain_search(spark, root, documents):
    windows = {}
    for item in queries.table(spark, root, "benchmark").collect():
        words = WORD.findall(lower(item.text))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(item.item_id))
    sizes = {len(w) for w in windows}
    for row in queries.contaminated_documents(spark, root).collect():
        words, hit, items = WORD.findall(lower(documents[row.doc_id].text)), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(items))
        assert row.items_sha256 == sha256(",".join(sorted(items)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_held_out_rows_and_predictions(spark, root, documents):
    scores = queries.toxicity_scores(spark, root).collect()
    assert len(scores) == len(documents)
    for r in scores:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 7 == 2) for r in queries.language_scores(spark, root).collect())


def test_page_texts_count_code_points(spark, root):
    pages = queries.page_texts(spark, root).collect()
    assert pages and all(r.n_chars == len(r.text) for r in pages)


# Texts and labels are made up for the test.
ODD = [(None, "no id", None), (1, None, "x"), (2, "", "x"), (3, "A text that occurs twice", "x"), (4, "a  TEXT that occurs twice", "x"),
       (5, "A text  that occurs twice", None), (5, "A text  that occurs twice", None), (6, "long " * 20_000, "x")]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_odd_rows(spark, root, name, stage):
    kind = "doc_id long, text string, _toxicity string"  # the last column bears a name that a stage uses itself
    docs = spark.createDataFrame(ODD, kind)
    kept = stage(spark, docs, root)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    gone = {"exact duplicates": {3, 5}, "near duplicates": {4, 5}}.get(name, set())
    assert set(ids) == {None, 1, 2, 3, 4, 5, 6} - gone or name == "exact duplicates" and len(set(ids) & {3, 4, 5}) == 2
    assert stage(spark, docs.limit(0), root).count() == 0
