"""Corpus operators against brute-force versions and on odd rows; all texts are made up for the tests."""

import os
import random
import time
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridform.llm import (decontamination, exact_dedup, html_text, jaccard_join, line_dedup, lm_score, packing, queries,
                          sharding, suffix_dedup, toxicity)

KIND = "doc_id long, text string"
ODD = [(None, "no id here"), (7, None), (8, ""), (9, " \n\t"), (10, "x" * 60_000), (11, "same row"), (11, "same row")]


def words(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    near = [" ".join(base[:k * 60] + ["new"] + base[k * 60 + 1:]) for k in range(5)]
    return [*enumerate([" ".join(base), *near, " ".join(words(2, 200)), "a b", "A  b"], 100), *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns bear names that the operators use themselves.
    rows = [(i, t, "s", 1, "clash") for i, t in texts]
    return spark.createDataFrame(rows, KIND + ", source string, row int, digest string").repartition(3)


def equal_groups(texts):
    groups = {}
    for i, text in texts:
        key = "".join(c for c in text or "" if c not in " \t\n\v\f\r")
        groups.setdefault(key, []).append((-len(text or ""), i is None, i))
    return groups


@pytest.mark.parametrize("bits", [None, 1])
def test_exact_duplicates_also_with_a_colliding_hash(docs, texts, bits):
    digest = exact_dedup.content_hash if bits is None else lambda t: F.substring(F.md5(t.cast("binary")), 1, bits)
    got = sorted(map(str, exact_dedup.exact_duplicates(docs, digest=digest).collect()))
    want = []
    for key, members in equal_groups(texts).items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        want += [str((i, keep, len(members), i == keep, sha256(key.encode()).hexdigest())) for _, _, i in members]
    assert sorted(g[g.index("("):] for g in got) == sorted(
        "(doc_id={}, keep_id={}, group_size={}, kept={}, text_sha256={})".format(*map(repr, eval(w))) for w in want)


def test_one_row_stays_for_each_text(docs, texts):
    left = exact_dedup.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len(equal_groups(texts))


@pytest.mark.parametrize("block", [3000, 2])
def test_near_duplicates_match_brute_force(docs, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    monkeypatch.setattr(jaccard_join, "LONG_LIST", block)
    sets = []
    for i, text in texts:
        w = (text or "").lower().split()
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), least[g]) for (i, s), g in zip(sets, group))
    assert Counter(map(tuple, jaccard_join.near_duplicate_components(docs, 5, 80).collect())) == want


@pytest.mark.parametrize("crowd", [1_000_000, 0])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd, raising=False)
    length, pick = 80, random.Random(3)
    shared = "".join(pick.choice("abcé") for _ in range(150))
    rows = [(k, "".join(pick.choice("abcd") for _ in range(90)) + shared[k:] + str(k)) for k in range(4)]
    rows += [(10, "ab" * 100), (11, rows[0][1]), *ODD[:4]]
    seen = Counter(t[p:p + length] for t in ((t or "").encode() for _, t in rows) for p in range(len(t) - length + 1))
    want = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - length + 1):
            gone[p:p + length] |= seen[data[p:p + length]] > 1
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((i, len(data), len(data) - len(kept), int((gone[1:] < gone[:-1]).sum()), sha256(kept).hexdigest()))
    got = suffix_dedup.without_repeated_strings(spark.createDataFrame(rows, KIND), length).drop("kept").collect()
    assert Counter(map(tuple, got)) == Counter(want)


def test_no_transform_holds_all_surroundings_of_a_common_passage(spark, monkeypatch):
    pick = random.Random(6)
    passage, *own = ("".join(pick.choice("abcd") for _ in range(100)) for _ in range(121))
    whole = suffix_dedup.repeated_in_parts

    def bounded(parts, *more):
        assert sum(map(len, parts)) <= 4_000
        return whole(parts, *more)

    monkeypatch.setattr(suffix_dedup, "repeated_in_parts", bounded)
    monkeypatch.setattr(suffix_dedup, "BUNDLE", 2_000)
    monkeypatch.setattr(suffix_dedup, "CROWD", 1_000, raising=False)
    rows = [(k, f"{a}{k:03}<{passage}>{k:03}{b}") for k, (a, b) in enumerate(zip(own[::2], own[1::2]))]
    got = suffix_dedup.without_repeated_strings(spark.createDataFrame(rows, KIND), 80).collect()
    assert len(got) == 60 and all(102 <= r.n_removed <= 106 and r.n_spans == 1 for r in got)


def test_repeats_are_cut_from_the_right_text_where_ids_are_missing_or_shared(spark):
    pick = random.Random(4)
    shared, *own = ("".join(pick.choice("abcd") for _ in range(200)) for _ in range(7))
    texts = [own[0] + "1" + shared, shared + "2" + own[1], own[2] + own[3], own[4] + "3" + shared + "4" + own[5]]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, own[3][:70])]
    got = suffix_dedup.without_repeated_strings(spark.createDataFrame(rows, KIND), 80).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed) for r in got) == Counter(
        [(None, 401, 200)] * 2 + [(None, 400, 0), (5, 602, 200), (5, 70, 0)])


def test_shards_hold_every_row_and_their_limit(docs, texts):
    rows = sharding.shard_by_size(docs, 2_000).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    size, count = Counter(), Counter(r.shard for r in rows)
    for r in rows:
        size[r.shard] += r.n_bytes
    assert all(size[r.shard] == r.shard_bytes and (r.shard_bytes <= 2_000 or count[r.shard] == 1) for r in rows)


def test_written_shards_hold_every_text_once(spark, scratch):
    texts = [(5, f"text {k} " * 20) for k in range(30)] + [(None, "none"), (6, None)]
    sharded = sharding.shard_by_size(spark.createDataFrame(texts, KIND), 1_000)
    sharding.write_shards(sharded, f"{scratch}/shards")
    folders = os.listdir(f"{scratch}/shards")
    found = [[r.text for r in spark.read.parquet(f"{scratch}/shards/{f}").collect()] for f in folders if f.startswith("shard=")]
    assert len(found) > 5 and all(sum(len(t or "") for t in shard) <= 1_000 for shard in found)
    assert Counter(t for shard in found for t in shard) == Counter(t for _, t in texts)


def test_hot_id_is_spread_over_shards(spark):
    rows = spark.createDataFrame([(5, "x" * 100)] * 200, KIND)
    assert sharding.shard_by_size(rows, 1_000).agg(F.max("shard_bytes")).first()[0] <= 1_000


def test_packing_is_gapless_and_as_short_as_possible(docs, texts):
    rows = packing.packed_documents(docs, queries.tokenizer_file(), 512).toPandas()
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        ends = sequence["offset"] + sequence["length"]
        assert list(sequence["offset"]) == [0, *ends[:-1]] and ends.max() <= 512
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // 512)
    assert (rows["piece"] == 0).sum() == len(texts)


def test_packed_sequences_hold_the_token_ids(docs, texts, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_IDS", 1000)
    rows = packing.packed_documents(docs, queries.tokenizer_file(), 512).collect()
    assert all(len(r.ids) == r.length for r in rows)
    encode = packing.WordEncoder(queries.tokenizer_file()).tokenizer.encode
    want = Counter((i, *encode(t or "", add_special_tokens=False).ids, 1) for i, t in texts if i is not None)
    found = {}
    for r in rows:
        if r.doc_id not in (None, 11):
            found.setdefault(r.doc_id, {})[r.start] = r.ids
    got = Counter((i, *(x for start in sorted(p) for x in p[start])) for i, p in found.items())
    assert got == Counter({k: n for k, n in want.items() if k[0] != 11})


def test_words_are_encoded_as_in_the_whole_text():
    encoder = packing.WordEncoder(queries.tokenizer_file(), kept=20)
    for text in ("a1b22,,;;x--y it's 'Tis a.b.C 99% $5<b>q x_y`z~ @@", "a<|startoftext|>b \x7f\x00a b\rc", "Don't STOP, l'été: ÉTÉ!? 3.14\t<|endoftext|> İstanbul ½ a b", "", "  x \n y's", "ΟΔΟΣ ΟΔΟΣ. éa"):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(next(encoder.ids(pa.array([text]))), "<u4").tolist() == whole


def test_benchmark_hits(spark, docs):
    item = words(9, 20)
    rows = [(1, "Begin, " + "; ".join(item[2:16]).upper() + " end"), (2, " ".join(item[:12])), (3, "the short ITEM!"), (4, "short items"), (5, None)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "short item"), (3, None), (None, "")], "item_id long, text string")
    found = decontamination.benchmark_hits(spark.createDataFrame(rows, KIND), benchmark, "hits").orderBy("doc_id").collect()
    assert [(r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in found] == [
        (16, 14, ["1"]), (12, 0, []), (3, 2, ["2"]), (2, 0, []), (0, 0, [])]
    (span,) = found[2].hits.spans
    assert rows[2][1][span.start:span.end] == "short ITEM"
    assert decontamination.benchmark_hits(docs, benchmark.limit(0), "hits").where("hits.n_hit > 0").count() == 0


def test_boilerplate_lines_go_per_site(spark):
    rows = [(k, f"Menu\nown line {k}\n\n Menu ", "a") for k in range(20)] + [(50, "Menu\nother", "b"), (51, None, None)]
    found = {r.doc_id: r for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, KIND + ", source string")).collect()}
    assert found[3].text == "own line 3\n" and found[3].n_removed == 2
    assert found[50].text == "Menu\nother" and found[51].text == ""


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>a", "a"),
    ("<nav><a href=/>Menu</a></nav><article><h1>T &amp; U</h1><p>one\n two<p>three <b>bold</b><script>x</script></article><footer>f</footer>",
     "T & U\none two\nthree bold"),
    ("<div class='cookie-notice'>We use cookies</div><div id=main><div><p>First part of it.</p><p>Second part.</p></div></div>"
     "<div class=comments><p>Nice, a long comment by a reader of this page</p></div>", "First part of it.\nSecond part."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_main_text_of_a_page_with_thousands_of_unclosed_tags():
    assert html_text.main_text("<div>" + "<b>word " * 5000 + "</div>") == " ".join(["word"] * 5000)


ARTICLE = "<h1>Title</h1><p>" + "A long paragraph of the article. " * 9 + "</p><p>Short.</p><p>" + "Another one of its paragraphs. " * 9 + "</p>"
LINK_LIST = "<ul>" + "".join(f"<li><a href=/{k}>Other page {k}</a></li>" for k in range(9)) + "</ul>"
COMMENT = "<p>" + "What a reader wrote, longer than the article. " * 20 + "</p>"


@pytest.mark.parametrize("html", [
    f"<article>{ARTICLE}</article>" + f"<article class=comment>{COMMENT}</article>" * 4,
    f"<article>{ARTICLE}</article><section id=comments>" + f"<article>{COMMENT}</article>" * 4 + "</section>",
    f"<article>{ARTICLE}{LINK_LIST}</article>",
    f"<main>{LINK_LIST}<div>{ARTICLE}</div>{LINK_LIST}</main>",
    f"<div>{ARTICLE}</div>{LINK_LIST}",
    f"<div class='sidebar right'><article>{ARTICLE}</article></div>{LINK_LIST}",
])
def test_comments_and_unmarked_link_lists_are_no_article(html):
    found = html_text.main_text(html)
    assert found.startswith("Title\nA long paragraph") and found.endswith("its paragraphs.") and "\nShort.\n" in found
    assert "reader" not in found and "Other page" not in found


def test_thousands_of_stray_end_tags_are_cheap():
    began = time.monotonic()
    assert html_text.main_text("<b>x " * 20_000 + "</i>" * 20_000) == " ".join("x" * 20_000)
    assert time.monotonic() - began < 20


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    pick = random.Random(5)
    rows = []
    for i in range(300):  # two made-up languages of 50 words each
        rows.append((i, " ".join(f"{'ab'[i % 2]}{pick.randrange(50)}{'xy'[i % 2]}" for _ in range(60))))
    rows += [(1000, None), (1001, "never seen")]
    found = lm_score.language_scores(spark.createDataFrame(rows, KIND), F.col("doc_id") % 5 == 0).toPandas().set_index("doc_id")
    held = found[found["held_out"]]
    assert held["score"].sum() > held["base_score"].sum()
    seen = Counter(w for i, t in rows if i % 5 for w in [*(t or "").split(), None])
    n, v = sum(seen.values()), len(seen)
    for i in (0, 1, 1000, 1001):
        tokens = [*(dict(rows)[i] or "").split(), None]
        assert found.loc[i, "base_score"] == pytest.approx(sum(np.log10((seen[t] + 1) / (n + v + 1)) for t in tokens))
        assert (found.loc[i, "n_tokens"], found.loc[i, "n_known"]) == (len(tokens), sum(seen[t] > 0 for t in tokens))


def test_symbol_table_is_normalised():
    table, _ = lm_score.train_symbols(np.random.default_rng(0).integers(0, 50, (30, 30)).astype(float), width=4, steps=20)
    assert np.allclose((10**table).sum(1), 1)


def test_word_vectors_learn_where_words_are_likelier():
    random = np.random.default_rng(3)
    contexts = np.column_stack([random.choice([-1.0, 1.0], 200), np.ones(200)]).astype(np.float32)
    usual = np.full((200, 2), 50, np.float32)
    seen = usual * np.where(contexts[:, :1] > 0, [1.5, 1.0], [0.5, 1.0]).astype(np.float32)
    vectors = lm_score.train_words(seen, usual, contexts)
    assert np.allclose(np.exp(contexts @ vectors.T), seen / usual, atol=0.05)
    # All words of an ending, those without a vector included, have probabilities that sum to one.
    totals = lm_score.ending_totals(contexts, vectors, np.array([0.3, 0.2]), np.array([7, 7]))
    assert np.allclose(totals[:, 7], 0.5 + np.exp(contexts @ vectors.T) @ [0.3, 0.2])
    assert np.allclose(np.delete(totals, 7, 1), 1)


def test_held_words_are_the_most_frequent_without_splitting_ties(spark):
    counts = spark.createDataFrame([(i, n, 0) for i, n in enumerate([9, 9, 5, 3, 3, 3, 1])], "word long, n long, ending int")
    assert [len(lm_score.held_words(counts, most)) for most in (1, 2, 4, 6, 7, 100)] == [0, 2, 3, 6, 7, 7]
    assert lm_score.held_words(counts, 4)["word"].tolist() == [0, 1, 2]
    assert lm_score.held_words(counts.limit(0), 4).empty


def test_toxic_texts_are_told_from_others_on_held_out_rows(spark):
    rows = [(i, " ".join(words(i, 80) + (["blockhead", "dunce"] if i % 4 == 0 else []))) for i in range(600)]
    docs = spark.createDataFrame([*rows, *ODD[:4]], KIND)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id % 5 > 0"), labels)
    scored = toxicity.with_toxicity(docs.where("doc_id % 5 = 0 or doc_id is null"), model, "p").collect()
    assert all((r.p >= 0.3) == (r.doc_id is not None and r.doc_id % 4 == 0 and len(r.text or "") > 0) for r in scored)
    assert toxicity.with_toxicity(docs, toxicity.train(docs, labels.limit(0)), "p").where("p >= 0.3").count() == 0


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], KIND + ", source string")
    results = [exact_dedup.exact_duplicates(none), exact_dedup.without_exact_duplicates(none), jaccard_join.near_duplicate_components(none),
               suffix_dedup.without_repeated_strings(none), sharding.shard_by_size(none, 10), line_dedup.without_boilerplate(none),
               packing.packed_documents(none, queries.tokenizer_file()), lm_score.language_scores(none, F.lit(False))]
    assert [r.count() for r in results] == [0] * len(results)
