"""Operators on small tables with nulls, copies and columns of clashing names."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirepath.llm import decontaminate, fingerprints, pseudo_likelihood, repeats, simhash

PASSAGE = " ".join(f"shared{i}" for i in range(40))
ROWS = [(1, "one " + PASSAGE, "en"), (2, PASSAGE + " two", "en"), (3, None, None), (4, "", "en"), (5, "one " + PASSAGE, None)]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    return table.select("*", F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"), F.lit(1).alias("anchor"), F.lit(2).alias("fp"))


def test_repeated_passages_stay_only_where_they_stand_first(docs):
    kept = {r.doc_id: r.unrepeated.kept.decode() for r in repeats.without_repeats(docs).collect()}
    assert kept == {1: "one " + PASSAGE, 2: " two", 3: "", 4: "", 5: ""}


def test_near_duplicates_join_equal_texts(docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[5] == 1 and groups[3] == groups[4] == 3


def test_fingerprints_of_equal_and_empty_texts(docs):
    found = {r.doc_id: (r.hashes, r.positions) for r in fingerprints.winnow(docs, "text", positions="positions").collect()}
    assert found[1] == found[5] and found[3] == found[4] == ([], []) and found[1][0]


def test_likelihood_of_empty_texts_and_tables(docs):
    for table in (docs, docs.limit(0)):
        scored = {r.doc_id: r for r in pseudo_likelihood.score_documents(table, pseudo_likelihood.train(table, 1)).collect()}
        assert not scored or (scored[3].n_tokens == 0 and scored[3].mean_log_likelihood is None and scored[1].log_likelihood < 0)


def test_pipeline_stages_keep_columns_and_accept_empty_tables(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, folder).columns == table.columns
            stage(spark, table, folder).collect()
        corpus_pipeline.STAGES[-1][1](spark, table, folder).collect()


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c = ("".join(f"{letter}{i} " for i in range(50)) for letter in "abc")
    rows = [(5, a), (5, a), (None, a), (2, b), (7, b), (7, c), (None, "only one"), (None, "only one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, a), (2, b), (7, c), (None, "only one")], key=str)


def without_repeated_strings(texts, length=100):
    """Each text without the bytes that strings of 100 bytes seen before cover."""
    seen, out = set(), []
    for text in texts:
        cut = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i : i + length] in seen:
                cut[i : i + length] = b"\1" * length
            seen.add(text[i : i + length])
        out.append(bytes(char for char, gone in zip(text, cut, strict=True) if not gone))
    return out


@pytest.mark.parametrize("frequent", [3, 10_000])
def test_removed_passages_equal_a_plain_search(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    draw = random.Random(frequent)
    passages = ["".join(draw.choices("ab é", k=draw.randrange(50, 400))) for _ in range(6)]
    texts = ["".join(draw.choice([*passages, "".join(draw.choices("cdef ", k=90))]) for _ in range(draw.randrange(5))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {r.doc_id: bytes(r.unrepeated.kept) for r in repeats.without_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeated_strings([text.encode() for text in texts])


def test_rows_that_share_an_id_or_have_none_lose_only_repeated_text(spark):
    own = ["".join(random.Random(i).choices("abcdefgh ", k=600)) for i in range(6)]
    rows = [(1, own[0]), (1, own[1]), (2, own[1]), (None, own[2]), (None, own[3] + own[0]), (None, own[3] + own[4]), (7, own[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.select("*", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    kept = sorted(bytes(r.unrepeated.kept).decode() for r in repeats.without_repeats(docs).collect())
    either = ["", *own[:3], own[5]]
    assert kept in (sorted([*either, own[3], own[4]]), sorted([*either, own[3] + own[4], ""]))
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert sorted(r.text for r in cut) == [text for text in kept if text]


@pytest.mark.parametrize("labelled", [None, "en"])
def test_documents_without_language_labels_stay(spark, labelled):
    # Made-up sentences, of which at most the English one has a label.
    texts = ["The cat sat on the mat.", "Der Hund lief durch den Wald.", "Кошка спит", "猫", "12 - 34", "", None]
    docs = spark.createDataFrame([(i, t, labelled if i == 0 else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [0, 1, 2, 3]


def test_benchmark_passages_equal_a_search_over_all_alignments(spark):
    draw = random.Random(4)
    items = [[f"w{draw.randrange(60)}" for _ in range(draw.choice([3, 7, 8, 14, 25, 40]))] for _ in range(25)]
    texts = []
    for _ in range(120):
        words = [f"w{draw.randrange(60)}" for _ in range(draw.randrange(40))]
        if draw.random() < 0.6:
            copied = [word if draw.random() > 0.08 else "other" for word in draw.choice(items)]
            at = draw.randrange(len(words) + 1)
            words[at:at] = copied
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated_documents(docs, benchmark).collect()}
    known, every, exact = decontaminate.WordHashes(), set(), set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            ids, own = known.of(text), known.of(" ".join(item))
            if any(decontaminate.overlap(ids, own, shift) for shift in range(-len(own), len(ids))):
                every.add((d, i))
            if f" {' '.join(item)} " in f" {text} ":
                exact.add((d, i))
    # Seeds may miss a passage only where words are replaced very close together.
    assert exact <= found <= every and len(every - found) <= 0.05 * len(every) and len(found) > 50
