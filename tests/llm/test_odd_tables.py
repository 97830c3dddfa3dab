"""Every operator on rows with nulls, empty and very long texts, copies, and columns named like its own."""

import os

import pytest
from pyspark.sql import functions as F

from hirepath.llm import fingerprints, html_text, language, pseudo_likelihood, repeats, simhash, toxicity
from hirepath.llm.decontaminate import contaminated_documents, with_overlaps
from hirepath.llm.packing import pack_documents
from hirepath.llm.token_counts import count_tokens

ITEM = " ".join(f"item{i}" for i in range(20))
LONG = " ".join(f"word{i % 977} has {i}" for i in range(60_000))
# Made-up texts; the two last rows repeat others, one of them with its id.
ROWS = [(1, None, None), (2, "", "en"), (3, "12 \n 34", None), (4, "see " + ITEM, "en"), (5, LONG, "en"), (6, "see " + ITEM, None), (3, "12 \n 34", None)]
CLASHING = "start length found score held_out predicted hashes key part node root fp component_id id anchor n n_tokens sequence_id pack_group lang_pred toxic kept spans".split()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string").select("*", *[F.lit(None).cast("string").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (None, ITEM)], "item_id long, text string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(rows, value):
    """The value of each row by id; rows that share an id must agree."""
    found = {}
    for row in rows:
        assert found.setdefault(row.doc_id, value(row)) == value(row)
    return found


def test_language(docs):
    column = language.language(F.col("text"), language.learn_profiles(docs))
    found = texts(docs.select("doc_id", column.alias("own")).collect(), lambda r: r.own.lang_pred)
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en", 6: "en"}


def test_benchmark_passages(docs, benchmark):
    found = [(r.doc_id, r.item_id, r.start, r.words) for r in contaminated_documents(docs, benchmark).collect()]
    # The benchmark has the item twice, once without an id.
    assert sorted(found, key=str) == [(4, 1, 1, 20), (4, None, 1, 20), (6, 1, 1, 20), (6, None, 1, 20)]
    assert with_overlaps(docs, benchmark.limit(0)).filter(F.size("overlaps") > 0).count() == 0
    assert with_overlaps(docs, benchmark).select(docs.columns).exceptAll(docs).count() == 0


def test_winnowing(docs):
    found = texts(fingerprints.winnow(docs, "text").collect(), lambda r: r.hashes)
    assert found[1] == found[2] == [] and len(found[3]) == 1 and found[4] == found[6] and len(found[5]) > 10_000


def test_repeated_passages(docs):
    rows = repeats.without_repeats(docs).collect()
    found = texts(rows, lambda r: bytes(r.unrepeated.kept).decode())
    assert len(rows) == len(ROWS) and found == {1: "", 2: "", 3: "12 \n 34", 4: "see " + ITEM, 5: LONG, 6: ""}


def test_near_duplicates(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS) and texts(rows, lambda r: r.component_id) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 4}


def test_packing(docs):
    pieces = pack_documents(docs, tokenizer("byte_bpe_50k.tiktoken")).collect()
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= 2048 and {p.doc_id for p in pieces} == {r[0] for r in ROWS}
    assert sum(p.length for p in pieces if p.doc_id == 5) == next(p.doc_tokens for p in pieces if p.doc_id == 5)


def test_main_text(docs):
    params = html_text.train(["One sentence.", "Another one."], pages=20, epochs=1)
    found = texts(docs.select("doc_id", html_text.main_text(F.col("text"), params).alias("own")).collect(), lambda r: r.own)
    assert found[1] == found[2] == "" and found[4] == found[6]


def test_token_counts(docs):
    found = texts(count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect(), lambda r: (r.n_bytes, r.n_tokens, r.over_limit))
    assert found[1] == found[2] == (0, 0, False) and found[5][0] == len(LONG) and found[5][2]


@pytest.mark.parametrize(
    "operator",
    [
        lambda d, b: pseudo_likelihood.score_documents(d, pseudo_likelihood.train(d, 1)),
        lambda d, b: toxicity.score_toxicity(d, toxicity.train(*toxicity.training_sample(d, d))),
        lambda d, b: d.select(language.language(F.col("text"), language.learn_profiles(d))),
        lambda d, b: contaminated_documents(d, b),
        lambda d, b: fingerprints.winnow(d, "text"),
        lambda d, b: repeats.without_repeats(d),
        lambda d, b: simhash.near_duplicates(d),
        lambda d, b: pack_documents(d, tokenizer("byte_bpe_50k.tiktoken")),
        lambda d, b: d.select(html_text.main_text(F.col("text"), html_text.train(html_text.sample_sentences(d, "text"), 20, 1))),
        lambda d, b: count_tokens(d, tokenizer("piece_bpe_32k.model")),
    ],
    ids="likelihood toxicity language benchmark winnowing repeats simhash packing html tokens".split(),
)
def test_empty_tables_give_no_rows(docs, benchmark, operator):
    empty = docs.limit(0).withColumn("toxic", F.lit(None).cast("int"))
    assert operator(empty, benchmark.limit(0)).collect() == []
