"""The operators on embeddings, each against a plain version that looks at everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirepath.llm import jobs
from hirepath.llm import vectors as held
from hirepath.llm.hard_negatives import hard_negatives
from hirepath.llm.inner_products import top_inner_products
from hirepath.llm.vectors import steps
from hirepath.llm.whitening import principal, whiten

DIMENSIONS = 20
SCHEMA = "vec_id long, embedding array<double>, label int"
CLASHING = "id vector extra norm cell is_vector given score rank place anchor_id positive_id query_id n component row value".split()


def made_up(seed=3, n=600):
    """Small whole numbers, so that many scores tie; a third of the rows repeats one vector."""
    rng = np.random.default_rng(seed)
    rows = rng.integers(-4, 5, (n, DIMENSIONS)) * np.linspace(3, 0.4, DIMENSIONS).round()
    rows[rng.random(n) < 0.33] = rows[0]
    return [(i, row.tolist(), int(label)) for i, row, label in zip(range(n), rows, rng.integers(0, 4, n), strict=True)]


GOOD = made_up()
ODD = [(1001, None, 1), (1002, [1.0, None], 1), (1003, [float("nan")] * DIMENSIONS, 1), (1004, [float("inf")], 1), (None, [1.0] * DIMENSIONS, 1)]
SHORT = [(1010, [9.0, 9.0], 2), (1020, [], 3)]


@pytest.fixture(scope="module")
def table(spark):
    rows = spark.createDataFrame(GOOD + ODD + SHORT, SCHEMA).repartition(5)
    return rows.select("*", *[F.lit("x").alias(name) for name in CLASHING]).cache()


def plain():
    rows = GOOD + SHORT
    return np.array([r[0] for r in rows]), np.array([r[1] + [0.0] * (DIMENSIONS - len(r[1])) for r in rows]), np.array([r[2] for r in rows])


@pytest.mark.parametrize("queries_held", [1 << 18, 20])
def test_highest_inner_products(table, monkeypatch, queries_held):
    monkeypatch.setattr(held, "QUERIES_HELD", queries_held)
    ids, rows, _ = plain()
    want = set()
    for query in np.flatnonzero(ids % 10 == 0):
        scores = rows @ rows[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        want |= {(int(ids[query]), rank + 1, int(ids[i]), float(scores[i])) for rank, i in enumerate(order)}
    got = top_inner_products(table.filter("vec_id % 10 = 0"), table).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("queries_held", [1 << 18, 20])
def test_hard_negatives(table, monkeypatch, queries_held):
    monkeypatch.setattr(held, "QUERIES_HELD", queries_held)
    ids, rows, labels = plain()
    want = set()
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = rows @ rows[anchor]
        order = np.array([i for i in np.lexsort((ids, -scores)) if i != anchor])
        others = order[labels[order] != labels[anchor]]
        for positive in order[labels[order] == labels[anchor]][:5]:
            high = scores[positive]
            fit = others[(50 * high <= 100 * scores[others]) & (100 * scores[others] <= 95 * high)][:3]
            want |= {(int(ids[anchor]), int(ids[positive]), rank + 1, int(ids[i]), float(high), float(scores[i])) for rank, i in enumerate(fit)}
    got = hard_negatives(table.filter("vec_id % 10 = 0"), table).collect()
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want


def test_few_vectors_give_all_there_are(spark):
    few = spark.createDataFrame([(1, [1.0], 1), (2, [-1.0], 1), (3, [0.0], 2)], SCHEMA)
    assert [tuple(r) for r in top_inner_products(few.filter("vec_id = 1"), few).orderBy("rank").collect()] == [(1, 1, 3, 0.0), (1, 2, 2, -1.0)]
    assert hard_negatives(few, few).collect() == []


def test_whitened_vectors_have_unit_covariance_and_exact_deviations(table):
    ids, rows, _ = plain()
    far = table.withColumn("embedding", F.transform("embedding", lambda c: c + 1_000_000))
    # Without the short vectors, which are filled with zeros.
    got = whiten(far.filter("vec_id < 1000"), 4).collect()
    rows = rows[ids < 1000] + 1_000_000
    distinct = np.unique(rows, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = {(r.vec_id, r.component): r for r in got}
    assert len(got) == len(found) == 4 * len(rows) and {r.n for r in got} == {n}
    assert all(found[i, 1].deviation == int(((n * rows[i] - sums) ** 2).sum()) for i in range(len(rows)))
    for c in range(1, 5):
        own = np.array([found[i, c].whitened for i in range(len(rows))])
        other = (rows - sums / n) @ directions[:, -c] / np.sqrt(values[-c])
        assert min(abs(own - other).max(), abs(own + other).max()) < 1e-7
        assert found[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9) and found[0, c].identity_error < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 1], [7, 7 - 1e-9, 3, 1e-6, 0, 0], [1], [4] * 9, list(range(1, 40))])
def test_principal_directions_of_repeated_and_missing_values(values):
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    square = np.linalg.qr(np.sqrt(values)[:, None] * turn.T, mode="r")
    found, directions, everything = principal(square, 6)
    want = sorted((v for v in values if v > 0), reverse=True)[:6]
    assert found == pytest.approx(want, rel=1e-8) and everything == pytest.approx(sum(values))
    assert np.abs(directions.T @ directions - np.eye(len(want))).max() < 1e-12
    assert np.abs(square.T @ square @ directions - directions * found).max() < 1e-12 * max(values) * len(values)


def test_empty_tables_and_equal_vectors_give_no_rows(spark, table):
    empty, same = table.limit(0), spark.createDataFrame([(1, [2.0, 3.0], 1), (2, [2.0, 3.0], None)], SCHEMA)
    assert top_inner_products(empty, table).collect() == top_inner_products(table, empty).collect() == []
    assert hard_negatives(empty, empty).collect() == whiten(empty).collect() == whiten(same).collect() == []


def test_steps_round_down(spark):
    assert spark.createDataFrame([([0.5, -0.001, 1.0],)], "v array<double>").select(steps(F.col("v"), 256)).first()[0] == [128, -1, 256]


@pytest.mark.parametrize("job", [jobs.whitened_vectors, jobs.nearest_vectors, jobs.hard_negatives_of_labels])
def test_jobs_leave_out_vectors_that_are_not_finite(spark, tmp_path, job):
    odd = [(2000 + i, [value] + [1.0] * (DIMENSIONS - 1), 1) for i, value in enumerate([float("nan"), float("inf"), -float("inf"), None])]
    for name, rows in (("good", GOOD), ("all", GOOD + odd)):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(tmp_path / name / "embeddings.parquet"))
    good, every = (job(spark, str(tmp_path / name)) for name in ("good", "all"))
    exact = [c for c, kind in good.dtypes if kind != "double"]
    assert good.count() > 0 and sorted(map(tuple, every.select(exact).collect())) == sorted(map(tuple, good.select(exact).collect()))
