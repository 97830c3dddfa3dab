"""The likelihood network against a plain forward pass, its gradients, and texts in the wrong order."""

import random

import numpy as np

from hirepath.llm import pseudo_likelihood as lm

WORDS = [f"w{i}" for i in range(40)]


def plain_log_chance(p, numbers, i):
    """Of token i, one sum at a time."""
    beyond = [lm.EDGE] * lm.SIDE
    padded = [*beyond, *numbers, *beyond]
    near = padded[i : i + lm.SIDE] + padded[i + lm.SIDE + 1 : i + 2 * lm.SIDE + 1]
    hidden = np.tanh(np.concatenate([p["vectors"][k] for k in near]) @ p["inputs"] + p["shift"])
    own, member = divmod(numbers[i], lm.CLASSES)
    classes, members = hidden @ p["classes"] + p["class_bias"], hidden @ p["members"][own] + p["member_bias"][own]
    return classes[own] - np.log(np.exp(classes).sum()) + members[member] - np.log(np.exp(members).sum())


def test_scores_equal_a_plain_forward_pass(spark):
    texts = ["one two, one three!", "rare words here", "猫" * 30, "one", "", None, " \n", "Two TWO two one " * 20]
    flat = np.random.default_rng(1).normal(0, 0.5, len(lm.Network().flat())).astype("float32")
    docs, vocabulary = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), lm.Vocabulary(["one", "two", ","])
    found = {r.doc_id: r for r in lm.score_documents(docs, (["one", "two", ","], flat)).collect()}
    for i, text in enumerate(texts):
        numbers = [vocabulary[token] for token in lm.tokens(text or "")]
        want = sum(plain_log_chance(lm.Network(flat).params, numbers, k) for k in range(len(numbers)))
        assert found[i].n_tokens == len(numbers) and np.isclose(found[i].log_likelihood, want, rtol=1e-4)
        assert (found[i].mean_log_likelihood is None) == (not numbers)


def test_gradients_equal_small_changes_of_the_loss():
    network, draw = lm.Network(), np.random.default_rng(2)
    network.params = {name: values.astype("float64") for name, values in network.params.items()}
    numbers, at = draw.integers(0, 300, 60), np.arange(lm.SIDE, 50)
    grads = network.gradients(numbers, at)
    for name, values in network.params.items():
        place = np.unravel_index(np.argmax(np.abs(grads[name])), values.shape)
        values[place] += 1e-4
        above = -network.log_chances(numbers, at).mean()
        values[place] -= 2e-4
        assert np.isclose((above + network.log_chances(numbers, at).mean()) / 2e-4, grads[name][place], rtol=1e-3), name


def test_every_token_is_learnt_from(spark):
    # Made-up texts that share no word, so a word's vector changes only if its own text is read.
    texts = [" ".join(f"t{i}w{k}" for k in range(5)) for i in range(200)]
    frequent, flat = lm.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    changed = (lm.Network(flat).params["vectors"] != lm.Network().params["vectors"]).any(1)
    assert len(frequent) == 1000 and changed[:1000].all()


def test_words_in_the_wrong_order_score_lower(spark):
    draw = random.Random(3)
    # Made-up texts that count up from a random word.
    texts = [" ".join(WORDS[(start + k) % 40] for k in range(60)) for start in draw.choices(range(40), k=25_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    model = lm.train(docs)
    mixed = [(i, " ".join(draw.sample(text.split(), 60))) for i, text in enumerate(texts[:50])]
    own = {r.doc_id: r.mean_log_likelihood for r in lm.score_documents(docs.filter("doc_id < 50"), model).collect()}
    other = {r.doc_id: r.mean_log_likelihood for r in lm.score_documents(spark.createDataFrame(mixed, docs.schema), model).collect()}
    assert all(other[i] < own[i] - 0.5 for i in own)
