"""Operators on single texts, against brute force or the tokenizers' own libraries."""

import os
import random
import time
from itertools import combinations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirepath.llm import html_text, packing, repeats, simhash, toxicity
from hirepath.llm.decontaminate import MASKS, WordHashes, item_seeds, overlap, seeds
from hirepath.llm.language import ProfileMatcher, gram_counts
from hirepath.llm.token_counts import PieceCounter

# Made-up texts with odd spaces, symbols and special strings.
ODD = ["", " ", "a", "  two  spaces ", "line\nbreak\t", "<s> </s><|endoftext|>x", "ﬁ é Ａ 漢字 🙂", "▁x ▁", "a" * 300, "\0z"]


def mixed_texts(n=60):
    draw = random.Random(3)
    return ODD + ["".join(draw.choices("abcdeth  \n.é▁", k=draw.randrange(80))) for _ in range(n)]


def test_token_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter, model = PieceCounter(path), SentencePieceProcessor(model_file=path)
    assert [counter.count(t) for t in mixed_texts()] == [len(model.encode(t)) for t in mixed_texts()]


def test_packing_vocabulary_gives_the_same_ids():
    folder = os.environ["TOKENIZER_DIR"]
    encoding, model = packing.encoding(os.path.join(folder, "byte_bpe_50k.tiktoken")), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in mixed_texts():
        assert encoding.encode(text, allowed_special="all") == model.encode(text, add_special_tokens=False).ids


def test_very_long_stretches_are_packed_with_the_library_s_ids():
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary, model = packing.encoding(os.path.join(folder, "byte_bpe_50k.tiktoken")), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    n = 2_000_000
    texts = [" " * n, "x" + " " * n + "y", "a\n" + "\n" * n + "\nb", " \t" * (n // 2) + "<|endoftext|>" + " " * 20_000 + ".", "e" * n, "\u3000" * 20_000 + "1"]
    for text in texts:
        assert packing.token_ids(vocabulary, text) == model.encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = np.random.default_rng(1).integers(1, 101, 200)
    room, want = [], {}
    for i in np.argsort(-sizes, kind="stable"):
        k = next((k for k, r in enumerate(room) if r >= sizes[i]), len(room))
        room.extend([100] * (k == len(room)))
        want[i] = (k, 100 - room[k])
        room[k] -= sizes[i]
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    assert [want[i] for i in range(200)] == list(zip(bins.tolist(), offsets.tolist(), strict=True))


def test_fingerprints_within_three_bits_share_a_key():
    draw = np.random.default_rng(2)
    for _ in range(300):
        a = draw.integers(0, 1 << 63, dtype="uint64")
        b = a
        for bit in draw.choice(64, 3, replace=False):
            b ^= np.uint64(1) << np.uint64(bit)
        keys, owners = simhash.golay_keys(np.array([a, b], "uint64"))
        assert set(keys[owners == 0]) & set(keys[owners == 1])


def test_index_finds_first_occurrences():
    draw = random.Random(5)
    passages = ["".join(draw.choices("ab", k=150)) for _ in range(3)]
    text = "".join(draw.choice(passages)[draw.randrange(30) :] for _ in range(25)).encode()
    first, seen = repeats.RunLengthIndex(np.frombuffer(text, "u1")).first(), set()
    for i in range(len(text) - repeats.LENGTH + 1):
        string = text[i : i + repeats.LENGTH]
        assert first[i] == (string not in seen)
        seen.add(string)


def overlaps(item, text):
    """The first passage of an item in a text, looked up by seeds as the operator joins them."""
    item, ids, shifts = WordHashes().of(" ".join(item)), WordHashes().of(text), set()
    for mask, own in zip(MASKS if len(item) >= 8 else ["1" * len(item)], item_seeds(item), strict=True):
        here, there = np.nonzero(seeds(ids, mask)[:, None] == own)
        shifts.update((here - there).tolist())
    return next(filter(None, (overlap(ids, item, shift) for shift in sorted(shifts))), None)


def test_replaced_words_do_not_hide_a_passage():
    item = [f"word{i}" for i in range(30)]
    changed = ["before", *item[:10], "other", *item[11:], "after"]
    assert overlaps(item, " ".join(changed))[:2] == (1, 30)
    assert overlaps(item, "word1 word2 and nothing else of it") is None is overlaps(item, None)


def test_passages_are_found_wherever_words_are_replaced():
    for n, replaced in ((14, 2), (15, 1), (18, 2), (20, 2)):
        item = [f"word{i}" for i in range(n)]
        for places in combinations(range(n), replaced):
            changed = ["other" if i in places else word for i, word in enumerate(item)]
            same = np.array([word != "other" for word in changed])
            # Words are laid side by side as they are after any hit.
            ids = WordHashes().of(" ".join(["x", *changed, "x"]))
            start, words, agreement = overlap(ids, WordHashes().of(" ".join(item)), 1)
            assert words >= 13 and agreement == same[start - 1 : start - 1 + words].mean() >= 0.8
    assert overlaps(item, " ".join(["x", *item[:3], "y", *item[4:16], "y", *item[17:], "x"])) == (1, 20, 0.9)


def test_twelve_words_of_a_longer_passage_are_not_enough():
    item = [f"word{i}" for i in range(30)]
    for start in range(19):
        assert overlaps(item, " ".join(["x"] * 9 + item[start : start + 12] + ["x"] * 30)) is None


def test_short_passages_are_found_if_copied_exactly():
    three, seven = ["who", "wrote", "it"], ["seven", "words", "are", "less", "than", "a", "mask"]
    text = "Who wrote it? Seven words are less than a mask."
    assert overlaps(three, text) == (0, 3, 1.0) and overlaps(seven, text) == (3, 7, 1.0)
    assert overlaps(three, "who wrote them") is overlaps(seven, "seven words are more than a mask") is overlaps(three, "it") is None


def test_language_of_short_and_empty_texts():
    matcher = ProfileMatcher({"x": gram_counts("aba aba")[0].tolist(), "y": gram_counts("zuz zuz")[0].tolist()})
    assert matcher.match("ABA!")[0] == "x" and matcher.match("12 34") == matcher.match(None) == ("und", 0.0)


def test_toxicity_scores_texts_without_words():
    scores = toxicity.Scorer(toxicity.Network().params).score([None, "", "some words", "w " * 5000])
    assert ((scores >= 0) & (scores <= 1)).all()


def test_blocks_of_broken_pages():
    assert [text for _, text, _ in html_text.blocks("<p>a &amp; <b>b<p>c<script>x</p></script> d<")] == ["a & b", "c", "d<"]
    assert html_text.blocks("") == []


def test_text_after_an_unclosed_head_or_an_empty_drawing_stays():
    def texts(page):
        path, found = [], []
        for changes, text, _ in html_text.blocks(page):
            for name, change in changes:
                path.append(name) if change > 0 else path.pop(len(path) - 1 - path[::-1].index(name))
            found.append((tuple(path), text))
        return found

    for title in ("<title>t</title>", "<title>t <b>u</b></title>", "<title>t"):
        for end in ("", "</head>", "<body>", "</head><body>"):
            body = ("<body>",) * ("<body>" in end)
            page = f"<head><meta charset=utf-8>{title}<style>s</style><script>'</head>'</script>{end}<p>a<p>b"
            assert texts(page) == [((*body, "<p>"), "a"), ((*body, "<p>"), "b")]
    assert texts("<p>a</p><svg class='x>' /><p>b</p><svg><title>t</title><path d='m'/></svg><p>c") == [(("<p>",), x) for x in "abc"]


def test_every_word_of_a_long_block_is_read():
    words = [f"word{i}" for i in range(100)]
    features = html_text.Features()
    changed, (buckets, _, weights), _ = features.of([html_text.blocks(f"<p>{' '.join(words)}")])
    assert changed[0].tolist() == [features.bucket("<p>")] and buckets.tolist() == [features.bucket(f"={word}") for word in words]
    assert np.isclose(weights.sum(), 1)


def test_labeller_gradients_equal_small_changes_of_the_loss():
    labeller, features = html_text.Labeller(), html_text.Features()
    pages = [html_text.blocks(page) for page in ("<div class=menu>a<p>b</p></div><article><p>c d<p>e</article>", "<main>x<ul><li>y<li>z", "k")]
    sizes = np.array([len(page) for page in pages])
    read, labels = features.of(pages), np.arange(sizes.sum()) % 2
    labeller.params = {name: values.astype("float64") for name, values in labeller.params.items()}

    def loss():
        logits = labeller.logits(read, sizes)
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    grads = labeller.gradients(read, sizes, labels)
    for name, values in labeller.params.items():
        at = np.unravel_index(np.argmax(np.abs(grads[name])), values.shape)
        values[at] += 1e-3
        above = loss()
        values[at] -= 2e-3
        assert np.isclose((above - loss()) / 2e-3, grads[name][at], rtol=0.02, atol=1e-5), name


@pytest.mark.parametrize("piece", ["<div>a", "<svg ", "<svg x='", "<a \"'>", "<title>", "<!--", "</p >", "<script", "<b title=\">\">x</b>", "</i></div><div>q"])
def test_broken_pages_take_time_in_proportion_to_their_length(piece):
    def seconds(n):
        start = time.process_time()
        html_text.Features().of([html_text.blocks(piece * n)])
        return time.process_time() - start

    n = 200_000 // len(piece)
    assert min(seconds(4 * n) for _ in range(2)) < 8 * min(seconds(n) for _ in range(3)) + 0.1
