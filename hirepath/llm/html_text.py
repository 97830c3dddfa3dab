"""Extract the main text of web pages with a recurrent block labeller.

A page is read as a sequence of leaf blocks: the text between two block-level tags, with the path of
open elements around it. Hashed vectors of the path and of the words, and a few measures, go through a
bidirectional LSTM over the whole page, so each block is judged in the context of all others. The
labeller is trained in numpy on pages made from the corpus' own sentences in many common layouts, where
the role of every block is known.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirepath.llm.adam import Adam, sigmoid

HIDDEN, BUCKETS, VECTOR = 12, 1 << 12, 12
MEASURES = 5
SAMPLE_PAGES = 300  # pages whose sentences fill the training pages
SAMPLE_CHARS = 50_000  # longest of these pages
TRAINING_PAGES = 2500

# Elements whose content is no text of the page, and what may not stand in a title.
RAW = frozenset("script style noscript template svg iframe object select textarea button".split())
_TITLE_ENDS = re.compile(r"</?(?:title|head|body|meta|link|base|script|style|svg)\b", re.IGNORECASE)
_MARKUP = re.compile(r"<(?:(?P<comment>!--)|(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)|[!?/])", re.IGNORECASE)
_QUOTED_END = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the first kind ends an open element of the second.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def markup(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, kind, tag and attributes of every piece of markup; kind is "open", "close", "raw" or "other".

    An element without text of its own is one piece, up to its end tag or the end of the page. A title
    without an end tag ends at the next tag. The page is read once: if a quote in a tag is never closed,
    quotes mean nothing from there on, and a tag without an end is text.
    """
    at, quotes = 0, True
    while match := _MARKUP.search(page, at):
        start, tag, kind = match.start(), (match["tag"] or "").lower(), "other"
        if match["comment"]:
            end = page.find("-->", match.end()) + 3
            end = end if end > 2 else len(page)
        else:
            ending = _QUOTED_END.match(page, match.end()) if quotes and tag else None
            quotes = quotes and (ending is not None or not tag)
            end = ending.end() if ending else page.find(">", match.end()) + 1
            if not end:
                return
        attributes = page[match.end() : end - 1] if tag else ""
        if tag == "title" and not match["close"]:
            stop = _TITLE_ENDS.search(page, end)
            closed = stop and stop[0].lower() == "</title" and page.find(">", stop.end()) + 1
            end = closed or next((i for i in [page.find("<", end)] if i >= 0), len(page))
        elif tag in RAW and not match["close"] and not (tag == "svg" and attributes.endswith("/")):
            stop, kind = re.compile(rf"</{tag}\s*+>", re.IGNORECASE).search(page, end), "raw"
            end = stop.end() if stop else len(page)
        elif tag:
            kind = "close" if match["close"] else "open"
        yield start, end, kind, tag, attributes
        at = end


def blocks(page: str) -> list[tuple[tuple[tuple[str, int], ...], str, float]]:
    """The leaf blocks of a page in order: changes of the path, text, share of linked characters.

    The path has the tags and names of all open elements. Each block only lists what was added (1) to it
    or removed (-1) since the block before, so deep pages take no more room than flat ones.
    """
    found, path, pieces, changes, depth = [], [], [], [], Counter()
    linked = links = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            found.append((tuple(changes), text, min(1.0, linked / len(text))))
            changes.clear()
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            pieces.append(text)
            linked += len(text.strip()) if links else 0

    def leave() -> str:
        tag, names = path.pop()
        depth[tag] -= 1
        changes.extend((name, -1) for name in names)
        return tag

    for start, end, kind, tag, attributes in markup(page):
        add(page[at:start])
        at = end
        if tag == "br":
            pieces.append(" ")
        if kind == "raw":
            end_block()
        if kind in ("raw", "other") or tag == "br":
            continue
        if tag == "a":
            links = 0 if kind == "close" else 1
        if tag in INLINE:
            continue
        end_block()
        if kind == "close":
            while depth[tag] and leave() != tag:
                pass
        elif tag not in VOID and tag != "head" and not attributes.endswith("/"):
            while path and path[-1][0] in CLOSES.get(tag, ()):
                leave()
            names = [part.lower() for group in _NAMES.findall(attributes) for part in _NAME_PARTS.findall("".join(group))]
            path.append((tag, (f"<{tag}>", *names)))
            depth[tag] += 1
            changes.extend((name, 1) for name in path[-1][1])
    add(page[at:])
    end_block()
    return found


def _bucket(word: str) -> int:
    value = 0
    for char in word.encode()[:24]:
        value = (value * 31 + char + 1) & 0x7FFFFFFF
    return value * 2_654_435_761 % (1 << 32) * BUCKETS >> 32


class Features:
    """Turns blocks into network inputs and remembers the buckets of path names and words."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def bucket(self, word: str) -> int:
        if (found := self.known.get(word)) is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = self.known[word] = _bucket(word)
        return found

    def of(self, pages: list[list[tuple]]) -> tuple[tuple, tuple, np.ndarray]:
        """Of all blocks of the pages: changes of the path, words, and measures.

        The first two are hash buckets, their blocks and their weights.
        """
        changed, spoken, measures = ([], [], []), ([], [], []), []
        n = 0
        for page in pages:
            for i, (changes, text, linked) in enumerate(page):
                words = text.lower().split()
                for (buckets, owners, weights), own in ((changed, changes), (spoken, [("=" + word, 1 / len(words)) for word in words])):
                    buckets.extend([self.bucket(name) for name, _ in own])
                    owners.extend([n] * len(own))
                    weights.extend([weight for _, weight in own])
                stops = sum(text.count(c) for c in ".,;!?")
                measures.append((np.log1p(len(text)) / 5, linked, min(1.0, 10 * stops / len(text)), (i + 1) / len(page), 1.0))
                n += 1
        changed, spoken = (tuple(np.array(part, kind) for part, kind in zip(parts, ("int64", "int64", "float32"), strict=True)) for parts in (changed, spoken))
        return changed, spoken, np.array(measures, "float32").reshape(-1, MEASURES)


def _running(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of the rows up to each one, begun anew for every page."""
    sums = np.cumsum(np.concatenate([np.zeros((1, values.shape[1])), values]), axis=0)
    return sums[1:] - np.repeat(sums[np.cumsum(sizes) - sizes], sizes, axis=0)


class Labeller:
    """A bidirectional LSTM over the blocks of pages."""

    def __init__(self, params: dict[str, np.ndarray] | None = None, seed: int = 5):
        draw, h = np.random.default_rng(seed), HIDDEN

        def normal(*shape: int) -> np.ndarray:
            return draw.normal(0, 0.2, shape).astype("float32")

        self.params = params or {
            "vectors": normal(BUCKETS, VECTOR), "inputs": normal(VECTOR + MEASURES, 8 * h),
            "ahead": normal(h, 4 * h), "back": normal(h, 4 * h), "out": normal(2 * h), "shift": np.zeros(1, "float32"),
        }

    def _read(self, gates: np.ndarray, real: np.ndarray, weights: np.ndarray, keep: list | None) -> np.ndarray:
        h = HIDDEN
        state = cell = np.zeros((gates.shape[1], h), "float32")
        states = np.empty((*gates.shape[:2], h), "float32")
        for t in range(len(gates)):
            own = gates[t] + state @ weights
            enter, forget, show = np.split(sigmoid(own[:, : 3 * h]), 3, axis=1)
            new = np.tanh(own[:, 3 * h :])
            before, cell = cell, (forget * cell + enter * new) * real[t]
            shown = np.tanh(cell)
            if keep is not None:
                keep.append((state, before, enter, forget, show, new, shown))
            state = states[t] = show * shown * real[t]
        return states

    def logits(self, features: tuple, sizes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit a block; ``sizes`` has the number of blocks of each page."""
        changed, spoken, measures = features
        p, h, n = self.params, HIDDEN, len(measures)
        path, words = (np.stack([np.bincount(owners, p["vectors"][buckets, k] * weights, n) for k in range(VECTOR)], axis=1) for buckets, owners, weights in (changed, spoken))
        vectors = _running(path, sizes) + words
        entered = np.concatenate([vectors, measures], axis=1).astype("float32")
        page = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(n) - (np.cumsum(sizes) - sizes)[page]
        gates, real = np.zeros((int(sizes.max()), len(sizes), 8 * h), "float32"), np.zeros((int(sizes.max()), len(sizes), 1), "float32")
        gates[step, page], real[step, page] = entered @ p["inputs"], 1
        ahead, back = ([], []) if keep is not None else (None, None)
        states = np.concatenate([self._read(gates[:, :, : 4 * h], real, p["ahead"], ahead), self._read(gates[::-1, :, 4 * h :], real[::-1], p["back"], back)[::-1]], axis=2)
        if keep is not None:
            keep.update(entered=entered, page=page, step=step, real=real, ahead=ahead, back=back, states=states)
        return states[step, page] @ p["out"] + p["shift"][0]

    def gradients(self, features: tuple, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        kept, p, h = {}, self.params, HIDDEN
        error = (sigmoid(self.logits(features, sizes, kept)) - labels).astype("float32") / len(labels)
        step, page, real = kept["step"], kept["page"], kept["real"]
        into = np.zeros_like(kept["states"])
        into[step, page] = error[:, None] * p["out"]
        grads = {"out": kept["states"][step, page].T @ error, "shift": np.array([error.sum()], "float32")}
        ahead, grads["ahead"] = self._unread(kept["ahead"], into[:, :, :h], real, p["ahead"])
        back, grads["back"] = self._unread(kept["back"], into[::-1, :, h:], real[::-1], p["back"])
        gates = np.concatenate([ahead, back[::-1]], axis=2)[step, page]
        grads["inputs"] = kept["entered"].T @ gates
        pull, grads["vectors"] = (gates @ p["inputs"].T)[:, :VECTOR], 0
        # A change of the path counts for all later blocks of its page.
        later = _running(pull[::-1], sizes[::-1])[::-1]
        for (buckets, owners, weights), own in zip(features[:2], (later, pull), strict=True):
            own = own[owners] * weights[:, None]
            grads["vectors"] += np.stack([np.bincount(buckets, own[:, k], BUCKETS) for k in range(VECTOR)], axis=1).astype("float32")
        return grads

    def _unread(self, kept: list, into: np.ndarray, real: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gates, total, later, later_cell = np.zeros((*into.shape[:2], 4 * HIDDEN), "float32"), np.zeros_like(weights), 0, 0
        for t in range(len(kept) - 1, -1, -1):
            state, before, enter, forget, show, new, shown = kept[t]
            here = (into[t] + later) * real[t]
            cell = (here * show * (1 - shown * shown) + later_cell) * real[t]
            gates[t] = np.concatenate([cell * new * enter * (1 - enter), cell * before * forget * (1 - forget), here * shown * show * (1 - show), cell * enter * (1 - new * new)], axis=1)
            total += state.T @ gates[t]
            later, later_cell = gates[t] @ weights.T, cell * forget
        return gates, total


# Names that page authors give to the parts around an article, by the kind of text in them, and to the article.
AROUND = {
    "links": "nav menu navbar navigation breadcrumb topbar tabs links toc pagination related recommended sitemap tags share social",
    "line": "header masthead footer copyright legal notice cookie consent banner alert ad ads advert advertisement sponsor promo newsletter subscribe signup login search",
    "talk": "comments comment discussion replies responses reply aside sidebar widget teaser",
}
INSIDE = "article content main post entry story body text page single blog news"
PHRASES = ("Home", "Contact", "About us", "Log in", "Subscribe", "Accept all cookies", "All rights reserved", "Read more", "Share this", "Privacy policy", "Terms of use", "Search", "Advertisement", "Leave a reply")
TAGS_AROUND = {"links": "nav ul div", "line": "header footer div form section", "talk": "aside section div ol"}


def training_page(sentences: list[str], draw: np.random.Generator) -> tuple[str, list[int]]:
    """A page in a random layout, and for each of its blocks whether it belongs to the article."""

    def pick(options):
        return options[int(draw.integers(len(options)))]

    def line(most: int = 3) -> str:
        return html.escape(" ".join(pick(sentences) for _ in range(int(draw.integers(1, most + 1)))))

    labels, parts = [], []

    def around() -> None:
        kind = pick(("links", "line", "line", "talk"))
        name, tag = pick(AROUND[kind].split()), pick(TAGS_AROUND[kind].split())
        plain = tag in ("nav", "header", "footer", "aside", "form") and draw.random() < 0.6
        parts.append(f"<{tag}>" if plain else f'<{tag} {pick(("class", "class", "id"))}="{name}">')
        number = int(draw.integers(2, 8)) if kind == "links" else int(draw.integers(1, 4)) if kind == "talk" else 1
        for _ in range(number):
            words = pick(PHRASES) if draw.random() < 0.3 else line(1) if kind != "talk" else line(3)
            if kind == "links":
                words = f'<a href="/x">{" ".join(words.split()[:3])}</a>'
            inner = "li" if kind == "links" else pick(("p", "div"))
            parts.append(words if number == 1 and draw.random() < 0.6 else f"<{inner}>{words}</{inner}>")
            labels.append(0)
        parts.append(f"</{tag}>")

    for _ in range(int(draw.integers(0, 4))):
        around()
    tag = pick(("article", "article", "main", "div", "div", "section", "td"))
    plain = tag in ("article", "main") and draw.random() < 0.7
    parts.append(f"<{tag}>" if plain else f'<{tag} {pick(("class", "id"))}="{pick(INSIDE.split())}">')
    if draw.random() < 0.8:
        parts.append(f"<h1>{line(1)}</h1>")
        labels.append(1)
    for _ in range(int(draw.integers(1, 16))):
        if draw.random() < 0.08:
            around()
        words, inner = line(int(draw.integers(1, 7))), pick(("p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "div"))
        parts.append(f"<{inner}>{'<b>' if draw.random() < 0.1 else ''}{words}</{inner}>")
        labels.append(1)
    parts.append(f"</{tag}>")
    for _ in range(int(draw.integers(0, 4))):
        around()
    return f"<html><body>{''.join(parts)}</body></html>", labels


def train(texts: list[str], pages: int = TRAINING_PAGES, epochs: int = 6, seed: int = 5) -> dict[str, np.ndarray]:
    """Learn from made pages that are filled with the given sentences."""
    draw, labeller, features = np.random.default_rng(seed), Labeller(seed=seed), Features()
    sentences = [s for s in dict.fromkeys(texts) if s.strip()] or list(PHRASES)
    made = []
    while len(made) < pages:
        page, labels = training_page(sentences, draw)
        if len(found := blocks(page)) == len(labels):
            made.append((found, labels))
    adam = Adam(labeller.params, 0.01)
    for _ in range(epochs):
        order = draw.permutation(len(made))
        for i in range(0, len(order), 32):
            part = [made[k] for k in order[i : i + 32]]
            adam.step(labeller.gradients(features.of([found for found, _ in part]), np.array([len(found) for found, _ in part]), np.concatenate([labels for _, labels in part])))
    return labeller.params


def sample_sentences(pages: DataFrame, html_col: str = "html") -> list[str]:
    """Sentences of at most ``SAMPLE_PAGES`` pages, the same ones on every run.

    They are the pages of lowest hash. Only about three times as many are kept from the start, copies
    once, so what reaches the driver does not grow with the table.
    """
    short = pages.select(F.col(html_col).alias("html"), F.xxhash64(html_col).alias("key")).filter(F.length("html") <= SAMPLE_CHARS)
    different = short.agg(F.approx_count_distinct("key")).first()[0] or 1
    highest = int(min(1, 3 * SAMPLE_PAGES / different) * ((1 << 64) - 1)) - (1 << 63)
    rows = short.filter(F.col("key") <= highest).dropDuplicates(["key"]).orderBy("key").limit(SAMPLE_PAGES).collect()
    return [s for row in rows for _, text, _ in blocks(row.html) for s in re.split(r"(?<=[.!?])\s+", text) if len(s) < 400]


def main_text(page: Column, params: dict[str, np.ndarray]) -> Column:
    """The article of a page: its blocks in order, joined by a space. Null or empty pages give ''."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labeller, features = Labeller(params), Features()
        for pages in batches:
            out = [""] * len(pages)
            found = [blocks(page or "") for page in pages]
            # Pages of similar length are read side by side.
            order = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
            while order:
                most = max(1, min(256, 20_000 // len(found[order[-1]])))
                part, order = order[-most:], order[:-most]
                sizes = np.array([len(found[i]) for i in part])
                chosen = np.split(labeller.logits(features.of([found[i] for i in part]), sizes) > 0, np.cumsum(sizes)[:-1])
                for i, own in zip(part, chosen, strict=True):
                    out[i] = " ".join(text for (_, text, _), keep in zip(found[i], own, strict=True) if keep)
            yield pd.Series(out, dtype="object")

    return extract(page)
