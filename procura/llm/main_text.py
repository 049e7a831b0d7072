"""The main text of web pages, by a recurrent network that labels every block of a page.

A page is read as the sequence of its blocks: runs of text between tags that start a
new line.  Each block becomes a vector: the elements and class names it stands in and
its words, both hashed, with its length and share of link text.  A bidirectional LSTM
reads the sequence from both ends, so that a block is judged by all that comes before
and after it, and says which blocks belong to the article.

The network learns from pages whose markup names its parts (``article``, ``nav``,
``footer``, ``class="comments"``).  Each such page is used several times with these
names exchanged for others of the same meaning and with unwanted blocks put between
the rest, so that the network also knows marks that are rare in the sample.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.texts import slices, word_hashes

# Elements without content, elements whose content is no text, and elements that do not end a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("script style template noscript title svg math iframe object canvas".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small "
                   "span strong sub sup time tt u var wbr".split())
# Elements that an element of the same group closes if they are still open.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Marks of article text and of what surrounds it: element names, roles and words of class names and ids.
ARTICLE_MARKS = ("article", "main", "post", "entry", "content", "story", "body-text")
OTHER_MARKS = ("nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert", "banner", "notice",
               "cookie", "consent", "comments", "comment", "promo", "share", "social", "related", "newsletter",
               "subscribe", "breadcrumb", "pagination", "login", "search", "popup", "navbar", "legal", "copyright",
               "button", "select", "textarea", "sponsored", "widget", "toolbar")
PATH_SIZE, WORD_SIZE = 192, 32
SIZE = PATH_SIZE + WORD_SIZE + 3
_NAME = re.compile(r"[a-z]+(?:-text)?")
# Blocks, with padding, that are read at once.
PADDED_BLOCKS = 1 << 15


class _Blocks(HTMLParser):
    """Collects ``(marks, text, share of link text)`` of every block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[tuple[frozenset, str, float]] = []
        self.text: list[str] = []
        self.linked = self.silent = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            marks = frozenset(m for _, names in self.open for m in names)
            self.blocks.append((marks, text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
        if tag in CLOSES:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] in CLOSES[tag]:
                    self._close(k)
                    break
                if self.open[k][0] not in INLINE and self.open[k][0] not in ("td", "th"):
                    break
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        self.open.append((tag, (tag, *_NAME.findall(names))))
        self.silent += tag in NO_TEXT
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self._close(k)
                break

    def _close(self, k: int) -> None:
        for tag, _ in self.open[k:]:
            self.silent -= tag in NO_TEXT
            self.links -= tag == "a"
        del self.open[k:]

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def blocks_of(html: str | None) -> list[tuple[frozenset, str, float]]:
    """``(marks, text, share of link text)`` of every block of a page, in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def vectors(blocks: list[tuple[frozenset, str, float]]) -> np.ndarray:
    """One row of ``SIZE`` numbers for every block."""
    out = np.zeros((len(blocks), SIZE), np.float32)
    hashes, ends = word_hashes(pa.array([text for _, text, _ in blocks], pa.string()))
    counts = np.diff(ends)
    place = np.repeat(np.arange(len(blocks)) * WORD_SIZE, counts) + (hashes % np.uint64(WORD_SIZE)).astype(np.int64)
    words = np.bincount(place, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    out[:, PATH_SIZE:-3] = words / np.maximum(counts, 1)[:, None]
    out[:, -2] = np.log1p(counts) / 5
    for row, (marks, text, linked) in zip(out, blocks):
        row[_places(marks)] = 1
        row[-3], row[-1] = linked, text[-1] in ".!?…\"”»"
    return out


@lru_cache(maxsize=1 << 14)
def _places(marks: frozenset) -> np.ndarray:
    hashes = [zlib.crc32(mark.encode()) for mark in marks]
    return np.array([k % PATH_SIZE for h in hashes for k in (h, h >> 16)], np.int64)


def marked_label(marks: frozenset) -> int | None:
    """1 if a block's marks say article, 0 if they say anything else, None if they say nothing."""
    return 0 if marks & set(OTHER_MARKS) else 1 if marks & set(ARTICLE_MARKS) else None


def _varied(page: list, labels: list[int], spare: list, random: np.random.Generator) -> tuple[list, list[int]]:
    """The page with its marks exchanged for others of the same meaning and some unwanted blocks put in."""
    shapes = (("p",), ("p",), ("p",), ("ul", "li"), ("h2",), ("blockquote",), ("table", "tr", "td"), ("pre",), ())
    article = str(random.choice(ARTICLE_MARKS))
    out, said = [], []

    def put(block: tuple, label: int, inside_article: bool) -> None:
        marks = {"html", "body", "div", *shapes[random.integers(len(shapes))]}
        marks |= {article} if inside_article else set()
        marks |= set() if label else {str(random.choice(OTHER_MARKS))}
        out.append((frozenset(marks), *block[1:]))
        said.append(label)

    for block, label in zip(page, labels):
        if random.random() < 0.1:
            inside = random.random() < 0.5
            for k in random.integers(len(spare), size=random.integers(1, 4)):
                put(spare[k], 0, inside)
        put(block, label, bool(label))
    return out, said


class BlockLabeller:
    """A bidirectional LSTM over block vectors with one logistic output per block."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        random = np.random.default_rng(seed)

        def start(*shape):
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden = hidden
        self.weights = {"out": start(2 * hidden, 1), "out_bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"x{way}": start(SIZE, 4 * hidden), f"h{way}": start(hidden, 4 * hidden),
                             f"bias{way}": np.repeat([0, 1, 0, 0], hidden).astype(np.float32)}

    def _read(self, x: np.ndarray, there: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after every step, for sequences ``x[step, page]``; absent steps leave the state at zero."""
        n, w = self.hidden, self.weights
        drive = x @ w[f"x{way}"] + w[f"bias{way}"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, trace = [], []
        for step in range(len(x)):
            z = drive[step] + h @ w[f"h{way}"]
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * n], -30, 30)))
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            g = np.tanh(z[:, 3 * n:])
            before = h, c
            c = (f * c + i * g) * there[step]
            t = np.tanh(c)
            h = o * t * there[step]
            states.append(h)
            trace.append((*before, i, f, o, g, t))
        return np.stack(states), trace

    def _learn(self, x, there, way, trace, d_states) -> dict:
        """Gradients of one direction's weights."""
        w = self.weights[f"h{way}"]
        d_z = np.zeros((*x.shape[:2], 4 * self.hidden), np.float32)
        d_w, d_h, d_c = np.zeros_like(w), 0, 0
        for step in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, t = trace[step]
            d_h = (d_states[step] + d_h) * there[step]
            d_c = (d_c + d_h * o * (1 - t * t)) * there[step]
            d_z[step] = np.concatenate([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * t * o * (1 - o),
                                        d_c * i * (1 - g * g)], axis=1)
            d_w += h.T @ d_z[step]
            d_h, d_c = d_z[step] @ w.T, d_c * f
        flat = d_z.reshape(-1, 4 * self.hidden)
        return {f"x{way}": x.reshape(-1, SIZE).T @ flat, f"h{way}": d_w, f"bias{way}": flat.sum(axis=0)}

    @staticmethod
    def _stacked(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), SIZE), np.float32)
        there = np.zeros((*x.shape[:2], 1), np.float32)
        for k, page in enumerate(pages):
            x[:len(page), k], there[:len(page), k] = page, 1
        return x, there

    def _run(self, x, there):
        ahead, trace = self._read(x, there, "f")
        back, back_trace = self._read(x[::-1], there[::-1], "b")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        score = both @ self.weights["out"] + self.weights["out_bias"]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30))), both, trace, back_trace

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page's block vectors, the probability of every block to belong to the article."""
        if not any(map(len, pages)):
            return [np.zeros(0)] * len(pages)
        p = self._run(*self._stacked(pages))[0]
        return [p[:len(page), k, 0] for k, page in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, batch: int = 64,
            rate: float = 0.01, seed: int = 7) -> "BlockLabeller":
        """Minimise the log loss over all blocks with Adam."""
        random = np.random.default_rng(seed)
        mean = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in self.weights.items()}
        by_length, steps = np.argsort([len(p) for p in pages], kind="stable"), 0
        for epoch in range(epochs):
            groups = np.array_split(by_length, max(1, len(pages) // batch))
            for g in random.permutation(len(groups)):
                x, there = self._stacked([pages[k] for k in groups[g]])
                y = np.zeros_like(there)
                for k, page in enumerate(groups[g]):
                    y[:len(labels[page]), k, 0] = labels[page]
                p, both, trace, back_trace = self._run(x, there)
                d = (p - y) * there / there.sum()
                d_both = d @ self.weights["out"].T
                slopes = {"out": both.reshape(-1, both.shape[2]).T @ d.reshape(-1, 1), "out_bias": d.sum(axis=(0, 1))}
                slopes |= self._learn(x, there, "f", trace, d_both[..., :self.hidden])
                slopes |= self._learn(x[::-1], there[::-1], "b", back_trace, d_both[::-1, :, self.hidden:])
                steps += 1
                for k, slope in slopes.items():
                    m, v = mean[k]
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    self.weights[k] -= (rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** steps))
                                        / (np.sqrt(v / (1 - 0.999 ** steps)) + 1e-8)).astype(np.float32)
        return self


def train(pages: DataFrame, html_col: str = "html", sample: int = 300, max_chars: int = 50_000, versions: int = 4,
          seed: int = 7) -> BlockLabeller:
    """Fit a labeller on at most ``sample`` pages, taken in the order of a hash of the page.

    Pages over ``max_chars`` characters and pages without both article text and
    other marked blocks teach nothing and are left out here; they are extracted
    like all others.  If no page of the sample marks its parts, nothing tells blocks apart,
    and the labeller takes every block for a part of the article.
    """
    usable = (pages.select(F.col(html_col).alias("html")).where(F.length("html").between(1, max_chars))
              .withColumn("key", F.xxhash64("html")))
    # Only hashes are sorted; the pages that belong to the first ones are fetched afterwards.
    keys = [r.key for r in usable.select("key").distinct().orderBy("key").limit(sample).collect()]
    rows = usable.where(F.col("key") <= max(keys, default=0)).dropDuplicates(["key"]).orderBy("key").limit(sample).collect()
    known = []
    for row in rows:
        page = [(b, y) for b in blocks_of(row.html) if (y := marked_label(b[0])) is not None]
        if {y for _, y in page} == {0, 1}:
            known.append(tuple(map(list, zip(*page))))
    if not known:
        plain = BlockLabeller(seed=seed)
        plain.weights = {k: np.zeros_like(w) for k, w in plain.weights.items()}
        return plain
    random = np.random.default_rng(seed)
    spare = [b for page, _ in known for b in page]
    lessons = known + [_varied(*page, spare, random) for page in known for _ in range(versions)]
    return BlockLabeller(seed=seed).fit([vectors(p) for p, _ in lessons], [np.array(y, np.float32) for _, y in lessons])


def with_main_text(pages: DataFrame, model: BlockLabeller, html_col: str = "html", batch: int = 64) -> DataFrame:
    """``row`` (the whole input row) and ``text``, the article's blocks parted by blank lines, for every page.

    White space within a block becomes one space.  Null and empty pages, and pages
    without an article, have an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts: list[str] = []
            for part in slices([pa.record_batch([column], ["text"])]):
                texts += _texts(part.column(0).to_pylist())
            yield pa.array(texts, pa.string())

    def _texts(htmls: Iterable[str | None]) -> list[str]:
        found = [blocks_of(html) for html in htmls]
        order = np.argsort([len(b) for b in found], kind="stable")
        texts = [""] * len(found)
        stop = 0
        while stop < len(order):
            start, stop = stop, stop + 1
            # Pages read together are padded to the longest, so a very long one is read with few others.
            while stop < min(len(order), start + batch) and (stop + 1 - start) * len(found[order[stop]]) <= PADDED_BLOCKS:
                stop += 1
            some = order[start:stop]
            for k, p in zip(some, shared.value.probabilities([vectors(found[k]) for k in some])):
                texts[k] = "\n\n".join(b[1] for b, q in zip(found[k], p) if q >= 0.5)
        return texts

    return pages.select(F.struct("*").alias("row"), extract(F.col(html_col)).alias("text"))
