"""Main text of web pages, chosen by a recurrent block labeller.

A page becomes the sequence of its text blocks. Each is described by the
elements around it (their names and the words in their class, id and role) and
by its hashed words, and a bidirectional LSTM decides for each block, with the
whole page as context, whether it belongs to the article.

The labeller is trained here on layouts that are put together from the usual
parts of a page, filled with words of a bounded sample of the given pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.html_blocks import Block, text_blocks
from tarmac.llm.sequence_labeller import Weights, fit, label
from tarmac.llm.shared import table
from tarmac.llm.text_arrays import words

#: Pages whose words fill the training layouts, at most.
SAMPLE_PAGES = 200

_PATH_WIDTH, _WORD_WIDTH = 256, 32
WIDTH = _PATH_WIDTH + _WORD_WIDTH + 3

#: Elements that hold an article, and those that hold what isn't part of it.
ARTICLE_FRAMES = (
    "article", "main", 'div class="content"', 'div class="post-body"', 'div id="article"', 'div class="entry-content"',
    'section class="story"', "main><article", 'div class="main-text"', 'article class="post"', 'div role="main"',
)
ASIDE_FRAMES = (
    "aside", "footer", "header", 'div class="ad"', 'div class="ads banner"', 'div class="advert"', 'div id="sidebar"',
    'div class="sidebar"', 'div class="widget"', 'div class="related"', 'div class="cookie-notice"',
    'div class="notice"', 'section class="comments"', 'div id="comments"', 'div class="comment"',
    'ol class="comment-list"', 'div class="newsletter"', 'div class="share social"', 'div class="promo sponsored"',
    'div class="footer"', 'div class="header"', 'div class="breadcrumb"', 'div class="consent popup"',
    'article class="comment"', 'div class="reply"', 'div role="banner"', 'div role="complementary"', "form",
)
MENU_FRAMES = ("nav", 'div class="menu"', 'div class="navbar"', "header><nav", 'ul class="nav"', 'div role="navigation"')


def _closed(frame: str, inside: str) -> str:
    """``inside`` within the elements of ``frame``."""
    names = [part.split()[0] for part in frame.split("><")]
    return f"<{frame}>{inside}" + "".join(f"</{n}>" for n in reversed(names))


def training_page(rng: np.random.Generator, vocabulary: np.ndarray) -> tuple[str, list[bool]]:
    """A made-up page and, for each of its text blocks, whether the article has it."""
    truth: list[bool] = []
    some = lambda of: of[int(rng.integers(len(of)))]

    def say(least: int, most: int, wanted: bool) -> str:
        truth.append(wanted)
        return " ".join(rng.choice(vocabulary, int(rng.integers(least, most))))

    def menu() -> str:
        items = "".join(f'<li><a href="/">{say(1, 4, False)}</a></li>' for _ in range(rng.integers(2, 9)))
        return _closed(some(MENU_FRAMES), f"<ul>{items}</ul>")

    def beside() -> str:
        frame = some(ASIDE_FRAMES)
        if rng.random() < 0.4:
            return _closed(frame, say(2, 30, False))
        parts = ("p", "p", "li", "h3", "label", "div")
        return _closed(frame, "".join(_closed(some(parts), say(1, 40, False)) for _ in range(rng.integers(1, 5))))

    def article() -> str:
        inside = f"<h1>{say(1, 14, True)}</h1>" if rng.random() < 0.9 else ""
        for _ in range(rng.integers(0, 14)):
            kind = rng.random()
            if kind < 0.06:
                inside += beside()
            elif kind < 0.12:
                inside += _closed("ul", "".join(f"<li>{say(1, 15, True)}</li>" for _ in range(rng.integers(1, 5))))
            else:
                part = "p" if kind < 0.85 else some(("h2", "blockquote", "pre", "h3", "figcaption", "div", "td"))
                inside += _closed(part, say(1, 70, True))
        return _closed(some(ARTICLE_FRAMES), inside)

    page = "".join(menu() if rng.random() < 0.5 else beside() for _ in range(rng.integers(0, 4)))
    page += article()
    page += "".join(menu() if rng.random() < 0.2 else beside() for _ in range(rng.integers(0, 4)))
    if rng.random() < 0.3:
        page = _closed(some(("div", 'div class="page"', 'div id="wrapper"')), page)
    return f"<html><body>{page}</body></html>", truth


@lru_cache(maxsize=20_000)
def _path_row(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    row = np.zeros(_PATH_WIDTH, np.float32)
    for element in path:
        for name in element:
            row[zlib.crc32(name.encode("utf-8", "replace")) % _PATH_WIDTH] = 1
    return row


def describe(blocks: list[Block]) -> np.ndarray:
    """A feature row per block: its path, its hashed words, its size and its links."""
    if not blocks:
        return np.zeros((0, WIDTH), np.float32)
    texts = [b.text.encode("utf-8", "replace") for b in blocks]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    hashes, at = words(np.frombuffer(b"".join(texts), np.uint8), offsets)
    n_words = np.diff(at)
    cells = np.repeat(np.arange(len(blocks)), n_words) * _WORD_WIDTH + (hashes % np.uint64(_WORD_WIDTH)).astype(np.int64)
    counts = np.bincount(cells, minlength=len(blocks) * _WORD_WIDTH).reshape(len(blocks), _WORD_WIDTH)
    return np.concatenate([
        np.stack([_path_row(b.path) for b in blocks]),
        counts / np.maximum(n_words, 1)[:, None],
        np.stack([np.log1p(n_words) / 5, n_words < 4, [b.link_share for b in blocks]], axis=1),
    ], axis=1).astype(np.float32)


def train(vocabulary: list[str], pages: int = 600, batch: int = 30) -> Weights:
    """Fit the labeller on ``pages`` made-up pages that use the given words."""
    rng = np.random.default_rng(11)
    known = np.array(vocabulary or ["word"], object)
    made = []
    for _ in range(pages):
        page, truth = training_page(rng, known)
        made.append((describe(text_blocks(page)), np.array(truth, np.float32)))
    made = [(x, y) for x, y in made if len(x)]

    def at_round(k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chosen = [made[(k * batch + i) % len(made)] for i in range(batch)]
        lengths = np.cumsum([len(x) for x, _ in chosen])
        return np.concatenate([x for x, _ in chosen]), np.append(0, lengths), np.concatenate([y for _, y in chosen])

    return fit(at_round, WIDTH)


def sample_words(pages: DataFrame, sample: int = SAMPLE_PAGES, most: int = 5000) -> list[str]:
    """Words of at most ``sample`` pages, chosen by a hash of their id."""
    ids = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    # Bounded by the parameter, so it may be broadcast.
    few = pages.select("page_id", "html").join(F.broadcast(ids), "page_id", "left_semi").select("html").collect()
    found = {w for r in few for b in text_blocks(r["html"] or "") for w in b.text.split() if not set(w) & set("<>&")}
    return sorted(found, key=lambda w: zlib.crc32(w.encode("utf-8", "replace")))[:most]


def _extractor(weights: Weights, group: int = 256) -> Callable:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, group):
                part = batch.slice(first, group)
                pages = [text_blocks(page or "") for page in part["html"].to_pylist()]
                at = np.concatenate([[0], np.cumsum([len(p) for p in pages])])
                chosen = label(describe([b for p in pages for b in p]), at, weights) >= 0.5
                texts = [
                    " ".join(b.text for b, keep in zip(p, chosen[at[i]:at[i + 1]], strict=True) if keep)
                    for i, p in enumerate(pages)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["page_id"], part["url"], pa.array(texts, pa.string()),
                        pa.array([len(t) for t in texts], pa.int64()), pa.array(np.diff(at).astype(np.int64)),
                    ],
                    names=["page_id", "url", "text", "n_chars", "n_blocks"],
                )

    return extract


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without what surrounds it.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null page is empty.
    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space. Returns one row
    per input row: ``page_id``, ``url``, ``text`` (empty if there is none),
    ``n_chars`` (code points) and ``n_blocks`` (all blocks of the page).
    """
    weights = train(sample_words(pages))
    return pages.select("page_id", "url", "html").mapInArrow(
        _extractor(weights), "page_id bigint, url string, text string, n_chars bigint, n_blocks bigint"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(table(spark, tables_dir, "pages"))
