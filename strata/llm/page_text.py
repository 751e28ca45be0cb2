"""Main text of web pages: a linear-chain conditional random field over the page's text blocks.

A page becomes the sequence of its leaf blocks.  Each block is described by its
ancestor tags, their class names and the look of its text; neighbouring blocks
tend to share their label.  The field is trained on pages whose markup names the
article and the parts around it, with those names hidden on half of the pages so
that it also learns from everything else.  Viterbi decoding labels new pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

TRAINING_PAGES = 400
TRAINING_STEPS = 60
FEATURES = 1 << 12  # hashed feature space
PENALTY = 1e-3

# Elements that begin a block of their own.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag may be missing, and the open elements that a new one closes.
CLOSES = {"p": {"p"}, "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "td", "th", "tr"},
          "td": {"p", "td", "th"}, "th": {"p", "td", "th"}}
MAIN_TAGS = frozenset(("article", "main"))
OTHER_TAGS = frozenset("nav header footer aside form menu dialog button select".split())
OTHER_NAMES = re.compile(
    r"(^|[-_\s])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|modal|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)($|[-_\s])", re.I)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^>"']|"[^"]*"|'[^']*')*/>|"""
    r"<(script|style|noscript|template|title|svg|iframe|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    text: str
    path: tuple[tuple[str, str], ...]  # ancestor tags with their class, id and role names
    linked: int  # characters inside links


def page_blocks(page: str) -> list[Block]:
    """Non-empty leaf blocks of a page in order, with character references decoded and white space joined."""
    blocks, path, parts, linked, done = [], [], [], 0, 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(path), linked))
        parts, linked = [], 0

    for match in _MARKUP.finditer(page):
        if match.start() > done:
            parts.append(page[done : match.start()])
            linked += (match.start() - done) * any(tag == "a" for tag, _ in path[-4:])
        done = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            close()
        elif tag == "br":
            parts.append(" ")
        if match[2]:
            if any(tag == open_tag for open_tag, _ in path):
                while path.pop()[0] != tag:
                    pass
        elif tag not in VOID_TAGS and tag != "head":  # the head's end tag may be missing, and it holds no text of its own
            for at in range(len(path) - 1, -1, -1):
                if path[at][0] in CLOSES.get(tag, ()):
                    del path[at:]
                elif path[at][0] in BLOCK_TAGS:
                    break
            path.append((tag, " ".join(a or b or c for a, b, c in _NAMES.findall(match[4]))))
    parts.append(page[done:])
    close()
    return blocks


def landmark_label(block: Block) -> int | None:
    """1 inside a named article, 0 inside a part named otherwise, None where the markup says neither."""
    if any(tag in OTHER_TAGS or OTHER_NAMES.search(names) for tag, names in block.path):
        return 0
    return 1 if any(tag in MAIN_TAGS for tag, _ in block.path) else None


def block_features(blocks: list[Block], hide_landmarks: bool = False) -> list[np.ndarray]:
    """Hashed features of every block: ancestors, their names, link share, length, punctuation and place."""
    rows = []
    for i, block in enumerate(blocks):
        size = len(block.text)
        found = ["bias", f"size{size.bit_length()}", f"links{min(4, 4 * block.linked // size)}", f"end{block.text[-1] in '.!?:;'}",
                 f"first{i == 0}", f"last{i == len(blocks) - 1}", f"sign{'©' in block.text or '|' in block.text}"]
        for tag, names in block.path:
            if not (hide_landmarks and (tag in MAIN_TAGS or tag in OTHER_TAGS)):
                found.append("tag " + tag)
            if OTHER_NAMES.search(names):
                found.append("named part")
            found += ["name " + name.lower() for name in names.split()]
        rows.append(np.array(sorted({crc32(f.encode("utf-8", "replace")) % FEATURES for f in found})))
    return rows


class BlockField:
    """Two-label linear-chain conditional random field (1: main text)."""

    def __init__(self):
        self.weights = np.zeros((FEATURES, 2))
        self.steps = np.zeros((2, 2))

    def _scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum(axis=0) for r in rows])

    def fit(self, pages: list[tuple[list[np.ndarray], np.ndarray]]) -> BlockField:
        """Maximum likelihood by adaptive gradient steps; marginals come from the forward-backward recursion."""
        squares, step_squares = np.full_like(self.weights, 1e-8), np.full_like(self.steps, 1e-8)
        for _ in range(TRAINING_STEPS):
            gradient, step_gradient = -PENALTY * self.weights, -PENALTY * self.steps
            for rows, labels in pages:
                scores, count = self._scores(rows), len(rows)
                ahead, back = np.zeros((count, 2)), np.zeros((count, 2))
                ahead[0] = scores[0]
                for t in range(1, count):
                    ahead[t] = scores[t] + np.logaddexp(ahead[t - 1, 0] + self.steps[0], ahead[t - 1, 1] + self.steps[1])
                for t in range(count - 2, -1, -1):
                    after = back[t + 1] + scores[t + 1]
                    back[t] = np.logaddexp(self.steps[:, 0] + after[0], self.steps[:, 1] + after[1])
                total = np.logaddexp(*ahead[-1])
                errors = np.eye(2)[labels] - np.exp(ahead + back - total)
                np.add.at(gradient, np.concatenate(rows), np.repeat(errors, [len(r) for r in rows], axis=0) / len(pages))
                both = ahead[:-1, :, None] + self.steps + (scores + back)[1:, None, :] - total
                np.add.at(step_gradient, (labels[:-1], labels[1:]), 1 / len(pages))
                step_gradient -= np.exp(both).sum(axis=0) / len(pages)
            squares += gradient**2
            step_squares += step_gradient**2
            self.weights += 0.5 * gradient / np.sqrt(squares)
            self.steps += 0.5 * step_gradient / np.sqrt(step_squares)
        return self

    def decode(self, rows: list[np.ndarray]) -> list[int]:
        """Most likely label sequence (Viterbi)."""
        (a, b), (c, d) = self.steps.tolist()
        best, choices = (0.0, 0.0), []
        for t, (other, main) in enumerate(self._scores(rows).tolist()):
            if t:
                choices.append((best[1] + c > best[0] + a, best[1] + d > best[0] + b))
                best = max(best[0] + a, best[1] + c), max(best[0] + b, best[1] + d)
            best = best[0] + other, best[1] + main
        labels = [int(best[1] > best[0])] if rows else []
        for choice in reversed(choices):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]


def train_block_field(pages: DataFrame, html_col: str = "html") -> BlockField:
    """Train on a bounded sample: of about ``TRAINING_PAGES`` pages, those that name their article.

    A page's hash decides whether it is taken, so reruns train the same field and copies count once.

    Blocks that the markup leaves open take the label of what surrounds the
    article.  Without any such page the field labels nothing as main text.
    """
    chosen = F.pmod(F.xxhash64(html_col), F.lit(max(1, pages.count()))) < TRAINING_PAGES
    named = pages.where(chosen).where(F.lower(html_col).rlike("<(article|main)[ >]"))
    sample = sorted(r["page"] for r in named.select(F.col(html_col).alias("page")).distinct().collect())
    examples = []
    for number, page in enumerate(sample):
        if blocks := page_blocks(page):
            labels = np.array([landmark_label(b) or 0 for b in blocks])
            examples.append((block_features(blocks, hide_landmarks=number % 2 == 1), labels))
    return BlockField().fit(examples) if examples else BlockField()


def extract_main_text(pages: DataFrame, field: BlockField, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main blocks joined by blank lines, and ``n_chars``, its code points.

    Null, empty and text-free pages give an empty text.  All other columns stay.
    """

    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        def texts() -> Iterator[str]:
            for page in column:
                blocks = page_blocks(page or "")
                labels = field.decode(block_features(blocks))
                yield "\n\n".join(block.text for block, label in zip(blocks, labels) if label)

        return pd.Series(list(texts()), dtype=object)

    return pages.withColumn("text", main_text(html_col)).withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_block_field(pages)).select("page_id", "url", "text", "n_chars")
