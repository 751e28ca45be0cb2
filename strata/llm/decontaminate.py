"""Find near-verbatim copies of benchmark items in documents.

An item of m characters may differ in k places (k is a share of m).  Cut into
k + 1 pieces, at least one piece must occur unchanged, so exact piece hits find
every candidate place, and a bit-parallel edit distance settles each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import broadcast_if_small, stored
from strata.session import read_table

ERROR_PERCENT = 7  # two or three changed words in an item of forty
WHOLE_BELOW = 40  # characters; shorter items must stand as whole words and without errors
BLOCK_CHARS = 500_000  # item characters per pass; the piece index takes about 100 MB in each worker

_SPACES = "\t\n\v\f\r"


def fold(text: str) -> str:
    """Lower case, and every white-space character as a space; positions stay as they are."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for space in _SPACES:
        low = low.replace(space, " ")
    return low


def pieces(item: str, errors: int) -> Iterator[tuple[int, str]]:
    """Cut ``item`` into ``errors + 1`` pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:]))


def letter_masks(item: str) -> dict[str, int]:
    """For every character, the set of its places in ``item`` as bits."""
    masks: dict[str, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Least edit distance between the item and any substring of ``text``, and where that substring ends.

    Myers' bit-parallel recurrence: one column of vertical differences per text
    character, held in two integers as long as the item.
    """
    full, last = (1 << length) - 1, 1 << (length - 1)
    plus, minus, distance = full, 0, length
    best, end = length, 0
    for place, letter in enumerate(text, 1):
        match = masks.get(letter, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | (full & ~(diagonal | plus))
        down = plus & diagonal
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        up, down = up << 1 & full, down << 1 & full
        plus = down | (full & ~(diagonal | up))
        minus = up & diagonal
        if distance < best:
            best, end = distance, place
    return best, end


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit continues ``text[start:end]`` on either side."""
    return not (text[max(0, start - 1) : start].isalnum() and text[start].isalnum()
                or text[end : end + 1].isalnum() and text[end - 1].isalnum())


class ItemIndex:
    """Piece index over one block of items; finds all items in a text."""

    def __init__(self, items: list[tuple[int | None, str]], error_percent: int):
        self.items, owners = [], {}
        for number, (item_id, text) in enumerate(items):
            errors = len(text) * error_percent // 100 if len(text) >= WHOLE_BELOW else 0
            self.items.append((item_id, text, errors, letter_masks(text)))
            for offset, piece in pieces(text, errors):
                owners.setdefault(piece, []).append((number, offset))
        self.pieces = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def search(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Best match per item number: distance and the span's start (estimated from the item's length) and end."""
        found: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (size, places) in self.pieces.iter(text):
            for number, offset in places:
                start = last + 1 - size - offset
                if (number, start) in tried or found.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                _, item, errors, masks = self.items[number]
                if text.startswith(item, max(start, 0)) and start >= 0:
                    if len(item) >= WHOLE_BELOW or stands_alone(text, start, start + len(item)):
                        found[number] = (0, start, start + len(item))
                    continue
                low = max(0, start - errors)
                distance, end = best_match(masks, len(item), text[low : max(0, start + len(item) + errors)])
                if distance <= errors and distance < found.get(number, (errors + 1,))[0]:
                    found[number] = (distance, max(0, low + end - len(item)), low + end)
        return found


def benchmark_matches(
    documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", error_percent: int = ERROR_PERCENT,
) -> DataFrame:
    """Every (document, item) pair where the document holds the item within the error budget.

    Letter case and the kind of white space do not count as errors.  Returns the
    document's id, ``item_id``, ``distance`` (edits), ``start`` and ``end`` (code
    points, end exclusive) of the best place.  Items under ``WHOLE_BELOW``
    characters must stand there without errors and as whole words.  Null, empty
    and blank texts and items match nothing; repeated rows give repeated matches;
    equal items match under each of their ids.  Items are taken in blocks of
    bounded size, one pass over the documents for each, so any number works.
    """
    kept = items.select(F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).alias("item"))
    kept = kept.where(F.col("item").rlike(r"[^\x20\x09-\x0D]"))
    blocks = -(-(kept.agg(F.sum(F.length("item"))).first()[0] or 0) // BLOCK_CHARS)
    # As strings, ids pass through pandas unchanged; a null would turn large numbers into rounded ones.
    rows = documents.select(F.col(id_col).cast("string").alias("doc"), F.col(text_col).alias("text")).where("text <> ''")

    def matches_of(block: list[tuple[int | None, str]]) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = ItemIndex(block, error_percent)
            for batch in batches:
                found = [
                    (doc, index.items[number][0], *match)
                    for doc, text in zip(batch["doc"], batch["text"])
                    for number, match in index.search(fold(text)).items()
                ]
                yield pd.DataFrame(found, columns=["doc", "item_id", "distance", "start", "end"])

        return rows.mapInPandas(search, "doc string, item_id string, distance long, start long, `end` long")

    found = rows.sparkSession.createDataFrame([], "doc string, item_id string, distance long, start long, `end` long")
    for number in range(blocks):
        block = kept.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == number).collect()
        found = found.unionAll(matches_of([(item_id, fold(text)) for item_id, text in block])) if block else found
    return found.select(
        F.col("doc").cast(documents.schema[id_col].dataType).alias(id_col),
        F.col("item_id").cast(items.schema[item_id_col].dataType).alias("item_id"), "distance", "start", "end")


def drop_contaminated(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the documents that hold an item of ``items``; all columns stay.

    Documents are told apart by id and text, so null and repeated ids are safe.
    """
    keyed = documents.select(
        F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("row_text"))
    found = stored(benchmark_matches(keyed, items, "row_key", "row_text").select("row_key").distinct())
    return keyed.join(broadcast_if_small(found), "row_key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of ``benchmark``, with each item's best place and edit distance."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
