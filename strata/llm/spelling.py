"""Spelling variants: words of a corpus that differ from a frequent word by one letter.

The words form a trie, held as a table of its edges.  Every word walks down that
table with at most one error, all words one letter at a time, so each level is
one join of the walkers with the trie.  An error is allowed only in the second
half of a word; errors in the first half are found by the same walk over the
words written backwards, whose second half they are.  Walkers thus branch only
deep in the trie, where few letters lead on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

MIN_LENGTH = 5
MIN_COUNT = 3
TRIE_LENGTH = 40  # longer words are compared by their halves, so that no word adds levels beyond this
COUNTED_WORDS = 100_000  # distinct words that a task holds before it passes on their counts

# Words are runs of A-Z, a-z and U+00C0 to U+00FF, all of them single bytes in Latin-1; only A-Z are lower-cased.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_BACKWARDS = "<"  # first letter of words written backwards; no word holds it


def letters_only(text: str) -> bytes:
    """``text`` in Latin-1 with one byte for each code point: letters in lower case, and a space for anything else."""
    return text.encode("latin-1", "replace").translate(_LETTERS)


def word_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of every word in the whole texts.

    Null and empty texts have no words.  Tasks add up before anything is shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def counted() -> pd.DataFrame:
            words = [word.decode("latin-1") for word in seen]
            return pd.DataFrame({"word": pd.Series(words, dtype=object), "n": pd.Series(list(seen.values()), dtype="int64")})

        for batch in batches:
            for text in batch["text"].dropna():
                seen.update(letters_only(text).split())
                if len(seen) > COUNTED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    found = documents.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def trie_edges(words: DataFrame) -> DataFrame:
    """The trie of ``words``: ``node`` (a prefix, the first one having one letter), ``letter`` and ``child``, one row an edge."""
    steps = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("depth"))
    child = steps.select(F.expr("left(word, depth + 1)").alias("child")).distinct()
    return child.select(F.expr("left(child, length(child) - 1)").alias("node"), F.right("child", F.lit(1)).alias("letter"), "child")


def _with_one_error(words: DataFrame, edges: DataFrame) -> DataFrame:
    """Walkers that have just made their error: ``word``, the ``node`` reached, and ``left``, the letters still to match.

    Up to its error a word is at the node of its own prefix.  There it drops its
    next letter or takes an edge with a later letter; the words that it would
    reach by earlier or additional letters find it in turn.
    """
    at = words.select("word", F.explode(F.sequence(F.lit(1), "left")).alias("left"))
    at = at.withColumn("node", F.expr("left(word, length(word) - left)"))
    ahead = F.expr("substring(word, length(word) - left + 1, 1)")
    replaced = at.withColumn("ahead", ahead).join(edges, "node").where("letter > ahead").select("word", "child", "left")
    return replaced.unionAll(at.select("word", "node", "left")).select(
        "word", F.col("child").alias("node"), (F.col("left") - 1).alias("left"))


def _walk(words: DataFrame, levels: int) -> DataFrame:
    """Words (``found``) that arise from ``word`` by deleting a letter of its second half or replacing it by a later one.

    ``words`` has ``word`` and ``left``, the number of letters after its first
    half.  Walkers join in when as many levels remain as they have letters left,
    so all of them arrive together and the walk is one chain of joins.
    """
    edges = stored(trie_edges(words))
    starts = stored(_with_one_error(words, edges), split_by="left")
    walkers = starts.where(F.col("left") == levels - 1).select("word", "node")
    for left in range(levels - 1, 0, -1):
        ahead = F.expr(f"substring(word, length(word) - {left} + 1, 1)")
        onward = walkers.select("word", F.concat("node", ahead).alias("child")).join(edges.select("child"), "child", "left_semi")
        walkers = onward.select("word", F.col("child").alias("node")).unionAll(
            starts.where(F.col("left") == left - 1).select("word", "node"))
    return walkers.select("word", F.col("node").alias("found")).join(words.select(F.col("word").alias("found")), "found", "left_semi")


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Near pairs with a word longer than the trie takes: one error leaves one half of the longer word whole."""
    long = words.where(F.length("word") >= TRIE_LENGTH)
    keyed = long.select("word", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
    half = F.expr("longer div 2")
    keyed = keyed.where(F.col("longer") > TRIE_LENGTH).select("word", F.explode(F.array(
        F.xxhash64("longer", F.lit("start"), F.left("word", half)),
        F.xxhash64("longer", F.lit("end"), F.right("word", F.col("longer") - half)))).alias("piece"))
    pairs = keyed.join(keyed.select("piece", F.col("word").alias("found")), "piece").where("word <> found")
    return pairs.where(F.levenshtein("word", "found", 1) == 1).select("word", "found")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of distinct words that differ by one inserted, deleted or replaced letter, both ways round.

    ``words`` has each ``word`` once.  Letters are code points; null and empty words are near nothing.
    """
    short = words.where(F.length("word").between(1, TRIE_LENGTH))
    half = F.expr("length(word) div 2")
    there = short.select(F.concat(F.lit(">"), "word").alias("word"), (F.length("word") - half).alias("left"))
    back = short.select(F.concat(F.lit(_BACKWARDS), F.reverse("word")).alias("word"), half.alias("left"))
    both = stored(there.unionAll(back))
    levels = both.agg(F.max("left")).first()[0] or 0
    plain = lambda c: F.when(F.left(c, F.lit(1)) == _BACKWARDS, F.reverse(F.substring(c, 2, TRIE_LENGTH))).otherwise(
        F.substring(c, 2, TRIE_LENGTH))
    pairs = _long_neighbours(words)
    if levels:
        pairs = pairs.unionAll(_walk(both, levels).select(plain(F.col("word")), plain(F.col("found"))))
    return pairs.select(F.inline(F.array(
        F.struct(F.col("word"), F.col("found").alias("near")), F.struct(F.col("found").alias("word"), F.col("word").alias("near"))))).distinct()


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """Last word that each word's forms lead to.

    A form is at least twice as frequent as its word, so no chain is longer than
    the logarithm of the largest count; every join doubles the steps taken.
    """
    roots, steps = stored(forms.select("word", F.col("form").alias("root"))), 1
    while steps < most.bit_length():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        steps *= 2
    return roots


def spelling_forms(words: DataFrame) -> DataFrame:
    """Each word's likely intended form: its most frequent near word, where that is at least twice as frequent.

    ``words`` has each ``word`` once with its count ``n``.  Returns ``word``,
    ``form`` (null if there is none; of equally frequent ones the first in
    code-point order), ``root`` (where following the forms ends; the word itself
    without a form), ``n``, ``n_near`` (number of near words) and ``form_n``.
    """
    words = stored(words.select("word", "n"))
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("below"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.below")).alias("form_n"))
    found = words.join(best, "word", "left")
    frequent = F.col("form_n") >= 2 * F.col("n")
    found = stored(found.select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n")))
    roots = _roots(found.where("form is not null"), found.agg(F.max("n")).first()[0] or 0)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_forms(
    documents: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
) -> DataFrame:
    """:func:`spelling_forms` of all words of ``documents`` that are long and frequent enough to judge.

    Words that occur in any row count, repeated rows included; null and empty
    texts have none, and an empty table gives an empty result.  Columns other
    than the text are ignored.
    """
    counted = word_counts(documents, text_col)
    return spelling_forms(counted.where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
