"""Document quality: repetition and symbol figures, and resemblance to trusted text.

Words and word pairs are hashed into buckets.  Their frequencies in trusted
documents and in the whole corpus give two multinomials; a document's score is
the mean log ratio of the two over its own words and pairs.  Everything is a
column expression, so the work stays in Spark's engine.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import broadcast_if_small
from strata.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BUCKETS = 10_000
SMOOTHING = 1.0  # added to every bucket's count
TRUSTED_BELOW = 0.001  # share of a language's trusted texts that may score below its limit
MIN_SCORE = -0.12  # limit where no trusted text shows how ordinary text scores


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it in ``body`` as often as needed."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _with_hashes(words: Column, body: Callable[[Column, Column], Column]) -> Column:
    """Hand a hash per word and a hash per pair of neighbours to ``body``.

    The arrays are bound inside one expression.  As columns of their own, a later
    filter could make Spark compute them again for every element that refers to them.
    """

    def pairs(hashes: Column) -> Column:
        count = F.greatest(F.size(hashes) - 1, F.lit(0))
        return F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, 2, count), lambda a, b: F.xxhash64(a, b))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(pairs(h), lambda p: body(h, p)))


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORD), F.lit(0))


def _repeated_words(hashes: Column, pairs: Column) -> Column:
    """Words inside five-word windows that occur at least twice.

    Each window becomes one number, its hash above its place, so that sorting
    brings equal windows together and the places of repeats can be read off.
    """
    bits = F.ceil(F.log2(F.size(hashes) + 1)).cast("int")
    starts = F.slice(pairs, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
    windows = F.transform(starts, lambda pair, i: F.xxhash64(pair, F.get(pairs, i + 2), F.get(hashes, i + 4)))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0, F.lit(False))

    def places(windows: Column) -> Column:
        packed = F.transform(windows, lambda w, i: F.call_function("shiftleft", w, bits).bitwiseOR(i.cast("long")))
        return _let(F.sort_array(packed), lambda order: F.filter(
            order, lambda x, i: same(x, F.get(order, i - 1)) | same(x, F.get(order, i + 1))))

    def covered(found: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(
            F.sort_array(F.transform(found, lambda x: x.bitwiseAND(mask))), start,
            lambda seen, place: F.struct(
                (place + WINDOW).alias("upto"),
                (seen["words"] + place + WINDOW - F.greatest(place, seen["upto"])).alias("words")),
            lambda seen: seen["words"])

    return _let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(places(w))).otherwise(F.lit(0).cast("long")))


def bucket_weights(documents: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log ratio of trusted to corpus frequency for each of the ``BUCKETS`` buckets.

    ``trusted`` lists the ids of trusted documents.  All documents count towards
    the corpus; without any trusted text every weight follows from the smoothing.
    """
    marked = trusted.select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct()
    rows = documents.select(id_col, text_col).join(
        broadcast_if_small(marked), F.col(id_col) == F.col("trusted_id"), "left")
    hashed = rows.select(
        F.col("trusted_id").isNotNull().alias("good"),
        F.explode(_with_hashes(_words(text_col), lambda hashes, pairs: F.concat(hashes, pairs))).alias("hash"))
    counts = hashed.groupBy(F.pmod("hash", F.lit(BUCKETS)).alias("bucket")).agg(
        F.count("*").alias("all"), F.count_if("good").alias("good")).collect()  # at most BUCKETS rows
    everything = sum(r["all"] for r in counts) + SMOOTHING * BUCKETS
    good = sum(r["good"] for r in counts) + SMOOTHING * BUCKETS
    weights = [math.log(everything / good)] * BUCKETS
    for r in counts:
        weights[r["bucket"]] += math.log((r["good"] + SMOOTHING) / (r["all"] + SMOOTHING))
    return weights


def score_quality(
    documents: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text",
    min_score: float | Column = MIN_SCORE,
) -> DataFrame:
    """Quality figures and verdict of every document.

    Returns one row per input row: the id, ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in repeated five-word windows),
    ``base_failed`` (too short or too repetitive), ``score`` and ``kept``.  A null or
    empty text has no words, scores 0 and fails; null and repeated ids are kept;
    other columns are ignored, unless ``min_score`` refers to them.
    """
    table = F.array(*map(F.lit, weights))

    def mean_weight(hashes: Column, pairs: Column) -> Column:
        def add(total: Column, h: Column) -> Column:
            return total + F.get(table, F.pmod(h, F.lit(len(weights))).cast("int"))

        total = F.aggregate(pairs, F.aggregate(hashes, F.lit(0.0), add), add)
        return F.coalesce(F.try_divide(total, (F.size(hashes) + F.size(pairs)).cast("double")), F.lit(0.0))

    def figures(words: Column) -> Column:
        return _with_hashes(words, lambda hashes, pairs: F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(hashes, pairs).alias("n_repeat_words"), mean_weight(hashes, pairs).alias("score")))

    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    found = documents.select(
        id_col, _let(_words(text_col), figures).alias("found"), F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        (min_score if isinstance(min_score, Column) else F.lit(min_score)).alias("min_score"))
    found = found.select(
        id_col, "found.n_words", "found.word_chars", "n_symbols", "n_dup_lines", "found.n_repeat_words", "found.score", "min_score")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.col("min_score"))).drop("min_score")


def language_limits(
    documents: DataFrame, trusted: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text",
    lang_col: str = "lang",
) -> Column:
    """Least score of ordinary text in each document's language, read off the scores of all trusted documents.

    Junk stands out less in languages with less text, so each has its own limit.
    Languages without trusted text take the lowest limit of the others.
    """
    marked = trusted.select(F.col(id_col).alias("trusted_id")).distinct()
    rows = documents.select(F.col(id_col).alias("trusted_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.join(broadcast_if_small(marked), "trusted_id", "left_semi")
    scored = score_quality(rows.select("lang", "text"), weights, "lang").where("not base_failed")
    limits = scored.groupBy("lang").agg(F.percentile_approx("score", TRUSTED_BELOW, 100_000).alias("limit")).collect()
    if not limits:
        return F.lit(MIN_SCORE)
    limit = F.lit(min(r["limit"] for r in limits))
    named = [F.lit(value) for r in limits if r["lang"] is not None for value in (r["lang"], r["limit"])]
    return F.coalesce(F.try_element_at(F.create_map(*named), F.col(lang_col)), limit) if named else limit


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``; those labelled good are the trusted text."""
    documents = read_table(spark, data_dir, "documents")
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    weights = bucket_weights(documents, trusted)
    return score_quality(documents, weights, min_score=language_limits(documents, trusted, weights))
