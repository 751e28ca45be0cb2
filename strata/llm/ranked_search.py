"""Best documents for each of many text queries, by term weights and bounded reads of impact-sorted lists.

A posting's impact is what a term adds to a document's score.  Documents are
dealt into blocks; every block sorts its postings by impact, and each query reads
its terms' lists from the top.  After every read a document's score lies between
what has been seen of it and that plus the next impact of each list in which it
has not turned up.  Reading stops once no such interval leaves open who the best
are, in which order, and with which score.  The best of all blocks are then ranked.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import read_table

TOP = 20
FIRST_READ = 64  # postings of each list in the first read; later reads double
BLOCK_CHARS = 8_000_000  # query characters per pass; their term numbers take about 50 MB in each worker

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in reading order."""
    return text.translate(_TERM_BYTES).split()


def _texts(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def postings(documents: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document: ``id``, ``length`` (terms with repeats), and ``terms`` with ``counts`` of those that have a number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in _texts(batch.column("text")):
                found = terms_of(text)
                known = Counter(map(numbers.get, found))
                known.pop(None, None)
                lengths.append(len(found))
                terms.append(list(known))
                counts.append(list(known.values()))
            yield pa.record_batch({
                "id": batch.column("id"), "length": pa.array(lengths, pa.int64()),
                "terms": pa.array(terms, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int32()))})

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"id {kind}, length long, terms array<int>, counts array<int>")


class ImpactLists:
    """Postings of one block of documents, per term from the highest impact down."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, texts: int, total: int):
        lengths, terms, counts = (batch.column(c) for c in ("length", "terms", "counts"))
        norm = 75 + 25 * lengths.to_numpy() * texts // total
        owners = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())
        terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[owners]))
        order = np.lexsort((-impacts, terms))
        self.owners, self.impacts = owners[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.documents = len(lengths)
        # Place of each document by ascending id, for ties.
        self.places = np.empty(self.documents, dtype=np.int64)
        self.places[pc.sort_indices(batch.column("id")).to_numpy()] = np.arange(self.documents)

    def best(self, query: list[tuple[int, int]], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of the ``top`` documents for ``query``, a list of terms and their repeats."""
        low = np.zeros(self.documents, dtype=np.int64)
        seen = np.zeros((len(query), self.documents), dtype=bool)
        ahead = np.zeros(len(query), dtype=np.int64)
        ends = [self.starts[term + 1] for term, _ in query]
        at, step = [self.starts[term] for term, _ in query], FIRST_READ
        while True:
            for i, (_, repeats) in enumerate(query):
                until = min(at[i] + step, ends[i])
                read = self.owners[at[i] : until]
                low[read] += repeats * self.impacts[at[i] : until]
                seen[i, read] = True
                at[i], ahead[i] = until, repeats * self.impacts[until] if until < ends[i] else 0
            high = low + ahead.sum() - ahead @ seen
            bar = max(1, np.partition(low, -top)[-top] if self.documents > top else 0)
            if not ((high >= bar) & (high > low)).any():
                break
            step *= 2
        found = np.flatnonzero(low >= bar)
        found = found[np.lexsort((self.places[found], -low[found]))][:top]
        return found, low[found]


def _block_bests(documents: DataFrame, queries: list[tuple[int, str]], id_col: str, text_col: str, top: int) -> DataFrame:
    """Best documents of every block for numbered ``queries``: ``query``, ``id`` and ``score``."""
    counted = [(number, Counter(terms_of(text.encode()))) for number, text in queries]
    numbers = {term: i for i, term in enumerate(dict.fromkeys(t for _, terms in counted for t in terms))}
    index = stored(postings(documents, numbers, id_col, text_col))
    texts, total = index.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    held = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))])
    wanted = [(number, [(numbers[t], n) for t, n in terms.items()]) for number, terms in counted if terms]
    names = np.array([number for number, _ in wanted], dtype=np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = ImpactLists(batch, weights, texts, total)
            found = [lists.best(query, top) for _, query in wanted]
            sizes = [len(places) for places, _ in found]
            yield pa.record_batch({
                "query": pa.array(np.repeat(names, sizes)),
                "id": batch.column("id").take(pa.array(np.concatenate([p for p, _ in found]))),
                "score": pa.array(np.concatenate([scores for _, scores in found]))})

    ranked = index.where("length > 0" if wanted else "false")
    return ranked.mapInArrow(rank, f"query long, id {index.schema['id'].dataType.simpleString()}, score long")


def search(
    documents: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", top: int = TOP,
) -> DataFrame:
    """The ``top`` documents of highest score for every query: its id, ``rank`` from 1, the document's id and ``score``.

    A term weighs more the fewer documents hold it; its share of a score levels
    off with repeats in the document and falls with the document's length.
    Scores are whole numbers, so they are the same on every run.  Equal scores
    rank by ascending id, null ids last.  Only documents with a score above 0 are
    returned.  Null and empty texts and queries match nothing; repeated rows and
    queries count each for itself; other columns are ignored.  Queries are taken
    in blocks of bounded size, one pass over the documents for each.
    """
    asked = queries.select(F.col(query_id_col).alias("asked_id"), F.col(query_text_col).alias("asked")).where("asked <> ''")
    asked = stored(asked.withColumn("query", F.monotonically_increasing_id()))
    blocks = -(-(asked.agg(F.sum(F.length("asked"))).first()[0] or 0) // BLOCK_CHARS)
    found = _block_bests(documents.limit(0), [], id_col, text_col, top)
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).select("query", "asked").collect()
        found = found.unionAll(_block_bests(documents, block, id_col, text_col, top))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("query", "asked_id"), "query").select(
        F.col("asked_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each item of ``benchmark``."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
