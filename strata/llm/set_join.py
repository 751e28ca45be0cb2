"""Jaccard join of documents on word n-grams, as a size-aware heavy-light join.

Documents are compared as sets of distinct word windows.  Equal sets collapse to
one node first.  Small ("light") sets are indexed by every three-element subset
of the elements that any partner must share; large ("heavy") sets are indexed by
groups of four sampled minima, and their full inverted lists are scanned only
inside the families of sets that met in an index entry.  The size that separates
the two is the largest at which a light set costs no more index entries than a
heavy one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import broadcast_if_small, stored
from strata.llm.wordhash import mix, window_hashes, word_hashes
from strata.session import read_table

SUBSET = 3  # elements in a light set's index entries
SAMPLE_GROUP = 4  # sampled minima in a heavy set's index entries
SAMPLE_GROUPS = 32  # index entries of a heavy set
BLOCK_ELEMENTS = 1_000_000  # set elements that one scan of inverted lists holds from each side


def shared_needed(size: int, percent: int) -> int:
    """Least number of elements that a set of ``size`` shares with any partner at ``percent`` similarity."""
    return -(-size * percent // 100)


def light_entries(size: int, percent: int) -> int:
    """Index entries of a set that enumerates its subsets."""
    return math.comb(size - shared_needed(size, percent) + SUBSET, SUBSET)


def heavy_from(percent: int) -> int:
    """Least size at which enumerating subsets costs more entries than a heavy set has."""
    return next(n for n in itertools.count(SUBSET) if light_entries(n, percent) > SAMPLE_GROUPS)


class _Sampler:
    """Minima of a set under fixed pseudo-random orders, grouped into index entries."""

    def __init__(self):
        count = SAMPLE_GROUP * SAMPLE_GROUPS
        seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) << np.uint64(32))
        self.flip = (seeds[:count] >> np.uint64(32)).astype(np.uint32)[:, None]
        self.scale = ((seeds[count:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1))[:, None]

    def entries(self, elements: np.ndarray) -> np.ndarray:
        short = (elements >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.flip), 0xFFFFFFFF, dtype=np.uint32)
        for k in range(0, len(short), 2048):
            np.minimum(least, ((short[k : k + 2048] ^ self.flip) * self.scale).min(axis=1), out=least)
        keys = np.arange(SAMPLE_GROUPS, dtype=np.uint64)
        for part in least.reshape(SAMPLE_GROUPS, SAMPLE_GROUP).T.astype(np.uint64):
            keys = mix((keys << np.uint64(1)) + part)
        return keys


def _index_entries(elements: np.ndarray, percent: int, boundary: int, sampler: _Sampler) -> np.ndarray:
    size, parts = len(elements), []
    if size * percent < boundary * 100:  # it may meet a light set
        ahead = elements[: size - shared_needed(size, percent) + SUBSET]
        chosen = np.array(list(itertools.combinations(ahead.tolist(), min(SUBSET, len(ahead)))), dtype=np.uint64)
        keys = np.zeros(len(chosen), dtype=np.uint64)
        for column in chosen.T:
            keys = mix(keys * np.uint64(3) + column)
        parts.append(keys)
    if size >= boundary:
        parts.append(sampler.entries(elements))
    return np.concatenate(parts)


def _elements(text: str | None, words: int) -> np.ndarray:
    return np.unique(window_hashes(word_hashes(text or ""), words))


def document_sets(documents: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """One row per document: id, text_key, number of windows, node (a hash of the set) and index entries."""
    boundary = heavy_from(percent)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = _Sampler()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = _elements(text, words)
                if len(found):
                    node = mix(mix(found).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found)))
                    entries = _index_entries(found, percent, boundary, sampler)
                    rows.append((len(found), int(node.view(np.int64)[0]), entries.view(np.int64)))
                else:
                    rows.append((0, None, None))
            sizes, nodes, entries = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame({
                "id": batch["id"], "text_key": batch["text_key"], "size": np.array(sizes, dtype=np.int64),
                "node": pd.array(nodes, dtype="Int64"), "entries": pd.Series(entries, dtype=object),
            })

    rows = documents.select(
        F.col(id_col).cast("string").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    built = rows.mapInPandas(build, "id string, text_key long, size long, node long, entries array<long>")
    # As strings, ids pass through pandas unchanged; a null would turn large numbers into rounded ones.
    return built.withColumn("id", F.col("id").cast(documents.schema[id_col].dataType))


def _families(nodes: DataFrame) -> DataFrame:
    """Group the sets that met in an index entry, directly or through others."""
    entries = nodes.select("node", F.explode("entries").alias("entry"))
    leaders = entries.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("last")).where("low < last")
    met = entries.join(leaders.drop("last"), "entry").where("node <> low").select("low", F.col("node").alias("high"))
    return connected_components(met)


def _scan_units(members: DataFrame, percent: int) -> DataFrame:
    """Deal each family into blocks of similar size, and pair the blocks whose sizes can still match."""
    order = Window.partitionBy("root").orderBy("size", "node")
    blocks = members.withColumn("block", F.floor((F.sum("size").over(order) - F.col("size")) / BLOCK_ELEMENTS))
    ends = blocks.groupBy("root", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    first = ends.select("root", F.col("block").alias("first"), F.col("most").alias("first_most"))
    second = ends.select("root", F.col("block").alias("second"), F.col("least").alias("second_least"))
    pairs = first.join(second, "root").where(
        (F.col("first") <= F.col("second")) & (F.col("first_most") * 100 >= F.col("second_least") * percent))
    sides = pairs.select("root", "first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    return blocks.join(sides, ["root", "block"]).select("text_key", "id", "node", "root", "first", "second", "block")


def _overlaps(sets: list[np.ndarray], percent: int, split: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions whose sets reach ``percent`` similarity, from inverted lists.

    With ``split`` above 0, only pairs with one side below it and one at or above it are reported.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    _, element, lengths = np.unique(values, return_inverse=True, return_counts=True)
    lists, starts = owners[order], np.concatenate(([0], np.cumsum(lengths)))
    firsts = np.concatenate(([0], np.cumsum(sizes)))
    for i in range(split or len(sets)):
        own = element[firsts[i] : firsts[i + 1]]
        counts = lengths[own]
        places = np.arange(counts.sum()) + np.repeat(starts[own] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(lists[places], minlength=len(sets))
        similar = 100 * shared >= percent * (sizes[i] + sizes - shared)
        similar[: max(i + 1, split)] = False
        for j in np.flatnonzero(similar):
            yield i, int(j)


def _unit_links(unit: list[tuple[int, int, str]], percent: int, words: int) -> list[tuple[int, int]]:
    """Links that hold one scan unit's similar sets together; links inside a connected part are left out."""
    seen = {node: (block, text) for node, block, text in unit}
    nodes = sorted(seen, key=lambda n: (seen[n][0], n))
    blocks = [seen[n][0] for n in nodes]
    split = blocks.index(blocks[-1])
    parent = list(range(len(nodes)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i, j in _overlaps([_elements(seen[n][1], words) for n in nodes], percent, split):
        a, b = top(i), top(j)
        if a != b:
            parent[a] = b
            links.append((nodes[i], nodes[j]))
    return links


def similar_links(documents: DataFrame, units: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Exact check of every family: edges (low, high) between nodes that reach ``percent`` similarity."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, unit = None, []
        for batch in batches:
            links = []
            for root, first, second, block, node, text in batch.itertuples(index=False):
                if (root, first, second) != current:
                    links += _unit_links(unit, percent, words) if len(unit) > 1 else []
                    current, unit = (root, first, second), []
                unit.append((node, block, text))
            yield pd.DataFrame(links, columns=["low", "high"], dtype=np.int64)
        if len(unit) > 1:
            yield pd.DataFrame(_unit_links(unit, percent, words), columns=["low", "high"], dtype=np.int64)

    texts = documents.select(F.xxhash64(text_col).alias("text_key"), F.col(id_col).alias("own"), F.col(text_col).alias("text"))
    found = texts.join(broadcast_if_small(units), "text_key").where(F.col("own").eqNullSafe(F.col("id")))
    keys = ["root", "first", "second"]
    dealt = found.select(*keys, "block", "node", "text").repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInPandas(scan, "low long, high long")


def jaccard_components(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 85,
) -> DataFrame:
    """Group documents whose sets of ``words``-word windows are at least ``percent`` % similar.

    Texts are lower-cased (A-Z) first.  A text with fewer words counts as one
    window; a null, empty or blank text has none and stays alone.  Returns one row
    per input row: the id, ``n_shingles`` and ``component_id``, the least id that
    links reach.  Repeated rows and ids are kept and grouped by their texts; a
    null id stays null and never becomes a component's name unless all ids in it
    are null.  Other columns are ignored.

    Pairs of light sets are found exactly.  Two heavy sets exactly at 85 % miss
    each other in the index with a probability under 1e-10 (80 %: 1e-7), less
    the more similar they are.
    """
    sets = stored(document_sets(documents, id_col, text_col, words, percent))
    nodes = stored(sets.where("node is not null").groupBy("node").agg(
        F.min("id").alias("least_id"), F.min(F.struct("text_key", "id")).alias("row"),
        F.first("size").alias("size"), F.first("entries").alias("entries")))
    families = _families(nodes)
    members = families.join(nodes.select("node", "size", "row.text_key", "row.id"), "node")
    units = stored(_scan_units(members, percent))
    links = similar_links(documents, units, id_col, text_col, words, percent)
    parts = connected_components(links).join(nodes.select("node", "least_id"), "node")
    names = parts.groupBy("root").agg(F.min("least_id").alias("linked_id"))
    linked = parts.join(names, "root").select("node", "linked_id")
    named = nodes.select("node", "least_id").join(linked, "node", "left")
    named = stored(named.select("node", F.coalesce("linked_id", "least_id").alias("component_id")))
    result = sets.select("id", "size", "node").join(broadcast_if_small(named), "node", "left")
    return result.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
) -> DataFrame:
    """Keep one row of every group that :func:`jaccard_components` finds; all columns stay.

    Rows are told apart by id and text, so null and repeated ids are safe; of rows
    equal in both, one stays.  Rows without words are no copies of one another,
    unless their ids are equal too.
    """
    keyed = documents.select(
        F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("row_text"))
    groups = stored(jaccard_components(keyed, "row_key", "row_text", words, percent))
    copies = groups.where("row_key <> component_id").select("row_key").distinct()
    repeated = groups.groupBy("row_key").count().where("count > 1").select("row_key")
    kept = keyed.join(broadcast_if_small(stored(copies)), "row_key", "left_anti")
    repeated = broadcast_if_small(stored(repeated))
    once = kept.join(repeated, "row_key", "left_anti")
    return once.unionByName(kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])).select("row.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of ``documents`` that share at least 85 % of their four-word windows."""
    return jaccard_components(read_table(spark, data_dir, "documents"))
