"""Personal data in texts, and the words around it that would give it away.

Detected values (addresses, numbers) are the protected entities, and so is what
related values share: a mail domain, a network, the first digits of a number.  How
strongly a word reveals one of them is told by the bits that remain open about the
entity once the word is known, estimated from the distinct texts of the corpus
that hold both.  The estimate is the cautious end of its confidence interval, so a
word that few texts hold reveals nothing.  Words that leave few bits open are
generalised, those that leave still fewer are removed, wherever they stand in a
text that holds the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import Span, digest, joined
from strata.llm.storage import BROADCAST_ROWS, broadcast_if_small, stored
from strata.session import read_table

ENTITY_KINDS = ("email", "ip", "card", "phone")
TERM_KINDS = ("generalise", "remove")
KINDS = ENTITY_KINDS + TERM_KINDS

GENERALISE_BITS = 1.0  # at most so many bits stay open about the entity: even odds or better
REMOVE_BITS = 0.5
CONFIDENCE = 1.645  # standard errors; the true share is above the estimate in 95 of 100 cases

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Each @ with the longest local part before it and a dotted domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at)
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def find_entities(text: str) -> list[Span]:
    """Email addresses, IPv4 addresses, payment card and international phone numbers of one text."""
    found = list(_emails(text))
    if not _DIGITS.search(text):
        return found
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = "".join(_DIGITS.findall(match[0]))
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.findall(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def shared_part(kind: str, value: str) -> str:
    """What ``value`` has in common with related ones: the domain, the network, or the first six digits."""
    if kind == "email":
        return value[value.index("@") :].lower()
    return value.rpartition(".")[0] + "." if kind == "ip" else f"{kind} {''.join(_DIGITS.findall(value))[:6]}"


def words_outside(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Places of the words of a text that share no character with an entity."""
    taken, at = sorted((start, end) for _, start, end in spans), 0
    for match in WORD.finditer(text):
        start, end = match.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or end <= taken[at][0]:
            yield start, end


def _detect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text or ""
            found = find_entities(text)
            kinds = [kind for kind, _, _ in found]
            places: dict[str, list[dict[str, int]]] = {}
            for start, end in words_outside(text, found) if found else ():
                places.setdefault(text[start:end].lower(), []).append({"start": start, "end": end})
            line = joined(found, KINDS)
            rows.append((
                *(kinds.count(kind) for kind in ENTITY_KINDS), digest(line), line,
                sorted({text[a:b] for _, a, b in found} | {shared_part(kind, text[a:b]) for kind, a, b in found}),
                [{"term": term, "places": p} for term, p in places.items()]))
        out = pd.DataFrame(
            rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "entities", "words"])
        yield out.assign(id=batch["id"].array, text_key=batch["text_key"].array)


def entity_words(found: DataFrame) -> DataFrame:
    """Every word of every distinct text with each group of entities that the text holds.

    Entities that stand in exactly the same texts have the same evidence, so they
    form one group, named by ``holders``.  A long list of addresses on one page
    therefore costs no more than a single one.
    """
    texts = stored(found.where(F.size("entities") > 0).select("text_key", "entities", "words").dropDuplicates(["text_key"]))
    entities = texts.select("text_key", F.explode("entities").alias("entity"))
    groups = entities.groupBy("entity").agg(F.bit_xor("text_key").alias("holders"), F.count("*").alias("entity_count"))
    held = entities.join(broadcast_if_small(stored(groups)), "entity").select("text_key", "holders", "entity_count").distinct()
    return texts.join(broadcast_if_small(stored(held)), "text_key").select(
        "text_key", "holders", "entity_count", F.inline("words"))


def term_counts(documents: DataFrame, repeated: DataFrame, wanted: DataFrame, text_col: str) -> DataFrame:
    """Number of distinct texts that hold each ``term`` of ``wanted``.

    ``repeated`` has ``text_key`` and ``copies`` of every text that occurs more than
    once; each of its n copies counts as one n-th, so the texts need no shuffle.
    """
    terms = documents.select(
        F.xxhash64(text_col).alias("text_key"), F.array_distinct(F.split(F.lower(text_col), r"[\x20\x09-\x0D]+")).alias("terms"))
    parts = terms.join(broadcast_if_small(repeated), "text_key", "left").select(
        F.explode("terms").alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
    parts = parts.join(broadcast_if_small(wanted), "term", "left_semi")
    return parts.groupBy("term").agg(F.round(F.sum("part")).alias("term_count"))


def bits_open(together: Column, term_count: Column) -> Column:
    """Bits left open about an entity by a term: of ``term_count`` texts with the term, ``together`` hold the entity.

    The share behind it is the lower end of Wilson's interval.
    """
    share, spread = together / term_count, CONFIDENCE**2 / term_count
    low = (share + spread / 2 - F.sqrt(spread * (share * (1 - share) + spread / 4))) / (1 + spread)
    return -F.log2(low)


def disclosures(pairs: DataFrame, documents: DataFrame, repeated: DataFrame, texts: int, text_col: str) -> DataFrame:
    """Every (entity group, term) where the term reveals the entity, with the ``bits`` left open.

    ``pairs`` has ``holders``, ``entity_count`` and ``term``, one row a text.  Pairs
    that too few texts hold to pass even if the term stood nowhere else are set
    aside first; only the terms of the others are counted over the corpus.  A term
    must also tell at least one bit more about the entity than its frequency does.
    """
    least = CONFIDENCE**2 / (2**GENERALISE_BITS - 1)
    together = pairs.groupBy("holders", "entity_count", "term").agg(F.count("*").alias("together"))
    together = stored(together.where(F.col("together") >= least))
    counted = term_counts(documents, repeated, stored(together.select("term").distinct()), text_col)
    scored = together.join(counted, "term").select(
        "holders", "entity_count", "term", bits_open(F.col("together"), F.greatest("term_count", "together")).alias("bits"))
    return scored.where((F.col("bits") <= GENERALISE_BITS) & (F.col("bits") + 1 <= F.log2(texts / F.col("entity_count"))))


def broadcast_if_few_spans(df: DataFrame, spans: Column) -> DataFrame:
    """Mark a stored table for broadcasting by the number of ``spans`` in its rows, since rows differ much in size."""
    return F.broadcast(df) if (df.agg(F.sum(spans)).first()[0] or 0) <= BROADCAST_ROWS else df


def find_disclosures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document, with the words of the same text that reveal it.

    Returns one row per input row: the id, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``base_sha256`` (digest of the joined entity spans), ``spans`` (all
    spans joined, words to generalise or remove included), ``n_terms`` and
    ``text_key`` (a hash of the text).  A null text counts as empty; null and
    repeated ids are kept.  Repeated texts count once as evidence.
    """
    rows = documents.select(
        F.col(id_col).cast("string").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = stored(rows.mapInPandas(
        _detect, "id string, text_key long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "base string, entities array<string>, words array<struct<term:string,places:array<struct<start:long,end:long>>>>"))
    pairs = entity_words(found)
    copies = found.groupBy("text_key").agg(F.count("*").alias("copies"))
    scores = disclosures(pairs, documents, stored(copies.where("copies > 1")), copies.count(), text_col)
    grade = F.when(F.col("bits") <= REMOVE_BITS, "remove").otherwise("generalise")
    revealing = pairs.join(broadcast_if_small(stored(scores)), ["holders", "entity_count", "term"])
    revealing = revealing.select("text_key", "bits", F.inline("places"))
    revealing = revealing.groupBy("text_key", "start", "end").agg(F.max(grade).alias("kind"))
    spans = stored(revealing.groupBy("text_key").agg(F.collect_list(F.struct("start", "kind", "end")).alias("terms")))
    line = F.when(F.col("base") == "", F.array().cast("array<string>")).otherwise(F.split("base", ","))
    base = F.transform(line, lambda s: F.struct(
        F.split_part(s, F.lit(":"), F.lit(2)).cast("long").alias("start"),
        F.array_position(F.array(*map(F.lit, KINDS)), F.split_part(s, F.lit(":"), F.lit(1))).alias("rank"), s.alias("span")))
    terms = F.transform(F.coalesce("terms", F.array()), lambda t: F.struct(
        t["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), t["kind"]).alias("rank"),
        F.concat_ws(":", t["kind"], t["start"], t["end"]).alias("span")))
    every = F.array_join(F.transform(F.array_sort(F.concat(base, terms)), lambda s: s["span"]), ",")
    result = found.join(broadcast_if_few_spans(spans, F.size("terms")), "text_key", "left")
    return result.select(
        F.col("id").cast(documents.schema[id_col].dataType).alias(id_col), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", every.alias("spans"),
        F.greatest(F.size("terms"), F.lit(0)).alias("n_terms"), "text_key")


def sanitise_text(text: str | None, spans: str | None) -> str | None:
    """Replace entities and generalised words by their kind in brackets, and take removed words out."""
    if not text or not spans:
        return text
    parts, done = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",")):
        if int(start) >= done:
            parts += [text[done : int(start)], {"remove": "", "generalise": "[word]"}.get(kind, f"[{kind}]")]
        done = max(done, int(end))
    return "".join(parts) + text[done:]


def sanitise_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with personal data masked and revealing words generalised or removed; all columns stay."""

    @F.pandas_udf("string")
    def masked(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([sanitise_text(t, s) for t, s in zip(text, spans)], dtype=object)

    spans = find_disclosures(documents, id_col, text_col).where("spans <> ''")
    spans = spans.groupBy(F.col("text_key").alias("found_key")).agg(F.first("spans").alias("found_spans"))
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(text_col).alias("found_key"))
    rows = rows.join(broadcast_if_few_spans(stored(spans), F.size(F.split("found_spans", ","))), "found_key", "left")
    text = masked(F.col("row")[text_col], "found_spans")
    return rows.select(*((text if c == text_col else F.col("row")[c]).alias(c) for c in documents.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every row of ``documents``, with the words that reveal it."""
    return find_disclosures(read_table(spark, data_dir, "documents")).drop("text_key")
