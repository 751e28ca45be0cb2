"""Text expressions for stored web pages and documents: markup removal, entity
decoding, white space, links and tokens.  All are Spark SQL expressions except
Unicode normalisation, which Spark lacks and which runs as an Arrow-batched
pandas UDF on the rows that contain non-ASCII characters only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements removed with their content, and comments; case-insensitive, across lines,
# each up to its first closing tag.
_SCRIPT_STYLE_COMMENT = r"(?is)<script\b[^>]*>.*?</script>|<style\b[^>]*>.*?</style>|<!--.*?-->"
_TAG = r"<[^>]*>"
_WHITE_RUN = r"[\s\p{Z}]+"
# Named character references that are decoded, with their text.
NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": " "}


def decode_entities(text: Column) -> Column:
    """Decode the named references above and decimal or hexadecimal numeric references in one pass.

    The text is split at every '&'; each piece that starts with a reference
    body has that body replaced by its character, so text produced by one
    decoding is never decoded again.
    """
    pieces = F.split(text, "&", -1)

    def decode(piece: Column) -> Column:
        named = None
        for name, char in NAMED_ENTITIES.items():
            cond = piece.startswith(f"{name};")
            val = F.concat(F.lit(char), F.substring(piece, len(name) + 2, 1 << 30))
            named = F.when(cond, val) if named is None else named.when(cond, val)
        dec = F.regexp_extract(piece, r"^#([0-9]{1,7});", 1)
        hexa = F.regexp_extract(piece, r"^#[xX]([0-9a-fA-F]{1,6});", 1)
        code = F.when(dec != "", dec.cast("long")).when(hexa != "", F.conv(hexa, 16, 10).cast("long"))
        char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        rest_dec = F.regexp_replace(piece, r"^#[0-9]{1,7};", "")
        rest_hex = F.regexp_replace(piece, r"^#[xX][0-9a-fA-F]{1,6};", "")
        valid = code.isNotNull() & (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        numeric = F.when(valid & (dec != ""), F.concat(char, rest_dec)).when(valid, F.concat(char, rest_hex))
        return named.when(numeric.isNotNull(), numeric).otherwise(F.concat(F.lit("&"), piece))

    first = F.element_at(pieces, 1)
    rest = F.slice(pieces, 2, 1 << 30)
    return F.concat(first, F.array_join(F.transform(rest, decode), ""))


def html_to_text(html: Column) -> Column:
    """Page text: scripts, styles and comments removed, tags become spaces, entities decoded,
    white space (Unicode spaces included) collapsed to single spaces and trimmed."""
    no_blocks = F.regexp_replace(html, _SCRIPT_STYLE_COMMENT, "")
    no_tags = F.regexp_replace(no_blocks, _TAG, " ")
    decoded = decode_entities(no_tags)
    return F.trim(F.regexp_replace(decoded, _WHITE_RUN, " "))


def url_origin(url: Column) -> Column:
    """Scheme and host of an absolute URL, e.g. ``https://example.org``; null when absent."""
    origin = F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    return F.when(origin != "", origin)


def first_table_link(html: Column, row: int, cell: int) -> Column:
    """href of the first link in cell ``cell`` of row ``row`` (1-based) of the page's first table."""
    table = F.regexp_extract(html, r"(?is)<table\b(.*?)(?:</table>|$)", 1)
    has_table = html.rlike(r"(?is)<table\b")
    rows = F.split(table, r"(?i)<tr\b", -1)
    row_text = F.try_element_at(rows, F.lit(row + 1))
    cells = F.split(row_text, r"(?i)<t[dh]\b", -1)
    cell_text = F.try_element_at(cells, F.lit(cell + 1))
    link = F.regexp_extract(cell_text, r"(?is)<a\b[^>]*>?", 0)
    href = F.regexp_extract(link, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]*)""", 1)
    return F.when(has_table & (href != ""), href)


def absolute_link(page_url: Column, link: Column) -> Column:
    """Links starting with 'http' stay; links starting with '/' get the page's scheme and host."""
    return (F.when(link.startswith("http"), link)
            .when(link.startswith("/"), F.concat(url_origin(page_url), link)))


@F.pandas_udf(T.StringType())
def _nfkd(text: pd.Series) -> pd.Series:
    return text.map(lambda s: unicodedata.normalize("NFKD", s) if isinstance(s, str) else s)


def normalize_nfkd(df: DataFrame, col: str) -> DataFrame:
    """Unicode NFKD normalisation of ``col``; only texts with non-ASCII characters are sent to Python."""
    other = F.when(F.col(col).rlike(r"[^\x00-\x7F]"), F.col(col))
    return df.withColumn(col, F.coalesce(_nfkd(other), F.col(col)))


def letter_tokens(text: Column, min_length: int = 2) -> Column:
    """Maximal runs of the letters A-Z of at least ``min_length`` letters, in reading order."""
    return F.regexp_extract_all(text, F.lit(f"[A-Z]{{{min_length},}}"), 0)
