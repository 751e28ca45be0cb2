"""Bankruptcy and annual-report jobs: as-of labelling of bankrupt firms, the matched
control cohort, the quarterly filing indexes, stored filing pages and their text,
document tokens, lexicon scores, TF-IDF and latent components.

Jobs read ``firm_years``, ``bankruptcies``, ``filing_index``, ``filing_pages``,
``stop_words``, ``lemmas`` and ``lexicon`` from ``data_dir`` as they need them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.porter import porter_stem
from strata.functions.text import (
    absolute_link,
    first_table_link,
    html_to_text,
    letter_tokens,
    normalize_nfkd,
)
from strata.operators.cleaning import deduplicate, with_global_stats
from strata.operators.joins import asof_latest_before
from strata.operators.logistic import logistic_fit, logistic_probability
from strata.operators.neighbours import knn_join
from strata.plans.firm_panel import statement_rows
from strata.session import materialize, new_output_dir, read_table, write_table
from strata.sources.lines import read_numbered_lines
from strata.sources.tables import merge_latest

# Fixed-width fields of a filing index record: name, [start, end) character offsets.
INDEX_FIELDS = [("company_name", 0, 60), ("form_type", 60, 72), ("cik", 72, 84), ("date_filed", 84, 96),
                ("url", 96, 200)]
# A line of at least this many dashes and nothing else ends the preamble of an index file.
RULE_MIN_DASHES = 10
ANNUAL_REPORT_FORM = "10-K"
INDEX_PAGE_SUFFIX = "-index.htm"
# Position of the main document link on a filing index page: row 2 (after the header), cell 3.
LINK_ROW, LINK_CELL = 2, 3
# Lexicon categories scored per document.
CATEGORIES = ["negative", "positive", "uncertainty", "litigious", "constraining", "superfluous",
              "interesting", "modal"]
# Matching features: level and change of net income, total assets and market value.
MATCH_MEASURES = ["ni", "at", "mkvalt"]
MATCH_FEATURES = [f"{p}_{m}" for m in MATCH_MEASURES for p in ("value", "change")]
CONTROLS_PER_CASE = 4
VOCABULARY_SIZE = 1000
SVD_COMPONENTS = 2
# Largest word list collected to filter tokens inside the documents' arrays.
MAX_STOP_WORDS = 100_000


# -- bankruptcies and the matched cohort ---------------------------------------------

def statements_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept firm-years (one per firm and date) with the change of each matching measure."""
    rows = statement_rows(read_table(spark, data_dir, "firm_years")).select(
        "gvkey", "datadate", "cik", *MATCH_MEASURES)
    w = Window.partitionBy("gvkey").orderBy("datadate")
    return rows.withColumns({f"change_{m}": F.col(m) - F.lag(m).over(w) for m in MATCH_MEASURES})


def asof_labels(statements: DataFrame, bankruptcies: DataFrame) -> DataFrame:
    """Earliest matched filing per filer: the latest statement strictly before the filing date."""
    filings = bankruptcies.where(F.col("cik").isNotNull() & F.col("file_date").isNotNull()).select(
        "cik", "file_date").distinct()
    st = statements.select("cik", "gvkey", "datadate")
    matched = asof_latest_before(filings, st, ["cik"], "file_date", "datadate", ["gvkey", "datadate"],
                                 strict=True, right_preference=[F.col("gvkey").asc()])
    matched = matched.where(F.col("gvkey").isNotNull())
    return deduplicate(matched, ["cik"], [F.col("file_date").asc()]).select("cik", "file_date", "gvkey", "datadate")


def bankruptcy_asof_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bankrupt filer's earliest filing matched to its latest earlier statement."""
    return asof_labels(statements_wide(spark, data_dir), read_table(spark, data_dir, "bankruptcies"))


def _features(statements: DataFrame) -> DataFrame:
    cols = {}
    for m in MATCH_MEASURES:
        cols[f"value_{m}"] = F.col(m)
        cols[f"change_{m}"] = F.col(f"change_{m}")
    df = statements.select("gvkey", "datadate", "cik", *[c.alias(n) for n, c in cols.items()])
    complete = F.lit(True)
    for f in MATCH_FEATURES:
        complete = complete & F.col(f).isNotNull()
    return df.where(complete)


def bankruptcy_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete firm-year's estimated probability of being the last statement before a bankruptcy filing.

    A penalised logistic regression on the standardised matching features,
    fitted on the same rows.
    """
    statements = materialize(statements_wide(spark, data_dir))
    labels = asof_labels(statements, read_table(spark, data_dir, "bankruptcies")).select(
        "gvkey", "datadate", F.lit(1).alias("_case")).distinct()
    feats = materialize(_features(statements).join(labels, ["gvkey", "datadate"], "left").withColumn(
        "bankrupt", F.coalesce("_case", F.lit(0))).drop("_case"))
    spread = feats.agg(*[F.avg(f).alias(f"m_{f}") for f in MATCH_FEATURES],
                       *[F.stddev_pop(f).alias(f"s_{f}") for f in MATCH_FEATURES]).first()
    scaled = materialize(feats.withColumns({
        f: (F.col(f) - F.lit(spread[f"m_{f}"])) / F.lit(spread[f"s_{f}"] or 1.0) for f in MATCH_FEATURES}))
    coef = logistic_fit(scaled, "bankrupt", MATCH_FEATURES)
    risk = F.lit(None).cast("double") if coef is None else logistic_probability(MATCH_FEATURES, coef)
    scores = scaled.select("gvkey", "datadate", "cik", "bankrupt", risk.alias("risk"))
    return scores.where(F.lit(coef is not None))


def matched_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    statements = materialize(statements_wide(spark, data_dir))
    labels = asof_labels(statements, read_table(spark, data_dir, "bankruptcies"))
    feats = _features(statements)
    cases = feats.join(labels.select("gvkey", "datadate"), ["gvkey", "datadate"], "left_semi")
    controls = feats.join(labels.select("gvkey").distinct(), "gvkey", "left_anti")
    stats = cases.agg(*[F.avg(f).alias(f"_m_{f}") for f in MATCH_FEATURES],
                      *[F.stddev_pop(f).alias(f"_s_{f}") for f in MATCH_FEATURES])

    def scaled(df: DataFrame) -> DataFrame:
        j = with_global_stats(df, stats)
        return j.select("gvkey", "datadate", "cik", *[
            ((F.col(f) - F.col(f"_m_{f}")) / F.when(F.col(f"_s_{f}") == 0, 1.0).otherwise(F.col(f"_s_{f}"))).alias(f)
            for f in MATCH_FEATURES])

    cases_z, controls_z = materialize(scaled(cases)), scaled(controls)
    nn = knn_join(cases_z, controls_z, ["gvkey", "datadate"], ["gvkey", "datadate", "cik"], MATCH_FEATURES,
                  CONTROLS_PER_CASE, tie_order=["gvkey", "datadate"])
    chosen = nn.groupBy(F.col("nb_gvkey").alias("gvkey"), F.col("nb_datadate").alias("datadate"),
                        F.col("nb_cik").alias("cik")).agg(F.count(F.lit(1)).alias("times_chosen"))
    out_cases = cases_z.select("gvkey", "datadate", "cik", F.lit(1).alias("bankrupt"),
                               F.lit(0).cast("bigint").alias("times_chosen"))
    out_controls = chosen.select("gvkey", "datadate", "cik", F.lit(0).alias("bankrupt"), "times_chosen")
    return out_cases.unionByName(out_controls)


def matched_control_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bankrupt firm-years and, for each, its four nearest never-bankrupt firm-years by scaled features."""
    return matched_cohort(spark, data_dir)


# -- filing indexes --------------------------------------------------------------------

def _trim_ws(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_index_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed filing records, and the quarantined record lines that fail to parse or whose file names no quarter."""
    rule = lines.where(F.col("line").rlike(f"^-{{{RULE_MIN_DASHES},}}$")).groupBy("index_file").agg(
        F.min("line_no").alias("_rule"))
    body = lines.join(rule, "index_file").where(
        (F.col("line_no") > F.col("_rule")) & ~F.col("line").rlike(r"^\s*$"))
    fields = {name: _trim_ws(F.substring("line", start + 1, end - start)) for name, start, end in INDEX_FIELDS}
    rec = body.select("index_file", "line_no", "line", *[c.alias(n) for n, c in fields.items()])
    cik_ok = F.col("cik").rlike(r"^[0-9]+$")
    date = F.when(F.col("date_filed").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.to_date(F.try_to_timestamp(F.col("date_filed"), F.lit("yyyy-MM-dd"))))
    cik = F.when(cik_ok, F.col("cik").try_cast("bigint"))
    rec = rec.withColumns({"_cik": cik, "_date": date})
    dated = F.col("index_file").rlike(r"^[0-9]{4}/QTR[1-4]/")
    valid = F.col("_cik").isNotNull() & F.col("_date").isNotNull() & dated
    good = rec.where(valid).select(
        "index_file", F.col("line_no").cast("int"),
        F.regexp_extract("index_file", r"^([0-9]{4})/QTR([1-4])/", 1).try_cast("int").alias("year"),
        F.regexp_extract("index_file", r"^([0-9]{4})/QTR([1-4])/", 2).try_cast("int").alias("quarter"),
        "company_name", "form_type", F.col("_cik").alias("cik"), F.col("_date").alias("date_filed"), "url",
    )
    bad = rec.where(~valid).select("index_file", "line_no", "line")
    return good, bad


def filing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_index_lines(read_table(spark, data_dir, "filing_index"))[0]


def filing_index_parse(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed filing records from the fixed-width quarterly indexes; bad lines are quarantined."""
    out = output_dir or new_output_dir(spark, "filing_index_parse")
    good, bad = parse_index_lines(read_table(spark, data_dir, "filing_index"))
    write_table(bad, f"{out}/quarantine")
    return write_table(good, f"{out}/filings")


def read_index_files(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Typed filing records of a folder of index files, with their line numbers; bad lines are quarantined."""
    out = output_dir or new_output_dir(spark, "filing_index_files")
    good, bad = parse_index_lines(read_numbered_lines(spark, folder).withColumnRenamed("file", "index_file"))
    write_table(bad, f"{out}/quarantine")
    return write_table(good, f"{out}/filings")


def select_cohort_filings(filings: DataFrame, cohort: DataFrame) -> DataFrame:
    keys = cohort.select("cik", F.year("datadate").alias("year")).distinct()
    annual = filings.where(F.col("form_type") == ANNUAL_REPORT_FORM)
    sel = annual.join(keys, ["cik", "year"], "left_semi")
    one = deduplicate(sel, ["cik", "year", "quarter"], [F.col("index_file").desc(), F.col("line_no").desc()])
    return one.select("cik", "year", "quarter", "index_file", "line_no", "date_filed", "url")


def cohort_filing_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort firm's annual report filings in the indexes of its statement year, one per quarter."""
    return select_cohort_filings(filing_records(spark, data_dir), matched_cohort(spark, data_dir))


# -- stored pages ------------------------------------------------------------------------

def latest_pages(pages: DataFrame) -> DataFrame:
    """Latest fetch per url (ties: longer, then greater html) with the url's fetch count."""
    w = Window.partitionBy("url")
    ranked = pages.withColumn("n_fetches", F.count(F.lit(1)).over(w))
    one = deduplicate(ranked, ["url"], [F.col("fetched_at").desc_nulls_last(), F.length("html").desc(),
                                         F.col("html").desc()])
    return one.select("url", "fetched_at", "html", "n_fetches")


def filing_page_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored fetch of each filing page and how often it was fetched."""
    return latest_pages(read_table(spark, data_dir, "filing_pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = latest_pages(read_table(spark, data_dir, "filing_pages"))
    text = pages.select("url", html_to_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("bigint"))


def filing_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of every stored filing page."""
    return page_texts(spark, data_dir)


def resolve_links(pages: DataFrame) -> DataFrame:
    idx = pages.where(F.col("url").endswith(INDEX_PAGE_SUFFIX))
    link = idx.select("url", first_table_link(F.col("html"), LINK_ROW, LINK_CELL).alias("_link"))
    return link.select(F.col("url").alias("page_url"), absolute_link(F.col("url"), F.col("_link")).alias("document_url"))


def annual_report_link_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main document link of every filing index page, made absolute."""
    return resolve_links(latest_pages(read_table(spark, data_dir, "filing_pages")))


# -- tokens, lexicon scores, TF-IDF --------------------------------------------------------

def stop_word_rows(stop_words: DataFrame) -> DataFrame:
    """One row per distinct stop word: trailing white space removed, empty lines dropped."""
    word = F.regexp_replace("word", r"[ \t\r\n\f\x0B]+$", "")
    return stop_words.select(word.alias("word")).where(F.col("word") != "").distinct()


def stop_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list, one word per row."""
    return stop_word_rows(read_table(spark, data_dir, "stop_words"))


def _stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    rows = stop_word_list(spark, data_dir).limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError("stop-word list too large to filter inside token arrays")
    return sorted(r[0] for r in rows)


def document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual report documents (not index pages) with their plain text."""
    return page_texts(spark, data_dir).where(~F.col("url").endswith(INDEX_PAGE_SUFFIX)).select("url", "text")


def token_arrays(docs: DataFrame, stop_words: list[str]) -> DataFrame:
    """Per document: NFKD, upper case, A-Z runs of two or more letters, stop words removed."""
    normal = normalize_nfkd(docs, "text")
    # A list of literals becomes a hash set in the plan.
    tokens = F.filter(letter_tokens(F.upper(F.col("text"))), lambda t: ~t.isin(stop_words))
    return normal.select("url", tokens.alias("tokens"))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(token_arrays(document_texts(spark, data_dir), _stop_words(spark, data_dir)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every annual report document in reading order, numbered from 1."""
    arr = _tokens(spark, data_dir)
    return arr.select("url", F.posexplode("tokens").alias("_p", "token")).select(
        "url", (F.col("_p") + 1).cast("int").alias("position"), "token")


def lexicon_rows(lexicon: DataFrame) -> DataFrame:
    """First lexicon entry (smallest seq) per exact word."""
    return deduplicate(lexicon, ["word"], [F.col("seq").asc()]).select("word", *CATEGORIES)


def lexicon_scores(token_arr: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per document and category: token count, lexicon hits, summed category value and z-score."""
    toks = token_arr.select("url", F.explode("tokens").alias("word"))
    lex = F.broadcast(lexicon_rows(lexicon))
    hits = toks.join(lex, "word").groupBy("url").agg(
        F.count(F.lit(1)).alias("n_hits"), *[F.sum(c).cast("double").alias(c) for c in CATEGORIES])
    base = token_arr.select("url", F.size("tokens").cast("bigint").alias("n_tokens"))
    j = base.join(hits, "url", "left")
    pairs = [F.struct(F.lit(c).alias("category"), F.col(c).alias("score")) for c in CATEGORIES]
    long = j.select("url", "n_tokens", F.coalesce(F.col("n_hits"), F.lit(0)).cast("bigint").alias("n_hits"),
                    F.inline(F.array(*pairs)))
    long = long.withColumn("score", F.when(F.col("n_hits") > 0, F.col("score")))
    stats = long.groupBy("category").agg(F.avg("score").alias("_m"), F.stddev_samp("score").alias("_s"),
                                         F.count("score").alias("_c"))
    out = long.join(F.broadcast(stats), "category")
    z = F.when((F.col("_c") >= 2) & (F.col("_s") > 0), (F.col("score") - F.col("_m")) / F.col("_s"))
    return out.select("url", "category", "n_tokens", "n_hits", "score", z.alias("score_z"))


def document_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight lexicon category scores per document, with z-scores across documents."""
    return lexicon_scores(_tokens(spark, data_dir), read_table(spark, data_dir, "lexicon"))


def tfidf_weights(token_arr: DataFrame, vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    """Unit-length TF-IDF weights over the most frequent terms; idf = ln((1+N)/(1+df)) + 1.

    Most distinct terms are rare, so terms outside the vocabulary are dropped
    before anything is counted per document.
    """
    terms = token_arr.select("url", F.explode("tokens").alias("term"))
    vocab = terms.groupBy("term").count().orderBy(F.col("count").desc(), F.col("term").asc()).limit(vocabulary_size)
    counts = materialize(terms.join(F.broadcast(vocab), "term", "left_semi").groupBy("url", "term").agg(
        F.count(F.lit(1)).alias("tf")))
    return weigh_terms(counts, token_arr.select(F.count(F.lit(1)).alias("_n")), vocabulary_size)


def weigh_terms(counts: DataFrame, n_docs: DataFrame, vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    """TF-IDF weights from ``tf`` per (url, term) and the one-row number of documents ``_n``."""
    totals = counts.groupBy("term").agg(F.sum("tf").alias("_total"), F.count(F.lit(1)).alias("_df"))
    vocab = totals.orderBy(F.col("_total").desc(), F.col("term").asc()).limit(vocabulary_size)
    j = counts.join(F.broadcast(vocab), "term")
    j = with_global_stats(j, n_docs)
    raw = F.col("tf") * (F.log((1 + F.col("_n")) / (1 + F.col("_df"))) + 1)
    j = j.withColumn("_raw", raw)
    norms = j.groupBy("url").agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    return j.join(norms, "url").select("url", "term", F.col("tf").cast("bigint"),
                                        (F.col("_raw") / F.col("_norm")).alias("weight"))


def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of the 1,000 most frequent terms per document, unit length."""
    return tfidf_weights(_tokens(spark, data_dir))


def term_gram_matrix(weights: DataFrame) -> tuple[list[str], np.ndarray]:
    """The terms in order and their matrix of summed weight products, at most the vocabulary size squared.

    Accumulated per document in MLlib's ``RowMatrix`` (tree aggregation of
    sparse outer products, no pair rows).
    """
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import RowMatrix

    terms = sorted(r[0] for r in weights.select("term").distinct().collect())
    p = len(terms)
    if p == 0:
        return terms, np.zeros((0, 0))
    index = weights.sparkSession.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, _i int")
    rows = weights.join(F.broadcast(index), "term").groupBy("url").agg(
        F.sort_array(F.collect_list(F.struct("_i", "weight"))).alias("_e"))
    vectors = rows.rdd.map(lambda r: Vectors.sparse(p, [e[0] for e in r["_e"]], [e[1] for e in r["_e"]]))
    return terms, RowMatrix(vectors).computeGramianMatrix().toArray()


def svd_components(weights: DataFrame, docs: DataFrame, k: int = SVD_COMPONENTS) -> DataFrame:
    """Projection of each document on the top ``k`` right singular vectors of the weight matrix.

    The eigenvectors of the vocabulary-by-vocabulary Gram matrix A'A are the
    right singular vectors.  The matrix is at most the vocabulary size squared,
    so it is decomposed on the driver, and each vector is signed so its largest
    entry (earliest term on ties) is positive.  Documents are projected by a
    broadcast join of the vectors.
    """
    spark = weights.sparkSession
    terms, gram = term_gram_matrix(weights)
    if not terms:
        return docs.select("url", *[F.lit(0.0).alias(f"component_{i + 1}") for i in range(k)])
    vals, vecs = np.linalg.eigh(gram)
    order = np.argsort(-vals, kind="mergesort")[:k]
    comps = []
    for j in order:
        v = vecs[:, j]
        biggest = np.max(np.abs(v))
        first = int(np.nonzero(np.isclose(np.abs(v), biggest, rtol=0, atol=1e-12))[0][0])
        comps.append(v if v[first] > 0 else -v)
    loadings = pd.DataFrame({"term": terms, **{f"_v{i}": comps[i] if i < len(comps) else 0.0 for i in range(k)}})
    lschema = T.StructType([T.StructField("term", T.StringType())]
                           + [T.StructField(f"_v{i}", T.DoubleType()) for i in range(k)])
    load = spark.createDataFrame(loadings, schema=lschema)
    proj = weights.join(F.broadcast(load), "term").groupBy("url").agg(
        *[F.sum(F.col("weight") * F.col(f"_v{i}")).alias(f"component_{i + 1}") for i in range(k)])
    out = docs.select("url").join(proj, "url", "left")
    return out.select("url", *[F.coalesce(F.col(f"component_{i + 1}"), F.lit(0.0)).alias(f"component_{i + 1}")
                               for i in range(k)])


def document_svd_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two latent semantic components per document from the TF-IDF matrix."""
    arr = _tokens(spark, data_dir)
    weights = materialize(tfidf_weights(arr))
    return svd_components(weights, arr)


@F.pandas_udf(T.StringType())
def _stem_words(words: pd.Series) -> pd.Series:
    return words.map(porter_stem)


def document_token_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter stem of every document token; each distinct word is stemmed once and joined back."""
    tokens = document_tokens(spark, data_dir)
    vocab = tokens.select(F.lower("token").alias("_w")).distinct().withColumn("stem", _stem_words(F.col("_w")))
    return tokens.join(vocab, F.lower(tokens["token"]) == vocab["_w"]).select("url", "position", "token", "stem")


def plural_lemmas(tokens: DataFrame) -> DataFrame:
    """Dictionary forms from the corpus itself: a plural token maps to its singular when that
    singular is also a corpus word (-IES to -Y, -SES/-XES/-CHES/-SHES to drop -ES, else drop -S)."""
    vocab = tokens.select(F.col("token").alias("word")).distinct()
    w = F.col("word")
    candidate = (F.when(w.rlike("IES$"), F.concat(F.regexp_replace(w, "IES$", ""), F.lit("Y")))
                 .when(w.rlike("(SS|X|CH|SH)ES$"), F.regexp_replace(w, "ES$", ""))
                 .when(w.rlike("[^S]S$"), F.regexp_replace(w, "S$", "")))
    pairs = vocab.select(w, candidate.alias("lemma")).where(F.col("lemma").isNotNull())
    return pairs.join(vocab.select(F.col("word").alias("lemma")), "lemma", "left_semi")


def lemma_rows(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Upper-case (word, lemma) pairs: the dictionary's, and for words it lacks the plural rule's."""
    listed = lemmas.select(F.upper("word").alias("word"), F.upper("lemma").alias("lemma")).groupBy("word").agg(
        F.min("lemma").alias("lemma"))
    return listed.unionByName(plural_lemmas(tokens).join(listed, "word", "left_anti"))


def document_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens replaced by their dictionary forms and rejoined into lemmatised text per document."""
    tokens = document_tokens(spark, data_dir)
    table = lemma_rows(tokens, read_table(spark, data_dir, "lemmas"))
    j = tokens.join(table.withColumnRenamed("word", "token"), "token", "left")
    j = j.withColumn("lemma", F.coalesce(F.col("lemma"), F.col("token")))
    per_doc = j.groupBy("url").agg(F.sort_array(F.collect_list(F.struct("position", "lemma"))).alias("_l"))
    return per_doc.select("url", F.array_join(F.transform("_l", lambda s: s["lemma"]), " ").alias("lemmatized_text"),
                          F.size("_l").cast("bigint").alias("n_tokens"))


TEXT_FORMS = ["plain", "lemma", "stem"]


def compare_text_forms(token_arr: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Vocabulary size, changed tokens and the share of weight in two latent components, per text form.

    Words are counted per document first, and each distinct word gets its
    three forms once, so no step handles single tokens after the count.
    """
    spark = token_arr.sparkSession
    counts = materialize(token_arr.select("url", F.explode("tokens").alias("_t")).groupBy(
        "url", F.lower("_t").alias("plain")).agg(F.count(F.lit(1)).alias("tf")))
    words = counts.select("plain").distinct().join(
        lemmas.select(F.col("word").alias("plain"), "lemma"), "plain", "left").select(
        "plain", F.coalesce("lemma", "plain").alias("lemma"), _stem_words(F.col("plain")).alias("stem"))
    formed = materialize(counts.join(words, "plain"))
    n_docs = materialize(token_arr.select(F.count(F.lit(1)).alias("_n")))
    changed = formed.agg(*[F.sum(F.when(F.col(f) != F.col("plain"), F.col("tf")).otherwise(0)) for f in TEXT_FORMS],
                         *[F.countDistinct(f) for f in TEXT_FORMS]).first()
    rows = []
    for i, form in enumerate(TEXT_FORMS):
        terms = formed.groupBy("url", F.col(form).alias("term")).agg(F.sum("tf").alias("tf"))
        gram = term_gram_matrix(materialize(weigh_terms(terms, n_docs)))[1]
        # The squared singular values of the weights are the eigenvalues of this matrix, and their sum its trace.
        largest = np.linalg.eigvalsh(gram)[-SVD_COMPONENTS:] if len(gram) else []
        rows.append((form, changed[i + len(TEXT_FORMS)], changed[i] or 0,
                     float(sum(largest) / np.trace(gram)) if len(gram) else None))
    return spark.createDataFrame(rows, "form string, n_terms bigint, n_tokens_changed bigint, explained_share double")


def report_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain, lemmatised and stemmed report text compared by vocabulary and by what two components keep."""
    return compare_text_forms(_tokens(spark, data_dir), read_table(spark, data_dir, "lemmas"))


# -- management's discussion sections ----------------------------------------------------

# Shorter sections, such as references to another document, are not saved.
MIN_SECTION_CHARS = 500
# Wording that marks a discussion entry of a contents table.
CONTENTS_ENTRY = r"(?is)management.{1,12}discussion"
# A discussion from its item heading to the next one, and the same up to an item on market risk or statements.
DISCUSSION = (r"(?is)item.{0,2}[0-9]{1,2}\..{1,12}management.{0,6}s? discussion(?!.{1,200}item)"
              r".*?\..{1,10}item")
DISCUSSION_NAMED_END = DISCUSSION + r".{1,10}(?=quantitative|financial statement)"


def _anchor(link_row: F.Column) -> F.Column:
    """Pattern of the named anchor that a row's first link targets; null without a target in the page."""
    link = F.regexp_extract(link_row, r"(?is)<a\s[^>]*\bhref\s*=[^>]*>", 0)
    target = F.regexp_extract(link, r"""(?is)\bhref\s*=\s*["']?#([^"'\s>]+)""", 1)
    return F.when(target != "", F.concat(
        F.lit(r"""<(?i:a\s+(?:[^>]*\s)?name)\s*=\s*["']?\Q"""), target, F.lit(r"""\E["'\s>]""")))


def extraction_approaches(documents: DataFrame) -> DataFrame:
    """Add ``approach`` (1 to 3, null when nothing is found) and ``section`` to documents with ``html``.

    Approach 1 follows the contents table: from the anchor of the last discussion
    entry to the anchor of the next item.  Where the table has no such two links,
    approach 2 matches a discussion ended by a named item and approach 3 one ended
    by any item.
    """
    html = F.col("html")
    pieces = F.filter(F.split(html, r"(?i)(?=<tr\b)"), lambda r: r.rlike(r"(?i)^<tr\b"))
    rows = documents.withColumn("_rows", F.transform(pieces, lambda r: F.regexp_replace(r, r"(?is)</t(?:r|able)\b.*", "")))
    rows = rows.withColumn("_entry", F.transform("_rows", lambda r: r.rlike(CONTENTS_ENTRY)))
    first = F.array_position("_entry", True)
    is_next = F.transform("_rows", lambda r, i: (first > 0) & (i >= first) & r.rlike("(?i)item") & ~r.rlike(CONTENTS_ENTRY))
    rows = rows.withColumn("_next", F.array_position(is_next, True).cast("int"))
    entries = F.filter(F.slice("_rows", F.lit(1), F.greatest(F.col("_next") - 1, F.lit(0))), lambda r: r.rlike(CONTENTS_ENTRY))
    rows = rows.withColumns({
        "_a": F.when(F.col("_next") > 0, F.try_element_at(entries, F.lit(-1))),
        "_b": F.when(F.col("_next") > 0, F.try_element_at("_rows", F.greatest("_next", F.lit(1)))),
    })
    has_link = r"(?is)<a\s[^>]*\bhref\s*="
    linked = F.coalesce(F.col("_a").rlike(has_link) & F.col("_b").rlike(has_link), F.lit(False))
    rows = rows.withColumns({"_linked": linked, "_from": _anchor(F.col("_a")), "_to": _anchor(F.col("_b"))})
    start = F.regexp_instr(html, F.col("_from"))
    end = F.length(F.regexp_substr(html, F.concat(F.lit("(?s)^.*(?="), F.col("_to"), F.lit(")")))) + 1
    between = F.when((start > 0) & (end > start), html_to_text(F.substring(html, start, end - start)))
    text = F.when(~F.col("_linked"), html_to_text(html))
    rows = rows.withColumns({"_between": F.when(F.col("_linked"), between), "_text": text})
    rows = rows.withColumns({"_named": F.regexp_extract("_text", DISCUSSION_NAMED_END, 0),
                             "_any": F.regexp_extract("_text", DISCUSSION, 0)})
    approach = F.when(F.col("_linked"), 1).when(F.col("_named") != "", 2).when(F.col("_any") != "", 3)
    section = F.when(F.col("_linked"), F.coalesce("_between", F.lit(""))).when(
        F.col("_named") != "", F.col("_named")).otherwise(F.col("_any"))
    return rows.select(*documents.columns, approach.alias("approach"), section.alias("section"))


# A discussion under a heading without an item number, up to the next bare heading, item or the end.
BARE_DISCUSSION = (r"(?s)(?i:management.{0,6}s? discussion)(?!(?i:.{1,200}item)).*?"
                   r"(?=(?i:\bitem\s*[0-9])|(?:Quantitative and Qualitative|QUANTITATIVE AND QUALITATIVE) D"
                   r"|Financial Statements and Supp|FINANCIAL STATEMENTS AND SUPP|$)")
# What ended the search for a section, by approach.
APPROACHES = {1: "contents links", 2: "named next item", 3: "any next item"}


def mdna_sections(pages: DataFrame) -> DataFrame:
    """The discussion section of every document page; ``saved`` marks those long enough to keep.

    Where the approaches of :func:`extraction_approaches` find nothing, a
    heading without an item number counts as well.
    """
    found = extraction_approaches(pages.where(~F.col("url").endswith(INDEX_PAGE_SUFFIX)).select("url", "html"))
    bare = F.when(F.col("approach").isNull(), F.regexp_extract(html_to_text(F.col("html")), BARE_DISCUSSION, 0))
    found = found.withColumn("_bare", F.trim(bare))
    name = F.when(F.col("_bare") != "", "bare heading").otherwise("none")
    for number, label in APPROACHES.items():
        name = F.when(F.col("approach") == number, label).otherwise(name)
    section = F.when(F.col("approach").isNotNull(), F.col("section")).when(F.col("_bare") != "", F.col("_bare"))
    return found.select("url", name.alias("approach"), section.alias("section_text")).withColumn(
        "n_chars", F.coalesce(F.length("section_text"), F.lit(0)).cast("bigint")).withColumn(
        "saved", F.col("n_chars") > MIN_SECTION_CHARS)


def mdna_section_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The management's discussion section of every annual report, with the approach that found it."""
    return mdna_sections(latest_pages(read_table(spark, data_dir, "filing_pages")))


def filing_extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index quarter: annual reports processed, sections saved and the approach that found them."""
    pages = latest_pages(read_table(spark, data_dir, "filing_pages"))
    links = resolve_links(pages).where(F.col("document_url").isNotNull())
    annual = filing_records(spark, data_dir).where(F.col("form_type") == ANNUAL_REPORT_FORM)
    reports = annual.select("year", "quarter", F.col("url").alias("page_url")).join(links, "page_url").select(
        "year", "quarter", "document_url").distinct()
    documents = pages.select(F.col("url").alias("document_url"), "html").join(reports, "document_url", "left_semi")
    found = extraction_approaches(documents).select(
        "document_url", "approach", (F.length("section") > MIN_SECTION_CHARS).alias("saved"))
    return reports.join(found, "document_url").groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("n_processed"), F.count_if("saved").alias("n_saved"),
        *[F.count_if(F.col("approach") == a).alias(f"n_approach_{a}") for a in (1, 2, 3)],
        F.count_if(F.col("approach").isNull()).alias("n_no_section"))


# Ordered cleaning rules for section text: (pattern, replacement).
CLEANING_RULES = [
    (r"\\[ntr]|\s+", " "),                          # escaped and real white space
    (r"(?i)['\u2019]s\b", ""),                       # possessives
    (r"\.(?=\S)", ". "),                             # a space after every period
    (r"(\d)(?=[A-Za-z])", "$1 "),                    # digits glued to letters
    (r"(?i)\ba\s+name\s*=\s*\S+|#\w+", " "),         # anchor remnants
    (r"\([^()]{0,20}\)", " "),                       # short parentheses
    (r"<[^>]*>|&#?\w+;", " "),                       # markup debris
    (r"\b[A-Z]{2,}\b", " "),                         # all-caps words
    (r"(?<=[a-z,;] )[A-Z][a-z]+", " "),              # capitalised words inside sentences
]
LETTER_RULES = [
    (r"[^A-Z\s]", " "),                              # letters only
    (r"\b[A-Z]\b", " "),                             # single letters
    (r"\s+", " "),                                   # repeated spaces
]


def clean_section_text(text: F.Column) -> F.Column:
    out = text
    for pattern, repl in CLEANING_RULES:
        out = F.regexp_replace(out, pattern, repl)
    out = F.upper(out)
    for pattern, repl in LETTER_RULES:
        out = F.regexp_replace(out, pattern, repl)
    return F.trim(out)


def mdna_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned section text, its tokens with stop words removed, and the token count."""
    return clean_sections(mdna_section_extract(spark, data_dir), _stop_words(spark, data_dir))


def clean_sections(sections: DataFrame, stop_words: list[str]) -> DataFrame:
    """Cleaned text and tokens of the saved ``sections`` that stay long enough.

    Filters on a computed text would be pushed below it and compute it again,
    so sections and cleaned texts pass through ``inline``, which filters stay above.
    """
    saved = sections.select(F.inline(F.array(F.struct("url", "section_text", "saved")))).where("saved")
    words = F.split(clean_section_text(F.col("section_text")), " ")
    # A list of literals becomes a hash set in the plan.
    tokens = F.filter(words, lambda t: (t != "") & ~t.isin(stop_words))
    cleaned = saved.select(F.inline(F.array(F.struct("url", tokens.alias("tokens")))))
    texts = cleaned.select("url", F.array_join("tokens", " ").alias("clean_text"), "tokens",
                           F.size("tokens").cast("bigint").alias("n_tokens"))
    return texts.where(F.length("clean_text") > MIN_SECTION_CHARS)


# -- cohort text ---------------------------------------------------------------------------

def cohort_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort firm-years with their filing, main document link and document text."""
    cohort = materialize(matched_cohort(spark, data_dir))
    selected = select_cohort_filings(filing_records(spark, data_dir), cohort)
    latest = deduplicate(selected, ["cik", "year"],
                         [F.col("date_filed").desc(), F.col("index_file").desc(), F.col("line_no").desc()])
    pages = latest_pages(read_table(spark, data_dir, "filing_pages"))
    links = resolve_links(pages)
    texts = pages.select(F.col("url").alias("document_url"), html_to_text(F.col("html")).alias("doc_text"))
    c = cohort.withColumn("year", F.year("datadate"))
    j = c.join(latest.select("cik", "year", F.col("url").alias("filing_url")), ["cik", "year"], "left")
    j = j.join(links.withColumnRenamed("page_url", "filing_url"), "filing_url", "left")
    j = j.join(texts, "document_url", "left")
    return j.select("gvkey", "datadate", "cik", "bankrupt", "filing_url", "document_url", "doc_text")


def filing_text_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge each cohort firm-year's filing links and document text into the cohort text table.

    ``table_dir`` names the table to merge into; without it, a new table is made.
    """
    target = table_dir or new_output_dir(spark, "cohort_filing_text")
    updates = cohort_texts(spark, data_dir)
    return merge_latest(spark, target, updates, ["gvkey", "datadate"], [F.col("filing_url").asc_nulls_last()],
                        prefer_updates=True)


def bankruptcy_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole filings job: cohort firm-years with their document's lexicon z-scores and two latent components."""
    texts = materialize(cohort_texts(spark, data_dir))
    docs = texts.where(F.col("doc_text").isNotNull()).select(F.col("document_url").alias("url"),
                                                             F.col("doc_text").alias("text")).distinct()
    arr = materialize(token_arrays(docs, _stop_words(spark, data_dir)))
    scores = lexicon_scores(arr, read_table(spark, data_dir, "lexicon"))
    wide = scores.groupBy("url").agg(F.first("n_tokens").alias("n_tokens"),
                                     *[F.max(F.when(F.col("category") == c, F.col("score_z"))).alias(f"{c}_z")
                                       for c in CATEGORIES])
    comps = svd_components(materialize(tfidf_weights(arr)), arr)
    out = texts.join(wide.withColumnRenamed("url", "document_url"), "document_url", "left").join(
        comps.withColumnRenamed("url", "document_url"), "document_url", "left")
    return out.select("gvkey", "datadate", "cik", "bankrupt", "document_url", "n_tokens",
                      *[f"{c}_z" for c in CATEGORIES], "component_1", "component_2")


def language_gap(firm_years: DataFrame, scores: DataFrame) -> DataFrame:
    """Per lexicon category, the mean score of bankrupt firm-years against that of their controls.

    ``t_value`` divides the difference by its standard error with unequal variances;
    it is null when a group has fewer than two scores or no score varies.
    """
    scored = firm_years.join(scores.select(F.col("url").alias("document_url"), "category", "score"), "document_url")

    def group(flag: int) -> F.Column:
        return F.when(F.col("bankrupt") == flag, F.col("score"))

    found = scored.groupBy("category").agg(*[
        stat(group(flag)).alias(f"{name}_{who}") for who, flag in (("bankrupt", 1), ("control", 0))
        for name, stat in (("n", F.count), ("mean", F.avg), ("_var", F.var_samp))])
    categories = scores.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"))
    error = F.sqrt(F.try_divide("_var_bankrupt", "n_bankrupt") + F.try_divide("_var_control", "n_control"))
    difference = F.col("mean_bankrupt") - F.col("mean_control")
    return categories.join(found, "category", "left").select(
        "category", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_bankrupt", "n_control")],
        "mean_bankrupt", "mean_control", difference.alias("difference"),
        F.when(error > 0, difference / error).alias("t_value"))


def bankruptcy_language_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the annual report language of bankrupt firms differs from that of their matched controls."""
    firm_years = filing_text_upsert(spark, data_dir).select("bankrupt", "document_url")
    return language_gap(firm_years, document_lexicon_scores(spark, data_dir))
