"""Firm-year panel jobs: inspection, cleaning, scaling, year-over-year features and the
expected-sales regression whose residuals measure abnormal sales.

Every job reads the raw ``firm_years`` table from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.operators.cleaning import (
    deduplicate,
    impute_group_mean,
    impute_mean,
    minmax_scale,
    nan_to_null,
    null_counts,
    quantile_bin_and_clip,
    row_null_count,
    safe_divide,
    zscore,
)
from strata.operators.regression import assumption_checks, ols_fit
from strata.operators.summaries import describe_columns, kernel_density
from strata.session import new_output_dir, read_table, write_table

# Floating-point statement measures of firm_years, in table order.
STATEMENT_MEASURES = [
    "sale", "at", "ap", "rec", "bv", "mv", "cogs", "xopr", "emp", "ibe", "ocf", "ppe",
    "ni", "ebit", "lt", "seq", "ch", "invt", "act", "lct", "revt", "mkvalt", "prcc_c",
]
# Measures the cleaning rules look at.
CLEAN_MEASURES = ["sale", "at", "ap", "rec", "bv", "mv", "cogs", "xopr", "emp"]
CLEAN_COLUMNS = ["gvkey", "datadate", "sic2", *CLEAN_MEASURES]
# Terms of the expected-sales regression, response scaled_sales.
REGRESSION_TERMS = [
    "scaled_prev_sales", "scaled_emp", "scaled_emp_change", "scaled_cogs", "scaled_cogs_change",
    "scaled_rec", "scaled_rec_change", "scaled_xopr", "scaled_xopr_change", "scaled_ap",
    "scaled_ap_change", "book_to_market",
]


def firm_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "firm_years")


# -- inspection -------------------------------------------------------------

def firm_panel_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw statements (NaN counts as missing)."""
    return null_counts(firm_years(spark, data_dir))


def firm_rows_most_missing(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` statement rows with the most missing values; a top-k report."""
    df = firm_years(spark, data_dir)
    scored = df.select("gvkey", "datadate", row_null_count(df).alias("n_missing"))
    order = [F.col("n_missing").desc(), F.col("gvkey").asc(), F.col("datadate").asc_nulls_last()]
    top = scored.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "gvkey", "datadate", F.col("n_missing").cast("int").alias("n_missing"),
    )


def firm_panel_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every statement measure."""
    return describe_columns(firm_years(spark, data_dir), STATEMENT_MEASURES)


# -- cleaning -----------------------------------------------------------------

def clean_panel(raw: DataFrame) -> DataFrame:
    """Cleaning rules for the expected-sales panel, as a lazy plan.

    Rows need a parseable ``yyyyMMdd`` date and sales; at least 7 of the 9
    measures must be present; payables, receivables and book value are imputed
    with column means and market value with its industry mean; rows failing
    the economic sanity tests are dropped.  Repeated rows are kept.
    """
    df = nan_to_null(raw.select("gvkey", "sic2", *CLEAN_MEASURES,
                                parse_date("datadate", "yyyyMMdd").alias("datadate")))
    df = df.where(F.col("datadate").isNotNull() & F.col("sale").isNotNull())
    present = sum((F.col(c).isNotNull().cast("int") for c in CLEAN_MEASURES), F.lit(0))
    df = df.where(present >= 7)
    df = impute_mean(df, ["ap", "rec", "bv"])
    df = impute_group_mean(df, "mv", ["sic2"])
    df = df.where((F.col("cogs") >= 0) & (F.col("sale") > 0) & (F.col("xopr") >= 0)
                  & (F.col("mv") > 0) & (F.col("emp") > 0))
    return df.select(*CLEAN_COLUMNS)


def firm_panel_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the panel and write it as a Parquet table; returns the written table."""
    cleaned = clean_panel(firm_years(spark, data_dir))
    return write_table(cleaned, output_dir or new_output_dir(spark, "firm_panel_clean"))


def firm_panel_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees z-score, min-max scaled costs, sales deciles and 2%/98% winsorised sales."""
    df = clean_panel(firm_years(spark, data_dir))
    df = zscore(df, "emp", "emp_z")
    df = minmax_scale(df, "cogs", "cogs_scaled")
    df = quantile_bin_and_clip(df, "sale", 10, "sale_decile", (0.02, 0.98), "sale_winsorized")
    return df.select("gvkey", "datadate", "sale", "emp_z", "cogs_scaled",
                     F.col("sale_decile").cast("int").alias("sale_decile"), "sale_winsorized")


# -- year-over-year features and regression ------------------------------------

def one_row_per_firm_date(df: DataFrame, prefer: list[str]) -> DataFrame:
    """Drop exact repeats, then keep one row per (gvkey, datadate), preferring larger ``prefer`` values.

    Remaining ties are broken on every other column so the choice never
    depends on row order.
    """
    distinct = df.dropDuplicates()
    rest = [c for c in distinct.columns if c not in ("gvkey", "datadate", *prefer)]
    order = [F.col(c).desc_nulls_last() for c in prefer] + [F.col(c).asc_nulls_last() for c in rest]
    return deduplicate(distinct, ["gvkey", "datadate"], order)


def abnormal_sales_feature_rows(raw: DataFrame) -> DataFrame:
    """Consecutive-year firm rows with levels and changes scaled by total assets."""
    df = one_row_per_firm_date(clean_panel(raw), ["sale", "at", "emp"])
    w = Window.partitionBy("gvkey").orderBy("datadate")
    lagged = ["datadate", "sale", "at", "emp", "cogs", "rec", "xopr", "ap"]
    df = df.withColumns({f"prev_{c}": F.lag(c).over(w) for c in lagged})
    df = df.withColumn("year", F.year("datadate")).where(F.year("prev_datadate") == F.col("year") - 1)
    cols = {
        "scaled_sales": safe_divide(F.col("sale"), F.col("at")),
        "scaled_prev_sales": safe_divide(F.col("prev_sale"), F.col("prev_at")),
    }
    for x in ["emp", "cogs", "rec", "xopr", "ap"]:
        cols[f"scaled_{x}"] = safe_divide(F.col(x), F.col("at"))
        cols[f"scaled_{x}_change"] = safe_divide(F.col(x) - F.col(f"prev_{x}"), F.col("at"))
    cols["book_to_market"] = safe_divide(F.col("bv"), F.col("mv"))
    return df.withColumns(cols).select(
        "gvkey", "datadate", F.col("year").cast("int").alias("year"), "sic2", "sale",
        "scaled_sales", "scaled_prev_sales",
        *[c for x in ["emp", "cogs", "rec", "xopr", "ap"] for c in (f"scaled_{x}", f"scaled_{x}_change")],
        "book_to_market",
    )


def abnormal_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-year values of consecutive firm-years and levels and changes over total assets."""
    return abnormal_sales_feature_rows(firm_years(spark, data_dir))


def industry_year_sales_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales of each row's two-digit industry and year, attached to the row.

    A grouped aggregate joined back (partial aggregation, skew-tolerant join)
    instead of a window that would put a hot industry-year in one task.
    """
    df = abnormal_sales_feature_rows(firm_years(spark, data_dir)).where(F.col("sic2").isNotNull())
    means = df.groupBy("sic2", "year").agg(
        F.avg("sale").alias("industry_mean_sale"), F.count(F.lit(1)).alias("n_in_group"))
    return df.join(means, ["sic2", "year"]).select(
        "gvkey", "datadate", "sic2", "year", "sale", "industry_mean_sale", "n_in_group")


def _abnormal_sales_fit(spark: SparkSession, data_dir: str):
    rows = abnormal_sales_feature_rows(firm_years(spark, data_dir)).where(F.col("sic2").isNotNull())
    return ols_fit(rows, "scaled_sales", REGRESSION_TERMS, carry=["gvkey", "datadate", "sic2"])


def abnormal_sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected-sales OLS with classical, industry-clustered and HC3 standard errors."""
    fit = _abnormal_sales_fit(spark, data_dir)
    coef = fit.coefficients(hc3=True, cluster="sic2")
    return coef.select(
        "term", "estimate", F.col("std_error").alias("ols_std_error"), "cluster_std_error",
        "hc3_std_error", "n_obs", "n_clusters",
    )


def abnormal_sales_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted expected sales and the abnormal (residual) sales of every fitted firm-year."""
    fit = _abnormal_sales_fit(spark, data_dir)
    return fit.residuals().select(
        "gvkey", "datadate", "sic2", "scaled_sales", "fitted", F.col("residual").alias("abnormal_sales"))


def abnormal_sales_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the expected-sales regression has collinear terms, unequal error variance or non-normal errors."""
    return assumption_checks(_abnormal_sales_fit(spark, data_dir))


def log_sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of log sales over the cleaned panel on a 200-point grid."""
    df = clean_panel(firm_years(spark, data_dir)).select(F.log("sale").alias("log_sale"))
    return kernel_density(df, "log_sale", 200)


# -- statement changes behind the bankruptcy matching ----------------------------

def statement_rows(raw: DataFrame) -> DataFrame:
    """Firm-years with a filer key and a parseable date, one row per firm and date."""
    df = nan_to_null(raw.withColumn("datadate", parse_date("datadate", "yyyyMMdd")),
                     STATEMENT_MEASURES)
    df = df.where(F.col("cik").isNotNull() & F.col("datadate").isNotNull())
    return one_row_per_firm_date(df, ["sale", "at", "ni"])


def firm_year_change_rows(raw: DataFrame) -> DataFrame:
    """Wide rows with ``prior_<m>`` and ``change_<m>`` for every measure, per firm in date order."""
    df = statement_rows(raw)
    w = Window.partitionBy("gvkey").orderBy("datadate")
    df = df.withColumns({f"prior_{m}": F.lag(m).over(w) for m in STATEMENT_MEASURES})
    return df.withColumns({f"change_{m}": F.col(m) - F.col(f"prior_{m}") for m in STATEMENT_MEASURES})


def firm_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-year value and change of every statement measure, one row per firm-year and measure."""
    df = firm_year_change_rows(firm_years(spark, data_dir))
    structs = [
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"),
                 F.col(f"prior_{m}").alias("prior_value"), F.col(f"change_{m}").alias("change_value"))
        for m in STATEMENT_MEASURES
    ]
    return df.select("gvkey", "datadate", "cik", F.inline(F.array(*structs)))


# Multiple imputation settings of the pooled expected-sales regression.
MICE_IMPUTATIONS = 5
MICE_SWEEPS = 5
MICE_DONORS = 5
MICE_SEED = 1


def panel_mice_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected-sales regression pooled over chained-equation imputations of the scaled terms.

    Rows are the consecutive firm-years with an industry; missing response and
    term values are imputed by predictive mean matching, each completed copy is
    fitted, and the estimates are pooled with Rubin's rules.
    """
    from strata.operators.imputation import mice_pmm, pool_estimates

    rows = abnormal_sales_feature_rows(firm_years(spark, data_dir)).where(F.col("sic2").isNotNull())
    cols = ["scaled_sales", *REGRESSION_TERMS]
    completed = mice_pmm(rows, cols, ["gvkey", "datadate"], m=MICE_IMPUTATIONS, sweeps=MICE_SWEEPS,
                         donors=MICE_DONORS, seed=MICE_SEED)
    coef = ols_fit(completed, "scaled_sales", REGRESSION_TERMS, keys=["imp"]).coefficients()
    return pool_estimates(coef, MICE_IMPUTATIONS)
