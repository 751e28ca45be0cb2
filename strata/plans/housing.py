"""House-sale jobs: arm's-length sale selection joined to buildings, the trailing local
price per square foot, distribution summaries, building flags and the price model.

Jobs read ``property_sales`` and ``residential_buildings`` from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.operators.cleaning import deduplicate, safe_divide
from strata.operators.regression import ols_fit
from strata.operators.summaries import histogram_normal_fit
from strata.operators.timeseries import trailing_day_mean
from strata.session import new_output_dir, read_table, write_table

# Output columns of the prepared house-sale table.
PREPARED_COLUMNS = [
    "excise_tax_nbr", "major", "minor", "bldg_nbr", "sale_date", "transaction_year", "sale_price",
    "zip5", "sq_ft_tot_living", "renovation_age", "age", "price_per_sq_ft",
]
# Building features that get a 0/1 presence flag (value above zero).
INDICATOR_FEATURES = [
    "sq_ft_half_floor", "sq_ft_2nd_floor", "sq_ft_upper_floor", "sq_ft_tot_basement",
    "sq_ft_fin_basement", "fin_basement_grade", "sq_ft_garage_attached", "sq_ft_deck",
    "heat_system", "heat_source", "brick_stone", "bedrooms", "bath_half_count",
    "bath_3qtr_count", "bath_full_count",
]
# Terms of the log sale price model.
PRICE_TERMS = [
    "transaction_year", "sq_ft_half_floor", "sq_ft_2nd_floor", "sq_ft_upper_floor",
    "sq_ft_tot_basement", "sq_ft_garage_attached", "brick_stone", "condition",
    "renovation_age", "age", "ln_avg_price_per_sq_ft",
]
# The price model is fitted on sales up to this year.
LAST_MODEL_YEAR = 2017
# Selection of arm's-length single-family sales.
MIN_SALE_YEAR = 2012
MIN_SALE_PRICE = 100_000
SALE_CODES = {"sale_instrument": 3, "property_class": 8, "property_type": 11, "principal_use": 6}
NO_WARNING = " "
# A same-year renovation counts toward the renovation age when the sale month is before this one.
RENOVATION_MONTH_CUTOFF = 7
# Trailing window of sale dates d-189 .. d-10 days inclusive.
TRAILING_FIRST_DAY = 189
TRAILING_LAST_DAY = 10


def arms_length_sales(sales: DataFrame) -> DataFrame:
    df = sales.withColumn("sale_date", parse_date("document_date", "MM/dd/yyyy"))
    cond = (F.year("sale_date") >= MIN_SALE_YEAR) & (F.col("sale_price") > MIN_SALE_PRICE) & (
        F.col("sale_warning") == NO_WARNING)
    for col, code in SALE_CODES.items():
        cond = cond & (F.col(col) == code)
    return df.where(cond)


def single_unit_buildings(buildings: DataFrame) -> DataFrame:
    zip_ok = F.col("zip_code").isNotNull() & ~F.col("zip_code").rlike(r"^\s*$")
    return buildings.where(
        (F.col("nbr_living_units") == 1) & F.col("sq_ft_tot_living").isNotNull() & zip_ok
    ).withColumn("zip5", F.substring("zip_code", 1, 5))


# Building columns the prepared sales need.
PREPARED_BUILDING_COLUMNS = ["major", "minor", "bldg_nbr", "zip_code", "nbr_living_units", "sq_ft_tot_living",
                             "yr_built", "yr_renovated"]


def prepared_sales_with_buildings(spark: SparkSession, data_dir: str,
                                  extra_building_cols: list[str] | None = None) -> DataFrame:
    """Prepared sales with the building columns they need (plus ``extra_building_cols``),
    one row per (major, minor, sale_date).  Only those columns are read from the scans."""
    sale_cols = ["excise_tax_nbr", "major", "minor", "document_date", "sale_price", "sale_warning",
                 *SALE_CODES]
    sales = arms_length_sales(read_table(spark, data_dir, "property_sales").select(*sale_cols))
    bcols = list(dict.fromkeys(PREPARED_BUILDING_COLUMNS + list(extra_building_cols or [])))
    buildings = single_unit_buildings(read_table(spark, data_dir, "residential_buildings").select(*bcols))
    joined = sales.join(buildings, ["major", "minor"])
    rest = [c for c in joined.columns if c not in ("major", "minor", "sale_date", "excise_tax_nbr", "bldg_nbr")]
    one = deduplicate(joined, ["major", "minor", "sale_date"],
                      [F.col("excise_tax_nbr").asc(), F.col("bldg_nbr").asc()]
                      + [F.col(c).asc_nulls_last() for c in rest])
    year = F.year("sale_date")
    reno_year = F.when(F.col("yr_renovated") == 0, F.col("yr_built")).otherwise(F.col("yr_renovated"))
    reno_counts = (year > reno_year) | ((year == reno_year) & (F.month("sale_date") < RENOVATION_MONTH_CUTOFF))
    age = year - F.col("yr_built")
    return one.withColumns({
        "transaction_year": year.cast("int"),
        "renovation_age": F.when(reno_counts, year - reno_year).cast("int"),
        "age": F.when(age >= 0, age).cast("int"),
        "price_per_sq_ft": safe_divide(F.col("sale_price").cast("double"), F.col("sq_ft_tot_living").cast("double")),
    })


def prepared_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_sales_with_buildings(spark, data_dir).select(*PREPARED_COLUMNS)


def house_sales_prepare(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Arm's-length single-family sales with their building, ages and price per square foot, written out."""
    return write_table(prepared_sales(spark, data_dir), output_dir or new_output_dir(spark, "house_sales_prepare"))


def trailing_prices(prepared: DataFrame) -> DataFrame:
    """Mean price per square foot of the ZIP code's sales dated d-189 .. d-10 for every sale."""
    return trailing_day_mean(
        prepared, keys=["zip5"], date_col="sale_date", value_col="price_per_sq_ft",
        first_day=TRAILING_FIRST_DAY, last_day=TRAILING_LAST_DAY,
        mean_name="avg_price_per_sq_ft", count_name="n_window",
    )


def zip_trailing_price_per_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing six-month ZIP-code mean price per square foot, excluding the last ten days."""
    out = trailing_prices(prepared_sales(spark, data_dir))
    return out.select("major", "minor", "sale_date", "zip5", "price_per_sq_ft", "avg_price_per_sq_ft", "n_window")


def house_sales_present_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values of each prepared column per transaction year."""
    df = prepared_sales(spark, data_dir)
    cols = [c for c in PREPARED_COLUMNS if c != "transaction_year"]
    agg = df.groupBy("transaction_year").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"_p_{c}") for c in cols])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_p_{c}").alias("n_present")) for c in cols]
    return agg.select("transaction_year", F.inline(F.array(*pairs)), "n_rows")


def price_per_sqft_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freedman-Diaconis histogram of price per square foot beside the fitted normal density."""
    return histogram_normal_fit(prepared_sales(spark, data_dir), "price_per_sq_ft", 50)


def zip_price_approx_deciles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate deciles of price per square foot per ZIP code.

    ``percentile_approx`` with ``accuracy`` 1000 has a rank error of at most
    ``n / 1000`` and returns values of the group, in one pass with partial
    aggregation, so a ZIP code with a third of all sales costs no more than a
    small one.  Counts are exact.
    """
    probs = [round(i / 10, 1) for i in range(1, 10)]
    df = prepared_sales(spark, data_dir).where(F.col("price_per_sq_ft").isNotNull())
    agg = df.groupBy("zip5").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("price_per_sq_ft", probs, accuracy).alias("_q"),
    )
    return agg.select(
        "zip5",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))),
        "n_values",
    )


def building_indicator_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags for building features that are present (above zero); missing gives 0."""
    df = read_table(spark, data_dir, "residential_buildings")
    pairs = [
        F.struct(F.lit(f).alias("feature"), F.when(F.col(f) > 0, 1).otherwise(0).alias("flag"))
        for f in INDICATOR_FEATURES
    ]
    return df.select("major", "minor", "bldg_nbr", F.inline(F.array(*pairs)))


def building_condition_dummies(spark: SparkSession, data_dir: str, max_levels: int = 1000) -> DataFrame:
    """Dummy coding of building condition without its smallest level.

    The levels are a categorical code's distinct values; they are collected
    after a size check, so each output row is built from a bounded literal list
    rather than a join against the levels.
    """
    df = read_table(spark, data_dir, "residential_buildings")
    levels_df = df.where(F.col("condition").isNotNull()).select("condition").distinct()
    levels = sorted(r[0] for r in levels_df.limit(max_levels + 1).collect())
    if len(levels) > max_levels:
        raise ValueError(f"condition has more than {max_levels} levels")
    dummies = [
        F.struct(F.lit(lv).cast("int").alias("level"),
                 F.when(F.col("condition") == lv, 1).otherwise(0).alias("indicator"))
        for lv in levels[1:]
    ]
    if not dummies:
        return df.select("major", "minor", "bldg_nbr", F.lit(None).cast("int").alias("level"),
                         F.lit(None).cast("int").alias("indicator")).where(F.lit(False))
    return df.select("major", "minor", "bldg_nbr", F.inline(F.array(*dummies)))


def price_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared sales of all years with the response and the terms of the price model."""
    building_terms = [t for t in PRICE_TERMS if t.startswith(("sq_ft", "brick", "condition"))]
    full = prepared_sales_with_buildings(spark, data_dir, building_terms)
    trailing = trailing_prices(full.select(*PREPARED_COLUMNS)).select(
        "major", "minor", "sale_date", "avg_price_per_sq_ft")
    return full.join(trailing, ["major", "minor", "sale_date"]).withColumns({
        "ln_sale_price": F.when(F.col("sale_price") > 0, F.log(F.col("sale_price").cast("double"))),
        "ln_avg_price_per_sq_ft": F.when(F.col("avg_price_per_sq_ft") > 0, F.log("avg_price_per_sq_ft")),
    })


def house_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of log sale price on building, age and year terms and the log trailing local price."""
    rows = price_model_rows(spark, data_dir).where(F.col("transaction_year") <= LAST_MODEL_YEAR)
    coef = ols_fit(rows, "ln_sale_price", PRICE_TERMS).coefficients()
    return coef.select("term", "estimate", "std_error", "t_value", "p_value", "n_obs")


def house_price_later_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later sales valued with the price model of earlier ones, to judge how well it predicts."""
    rows = price_model_rows(spark, data_dir)
    fit = ols_fit(rows.where(F.col("transaction_year") <= LAST_MODEL_YEAR), "ln_sale_price", PRICE_TERMS)
    later = fit.predict(rows.where(F.col("transaction_year") > LAST_MODEL_YEAR), "predicted_log_price")
    return later.select(
        "major", "minor", "sale_date", "sale_price", "predicted_log_price",
        F.exp("predicted_log_price").alias("predicted_price"),
        (F.col("ln_sale_price") - F.col("predicted_log_price")).alias("log_error"))
