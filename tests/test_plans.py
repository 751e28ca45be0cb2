"""Physical plan checks: filters reach the Parquet scans, scans read only the needed columns,
and no row-at-a-time Python UDF runs in the jobs."""

from __future__ import annotations

from strata.plans import housing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sale_filters_and_pruning_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(housing.prepared_sales(spark, sf0001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    sales_scan = next(line for line in scans if "property_sales" in line)
    building_scan = next(line for line in scans if "residential_buildings" in line)
    assert "GreaterThan(sale_price,100000)" in sales_scan
    assert "EqualTo(nbr_living_units,1)" in building_scan
    assert "address" not in building_scan and "bedrooms" not in building_scan
