"""Discussion sections of annual reports and the cleaning of their text, on made-up pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import filings

BODY = "Sales rose in every region. " * 30
CONTENTS = ("<table><tr><td><a href='#m'>Item 7. Management's Discussion</a></td></tr>"
            "<tr><td><a href='#n'>Item 8. Financial Statements</a></td></tr></table>")
HEADING = "<p>Item 7. Management's Discussion and Analysis</p>"
PAGES = {
    "contents": f"{CONTENTS}<a name='m'></a><p>{BODY}</p><a name='n'></a><p>Numbers</p>",
    "named": f"{HEADING}<p>{BODY}</p><p>Item 8. Financial Statements</p>",
    "any": f"{HEADING}<p>{BODY}</p><p>Item 9. Changes</p>",
    "bare": f"<p>Management's Discussion and Analysis</p><p>{BODY}</p><p>Quantitative and Qualitative Disclosures</p>",
    "short": f"{CONTENTS}<a name='m'></a><p>See the annex.</p><a name='n'></a>",
    "nothing": "<p>Item 1. Business</p>",
    "x-index.htm": f"{HEADING}<p>{BODY}</p><p>Item 8. Financial Statements</p>",
}


def test_sections_are_found_by_links_or_headings(spark):
    pages = spark.createDataFrame(list(PAGES.items()), "url string, html string")
    got = {r["url"]: r for r in filings.mdna_sections(pages).collect()}
    assert {u: (r["approach"], r["saved"]) for u, r in got.items()} == {
        "contents": ("contents links", True), "named": ("named next item", True), "any": ("any next item", True),
        "bare": ("bare heading", True), "short": ("contents links", False), "nothing": ("none", False)}
    assert got["contents"]["section_text"] == BODY.strip()
    assert BODY.strip() in got["named"]["section_text"] and BODY.strip() in got["any"]["section_text"]
    assert got["bare"]["section_text"].endswith(BODY.strip())
    assert got["nothing"]["section_text"] is None and got["nothing"]["n_chars"] == 0


@pytest.mark.parametrize("text, want", [
    ("sales\\nrose \t again", "SALES ROSE AGAIN"),
    ("the firm's plan and the firm’s goal", "THE FIRM PLAN AND THE FIRM GOAL"),
    ("sales rose.costs fell", "SALES ROSE COSTS FELL"),
    ("about 30days", "ABOUT DAYS"),
    ("before a name=part7 after #part8 end", "BEFORE AFTER END"),
    ("costs (see below) fell", "COSTS FELL"),
    ("costs <b>fell</b> &nbsp; again", "COSTS FELL AGAIN"),
    ("reported under GAAP rules", "REPORTED UNDER RULES"),
    ("offices in Paris closed", "OFFICES IN CLOSED"),
    ("plan b works", "PLAN WORKS"),
    ("", ""),
])
def test_each_cleaning_rule(spark, text, want):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(filings.clean_section_text(F.col("text"))).first()[0] == want


def test_each_section_is_cleaned_once(spark, sf0001):
    plan = filings.mdna_text_clean(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(filings.CLEANING_RULES[-1][0]) == 1
    assert plan.count(filings.BARE_DISCUSSION) == 1
