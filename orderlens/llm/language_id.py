"""Language of web pages from their text, declared language, address and host."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.html_extraction import main_text
from orderlens.llm.text_classes import TextClasses, fit_text_classes, soft_max
from orderlens.session import shared_root

# Neighbouring letters depend on each other: this many triples at most count as evidence.
MOST_TRIPLES = 60

# Pages that a more general level counts for in the estimate of a finer one.
PRIOR_PAGES = 5.0


def text_posteriors(model: TextClasses, column: pa.Array) -> np.ndarray:
    """Probability of each class given only the text; equal for a text without letters."""
    scores, count = model.log_likelihoods(column)
    return soft_max(scores * (np.minimum(count, MOST_TRIPLES) / np.maximum(count, 1))[:, None])


def blend(own: Column, parent: Column, weight: float = PRIOR_PAGES) -> Column:
    """Shares of a group's class sums, drawn towards the shares of its parent group."""
    size = F.aggregate(own, F.lit(0.0), lambda total, x: total + x)
    return F.zip_with(own, parent, lambda n, p: (n + weight * p) / (size + weight))


def identify_languages(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
                       html_col: str = "html", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Identify the language of each page by Bayes' rule.

    ``labelled`` holds texts of known language, all of which are counted.  Four
    pieces of evidence are combined: how likely the page's text is in each
    language; how often pages of a language declare what the page declares in
    its markup; the same for the suffix of the address; and the languages of the
    host, smoothed towards its domain and that towards all pages.  These shares
    come from sums of the text's probabilities over groups of other pages.

    Returns (id, url, lang, probability, declared, host).  A null or textless
    page is judged by the other evidence.  A null address belongs to the host ''.
    Repeated rows count each; other columns are ignored.  Without labelled texts
    there is no language to choose from, and lang is null.
    """
    shared_root(pages.sparkSession)
    model = fit_text_classes(labelled, text_col, lang_col)
    names = model.names
    address = F.coalesce(F.col(url_col), F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    html = F.coalesce(F.col(html_col), F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*?\blang\s*=\s*["']?([a-zA-Z]+)""", 1))
    base = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
                        declared.alias("declared"), html.alias("html"))
    if not names:
        return base.select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.lit(None).cast("string").alias("lang"),
                           F.lit(None).cast("double").alias("probability"), "declared", "host")

    @F.arrow_udf("array<double>")
    def by_text(column: pa.Array) -> pa.Array:
        texts = pa.array([main_text(page.as_py()) for page in column], pa.string())
        return pa.array(list(text_posteriors(model, texts)), pa.list_(pa.float64()))

    seen = (base.select("id", "url", "host", "declared", by_text("html").alias("text"))
            .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
            .withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1)).checkpoint())
    sums = F.array(*[F.coalesce(F.sum(F.col("text")[n]), F.lit(0.0)) for n in range(len(names))])
    even = F.array(*[F.lit(1.0 / len(names))] * len(names))
    levels = seen.groupBy("host", "domain", "suffix", "declared").agg(sums.alias("text")).checkpoint()

    found = levels.agg(blend(sums, even).alias("share")).first()["share"]
    whole = F.array(*[F.lit(float(share)) for share in found])

    def totals(name: str) -> DataFrame:
        return levels.groupBy(name).agg(sums.alias(f"{name}_sums"))

    known = (levels.select("host", "domain", "declared", "suffix").distinct()
             .join(totals("host"), "host").join(totals("domain"), "domain")
             .join(totals("declared"), "declared").join(totals("suffix"), "suffix")
             .drop("domain", "suffix").checkpoint())

    def others(name: str) -> Column:
        """Sums of a group without the page itself, whose text is evidence already."""
        return F.zip_with(f"{name}_sums", "text", lambda group, page: F.greatest(group - page, F.lit(0.0)))

    def ratio(name: str) -> Column:
        """A value's share among the pages of each language against its share among all."""
        return F.zip_with(blend(others(name), whole), whole, lambda a, b: a / b)

    judged = seen.join(known, ["host", "declared"]).select(
        "id", "url", "text", "declared", "host", blend(others("host"), blend(others("domain"), whole)).alias("prior"),
        ratio("declared").alias("declared_ratio"), ratio("suffix").alias("suffix_ratio"))
    weights = [F.col("text")[n] * F.col("prior")[n] * F.col("declared_ratio")[n] * F.col("suffix_ratio")[n]
               for n in range(len(names))]
    total = sum(weights[1:], weights[0])
    best = F.array_max(F.array(*[F.struct((w / total).alias("probability"), F.lit(name).alias("lang"))
                                 for w, name in zip(weights, names)]))
    return (judged.withColumn("best", best)
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "best.lang", "best.probability",
                    "declared", "host"))
