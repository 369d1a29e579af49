"""Extract the main text of web pages by removing each site's template.

Sites repeat menus, notices and footers across pages, regardless of how the markup labels them. To
detect these, every element's subtree is hashed, hashes are counted per host, and recurring subtrees
are removed. The text of ads, teasers and comments varies by page, so a second hash covers only the
subtree's structure. A recurring structure is removed if it rarely contains article text on that
host. Pages are parsed twice, which is cheaper than storing or shuffling their parse trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.frames import Columns, Lookup, map_chunks, text_or_empty
from tablemirror.llm.html_blocks import ParsedPage
from tablemirror.operators.joins import lookup_join
from tablemirror.storage import Scratch

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)??(?://)?(?:[^/?#]*@)?([^/?#:\s]+)(?::[0-9]+)?(?:[/?#\s]|$)"


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and fraction of a host's distinct articles a template subtree must occur in."""

    pages: int
    share: float

    def is_met(self) -> Column:
        """Return whether a subtree's page ``count`` meets the threshold, given ``host_pages``."""
        return F.col("count") >= F.greatest(
            F.lit(self.pages), self.share * F.col("host_pages")
        )


@dataclass(frozen=True)
class TemplateOptions:
    """Thresholds for template detection.

    Paragraphs and headings have a higher threshold than containers, since articles may quote
    each other.

    :param dissent: among pages containing a structure, the maximum fraction in which it may hold
        article text and still be classified as template.
    """

    containers: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.3)
    prose: RecurrenceThreshold = RecurrenceThreshold(pages=5, share=0.8)
    dissent: float = 0.1


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def detect_site_templates(
    pages_df: DataFrame, scratch: Scratch, options: TemplateOptions = TemplateOptions()
) -> DataFrame:
    """Return each ``host`` and its ``template``: the subtree keys that recur across its pages.

    Pages are deduplicated by article, so duplicate articles are never classified as template.
    Template size is bounded by the host's average keys per page divided by the lowest ``share``.
    """

    def compute_signatures(chunk: pa.RecordBatch) -> Columns:
        signatures = (ParsedPage(html).outline() for html in chunk["html"].to_pylist())
        return [chunk["host"], *zip(*signatures, strict=True)]

    html_df = pages_df.select(extract_host(F.col("url")).alias("host"), "html").dropna()
    ddl = "host string, article long, keys array<long>, article_keys array<long>"
    by_article = map_chunks(html_df, compute_signatures, ddl, "html").groupBy(
        "host", "article"
    )
    deduped_df = scratch.save(
        by_article.agg(F.min(F.struct("keys", "article_keys")).alias("page"))
    )
    page_counts_df = deduped_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    page_keys_df, article_keys_df = (
        deduped_df.select(
            "host", F.explode(keys).alias("key"), F.lit(is_text).alias("is_text")
        )
        for keys, is_text in (("page.keys", False), ("page.article_keys", True))
    )
    by_key = page_keys_df.union(article_keys_df).groupBy("host", "key")
    is_text, count = F.col("is_text"), F.col("count")
    key_counts_df = by_key.agg(
        F.count_if(~is_text).alias("count"), F.count_if(is_text).alias("against")
    )
    repeated_df = key_counts_df.filter(
        (count > 1) & (F.col("against") <= options.dissent * count)
    )
    candidates_df = lookup_join(repeated_df, page_counts_df, ["host"], "inner")
    is_prose = (F.col("key") > 0) & (F.col("key") % 2 == 1)
    is_template = F.when(is_prose, options.prose.is_met()).otherwise(
        options.containers.is_met()
    )
    return (
        candidates_df.filter(is_template)
        .groupBy("host")
        .agg(F.collect_list("key").alias("template"))
    )


def extract_main_text(
    pages_df: DataFrame, options: TemplateOptions = TemplateOptions()
) -> DataFrame:
    """Extract the main text from each row's full ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_template_blocks``. Null or empty HTML yields
    empty text. Pages with no host, or whose host has too few pages, have no template, so only
    boilerplate identified by their markup is removed. Duplicate rows are preserved.
    """

    def extract(chunk: pa.RecordBatch) -> Columns:
        templates = (set(template or ()) for template in chunk["template"].to_pylist())
        results = map(
            ParsedPage.main_text, map(ParsedPage, chunk["html"].to_pylist()), templates
        )
        return [chunk["page_id"], chunk["url"], *zip(*results, strict=True)]

    spark = pages_df.sparkSession
    pages_df = pages_df.select(
        F.col("page_id").cast("long"), "url", text_or_empty("html")
    )
    with Scratch(spark) as scratch:
        row_bytes = F.octet_length("host") + 8 * F.size("template")
        templates = Lookup(
            Scratch(spark), detect_site_templates(pages_df, scratch, options), row_bytes
        )
    joined_df = templates.join(
        pages_df.withColumn("host", extract_host(F.col("url"))), ["host"]
    ).drop("host")
    ddl = "page_id long, url string, text string, n_template_blocks long"
    return map_chunks(joined_df, extract, ddl, "html")
