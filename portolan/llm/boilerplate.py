"""Removal of lines that many pages of one site share: menus, notices, footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from portolan.llm.storage import stored


def page_lines(html: Column) -> Column:
    """The visible text of a web page, one line for each block element."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<title\b.*?</title>", " ")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|li|ul|ol|nav|article|footer|header|section|table|tr|h[1-6]|br|body)\b[^>]*>", "\n")
    text = F.regexp_replace(F.regexp_replace(text, r"<[^>]*>", ""), r"[ \t\r]*\n\s*", "\n")
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def drop_site_boilerplate(pages: DataFrame, max_ratio: float = 0.2, min_pages: int = 5, keep_pure: bool = False) -> DataFrame:
    """Drop lines of ``text`` found on more than ``max_ratio`` of the pages of their ``site``.

    A line's ratio is the number of the site's pages that contain it divided by all its
    pages; pages with the same text count once, so copies of one page don't make its lines
    boilerplate. A line must also be on ``min_pages`` pages or, on a smaller site of at least
    three, on all of them. Blank lines always stay. A page that has no other lines is left
    empty or, with ``keep_pure``, as it was.

    Returns ``pages`` with ``text`` replaced, and the columns n_lines and n_dropped, which
    replace any of the same name. A null
    site is a site of its own; a null text stays null, with 0 lines. Surrounding white space
    is ignored when lines are compared.
    """
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    keys = F.array_distinct(F.transform(F.filter(split, lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x))))
    distinct = stored(pages.select("site", F.xxhash64("text").alias("page"), keys.alias("lines"))
                      .groupBy("site", "page").agg(F.first("lines").alias("lines")), "page-lines")
    totals = distinct.groupBy("site").agg(F.count("*").alias("pages"))
    frequent = (distinct.select("site", F.explode("lines").alias("line")).groupBy("site", "line")
                .agg(F.count("*").alias("containing")).filter(F.col("containing") >= min(3, min_pages)))
    # A site keeps at most its mean number of lines divided by max_ratio here.
    repeated = stored(frequent.alias("f").join(totals.alias("t"), F.col("f.site").eqNullSafe(F.col("t.site")))
                      .filter((F.col("containing") > max_ratio * F.col("pages")) & (F.col("containing") >= F.least(F.lit(min_pages), "pages")))
                      .groupBy(F.col("f.site").alias("repeated_site")).agg(F.collect_list("line").alias("repeated_lines")),
                      "site-boilerplate")
    blank = lambda x: F.trim(x) == ""
    kept = F.filter("lines", lambda x: blank(x) | ~F.array_contains("repeated_lines", F.xxhash64(F.trim(x))))
    result = (pages.select(F.struct(*pages.columns).alias("page"), split.alias("lines"))
              .join(repeated, F.col("page.site").eqNullSafe(F.col("repeated_site")), "left")
              .withColumn("kept", F.when(F.col("repeated_lines").isNotNull(), kept))
              .withColumn("kept", F.when(F.exists("kept", lambda x: ~blank(x)), F.col("kept"))
                          .when(F.exists("lines", lambda x: ~blank(x)) & F.lit(not keep_pure), F.when(F.col("kept").isNotNull(), F.array(F.lit("")))))
              .withColumn("n_lines", F.when(F.col("page.text").isNull(), 0).otherwise(F.size("lines")))
              .withColumn("n_dropped", F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept"))))
    text = F.when(F.col("n_dropped") > 0, F.array_join("kept", "\n")).otherwise(F.col("page.text"))
    return result.select(*(text.alias(c) if c == "text" else F.col("page")[c].alias(c)
                           for c in pages.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped")
