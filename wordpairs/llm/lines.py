"""Boilerplate lines by their frequency within a site.

A line is boilerplate on a site when it stands on more than a given share of the site's
pages. Menus, notices and footers so go where they belong to the frame of a site, while
the same words on another site stay. Copies and near copies of a page count as one page, so
a document does not become boilerplate by being copied often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordpairs.llm.neardup import outline_classes
from wordpairs.llm.stored import stored
from wordpairs.operators.joins import skew_safe_lookup

# Share of a site's pages above which a line is boilerplate, and the fewest pages that can
# show it: on a site of one or two pages every line is on a large share of them.
MAX_SHARE = 0.05
MIN_PAGES = 5


def text_lines(text: Column) -> Column:
    """Array of the lines of a text; null has none."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def line_key(line: Column) -> Column:
    """Lines are the same when they are equal but for spaces around them."""
    return F.xxhash64(F.trim(line))


def html_text(html: Column) -> Column:
    """Readable lines of a web page: no scripts, styles or tags, one line per block."""
    visible = F.regexp_replace(html, r"(?is)<(script|style|title)\b.*?</\1>|<!--.*?-->", "")
    broken = F.regexp_replace(
        visible, r"(?i)</?(?:p|br|div|li|ul|ol|h[1-6]|nav|article|header|footer|section|table|tr|body)\b[^>]*>", "\n"
    )
    return F.btrim(F.regexp_replace(F.regexp_replace(broken, r"<[^>]*>", ""), r"\s*\n\s*", "\n"), F.lit(" \n"))


def boilerplate_lines(
    pages: DataFrame, site: Column, text: Column, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """(site, drop): for each site the keys of its boilerplate lines.

    Pages that are copies or near copies of each other count once, for their lines and for
    the site. A site has at most (mean lines per page / ``max_share``) boilerplate lines,
    whatever its size.
    """
    filled = F.filter(text_lines(text), lambda line: F.trim(line) != "")
    keys = F.array_distinct(F.transform(filled, line_key))
    pages = pages.where(site.isNotNull())
    classes = outline_classes(pages.select(F.xxhash64(text).alias("id"), text.alias("text")))
    written = pages.select(site.alias("site"), F.xxhash64(text).alias("page"), keys.alias("lines"))
    differing = (
        written.join(classes.toDF("page", "class_id"), "page", "left")
        .select("site", F.coalesce("class_id", "page").alias("page"), "lines")
    )
    # The key 0 stands for the page itself, so one sum gives the lines and the totals.
    seen = differing.select("site", "page", F.explode(F.concat("lines", F.array(F.lit(0).cast("long")))).alias("line"))
    counts = stored(
        seen.distinct().groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages), "site-lines"
    )
    totals = counts.where("line = 0").select("site", F.col("pages").alias("total"))
    return (
        counts.where("line <> 0").join(totals, "site").where(F.col("pages") > F.col("total") * max_share)
        .groupBy("site").agg(F.collect_list("line").alias("drop"))
    )


def drop_boilerplate(
    pages: DataFrame, site_column: str, text_column: str,
    max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``pages`` with the boilerplate lines of each site removed from the text column.

    All columns and rows stay; a page of nothing but boilerplate becomes an empty text.
    Blank lines stay. Null texts stay null, and pages without a site
    are left as they are. Pages with equal or nearly equal texts count as one page.
    """
    drops = boilerplate_lines(pages, pages[site_column], pages[text_column], max_share, min_pages)
    taken = {c.lower() for c in pages.columns}
    key, site, drop = (next(n for n in (f"{base}{'_' * i}" for i in range(len(taken) + 1)) if n not in taken)
                       for base in ("page_site", "boilerplate_site", "boilerplate_lines"))
    # Pages without a site match nothing, so they are spread by their text.
    lone = F.concat(F.lit("\0"), F.xxhash64(F.col(text_column)).cast("string"))
    placed = pages.withColumn(key, F.coalesce(F.col(site_column).cast("string"), lone))
    joined = skew_safe_lookup(
        placed, drops.select(F.col("site").cast("string").alias(site), F.col("drop").alias(drop)),
        [key], [site], [text_column], how="left",
    )
    kept = F.filter(text_lines(F.col(text_column)), lambda line: ~F.array_contains(F.col(drop), line_key(line)))
    cleaned = F.when(F.col(drop).isNull() | F.col(text_column).isNull(), F.col(text_column)).otherwise(
        F.array_join(kept, "\n")
    )
    return joined.withColumn(text_column, cleaned).select(*pages.columns)
