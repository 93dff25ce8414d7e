"""Main text of web pages by the template that pages of one host share.

Every element path and every block of text is a token; its occurrence vector
says how often each of the host's pages holds it.  Tokens with equal vectors
form a class.  The classes that most pages hold are the template, so a page that
lacks a part of it, or has it twice, does not hide the rest.  Elements that occur
once nest by path, and what stands between them are the template's slots.  The
innermost slot that holds most of the text is the article; a page without it is
read from the next one around it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.markup import ROOT, is_heading, read_blocks
from bourse.llm.staging import Staging

#: Elements that can hold a whole article.
CONTAINERS = frozenset("html body main article section div td center".split())
#: Share of the text outside menus and the like that the article's element must hold, over the pages that have it.
ARTICLE_SHARE = 0.7
#: Tokens of the template are in more than this share of a host's pages.
MOST = 0.5
#: Pages that must share a block of text before it counts as template.
TEMPLATE_PAGES = 2

TOKENS = "host string, kind string, token string, pages long, once long, vector long, chars long, page_chars long"


def _host(url: str = "url"):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1), F.lit("")))


def _page_tokens(html: str) -> dict[tuple[str, str], list[int]]:
    """Count and characters of each element path (its inner text included) and text block outside chrome.

    A page without markup has no tokens: it says nothing about the template.
    """
    tokens: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
    tokens["path", ROOT][0] = 1
    markup = False
    for path, chrome, text in read_blocks(html):
        markup = markup or not text
        if chrome:
            continue
        if not text:
            tokens["path", path][0] += 1
            continue
        block = tokens["text", xxhash.xxh3_64_hexdigest(text)]
        block[0] += 1
        block[1] += len(text)
        steps = path.split("/")
        for depth in range(1, len(steps) + 1):
            tokens["path", "/".join(steps[:depth])][1] += len(text)
    return tokens if markup else {}


def occurrence_vectors(pages: DataFrame) -> DataFrame:
    """One row per token of a host, with the columns of ``TOKENS``.

    ``pages`` hold the token, ``once`` of them a single time; ``chars`` is its own
    text and ``page_chars`` all text of these pages.  ``vector`` is a digest of the
    occurrence vector: the exclusive-or of one hash per page and count.  It is
    combined within tasks first, so a host with most of the pages is no heavier
    than others.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[tuple[str, str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0, 0])
            for host, page, html in zip(batch["host"], batch["page"], batch["html"]):
                tokens = _page_tokens(html)
                for (kind, token), (times, chars) in tokens.items():
                    total = sums[host, kind, token]
                    total[0] += 1
                    total[1] += times == 1
                    total[2] ^= xxhash.xxh3_64_intdigest(f"{page} {times}") >> 1
                    total[3] += chars
                    total[4] += tokens["path", ROOT][1]
            yield pd.DataFrame([(*k, *v) for k, v in sums.items()], columns=[c.split()[0] for c in TOKENS.split(", ")])

    found = pages.select("host", F.xxhash64("page_id", "html").alias("page"), "html").mapInPandas(count, TOKENS)
    return found.groupBy("host", "kind", "token").agg(
        F.sum("pages").alias("pages"),
        F.sum("once").alias("once"),
        F.bit_xor("vector").alias("vector"),
        F.sum("chars").alias("chars"),
        F.sum("page_chars").alias("page_chars"),
    )


def host_templates(pages: DataFrame, staging: Staging) -> DataFrame:
    """``(host, articles, repeated)``: the paths of the article's slots, innermost first, and the digests of template text.

    The classes of tokens that most of the host's pages hold are the template.
    Its containers that occur once and hold most of their pages' text are the
    slots of the article.  Text of the template is left out at either end of articles, unless a
    class makes up much of the text of its pages, or all classes together of the
    host's: then these pages are copies of one article.
    """
    tokens = occurrence_vectors(pages)
    # Text that only some pages hold cannot be of the template; it need not be kept.
    tokens = staging.table("tokens", tokens.where(f"kind = 'path' or pages >= {TEMPLATE_PAGES}"))
    whole = tokens.where(F.col("kind") == "path").where(F.col("token") == ROOT)
    whole = whole.select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    template = tokens.join(whole, "host").where(F.col("pages") > MOST * F.col("all_pages"))

    element = F.substring_index(F.substring_index("token", "/", -1), ".", 1)
    holds = element.isin(*CONTAINERS, ROOT) & (F.col("chars") >= ARTICLE_SHARE * F.col("page_chars"))
    slot = (F.col("kind") == "path") & holds & (F.col("once") > MOST * F.col("all_pages"))
    text = F.col("kind") == "text"
    classes = template.groupBy("host", "vector", "pages", "once").agg(
        F.first("all_chars").alias("all_chars"),
        F.first("page_chars").alias("page_chars"),
        F.sum(F.when(text, F.col("chars")).otherwise(0)).alias("chars"),
        F.collect_set(F.when(text, F.col("token"))).alias("texts"),
        F.collect_set(F.when(slot, F.struct(F.size(F.split("token", "/")).alias("depth"), "token"))).alias("slots"),
    )
    shared = F.col("chars") <= (1 - ARTICLE_SHARE) * F.col("page_chars")
    copies = F.sum(F.when(shared, F.col("chars")).otherwise(0)) > (1 - ARTICLE_SHARE) * F.first("all_chars")
    repeated = F.sort_array(F.flatten(F.collect_list(F.when(shared, F.col("texts")))))
    return classes.groupBy("host").agg(
        F.sort_array(F.flatten(F.collect_list("slots")), asc=False)["token"].alias("articles"),
        F.when(copies, F.array().cast("array<string>")).otherwise(repeated).alias("repeated"),
    )


def without_notices(blocks: list[tuple[str, str]], repeated: frozenset[str]) -> list[str]:
    """The texts of an article's blocks without the template's text before its first own block and behind its last.

    Between them, and in headings, a text that other pages hold too is the article's.
    """
    headings = {text for path, text in blocks if is_heading(path)}
    dropped = set()
    for order in (range(len(blocks)), reversed(range(len(blocks)))):
        for i in order:
            text = blocks[i][1]
            if text in headings:
                continue
            if xxhash.xxh3_64_hexdigest(text) not in repeated:
                break
            dropped.add(i)
    return [text for i, (_, text) in enumerate(blocks) if i not in dropped]


def main_blocks(html: str, articles: list[str], repeated: frozenset[str]) -> list[str]:
    """The blocks of text in the first of the slots that the page has text in; if in none, in the whole page."""
    blocks = [(path, text) for path, chrome, text in read_blocks(html) if text and not chrome]
    for article in articles:
        inside = without_notices([b for b in blocks if b[0] == article or b[0].startswith(article + "/")], repeated)
        if inside:
            return inside
    return without_notices(blocks, repeated)


def extract_main_text(pages: DataFrame, staging: Staging | None = None) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    The article's blocks in page order, with character references decoded,
    white space within a block as single spaces, and an empty line between
    blocks.  Null or empty html gives an empty text, and a page without markup
    is one block.  Pages whose url is null or has no host are taken as one host.
    An empty table gives no rows.  Other columns are ignored.
    """
    staging = staging or Staging(pages.sparkSession, "pages")
    rows = pages.select("page_id", "url", _host().alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = staging.table("templates", host_templates(rows, staging))

    @F.pandas_udf("string")
    def read(html: pd.Series, articles: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series(["\n\n".join(main_blocks(h, a, frozenset(r))) for h, a, r in zip(html, articles, repeated)], dtype=object)

    return rows.join(templates, "host", "left").select(
        "page_id", "url", read("html", F.coalesce("articles", F.array()), F.coalesce("repeated", F.array())).alias("text")
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
