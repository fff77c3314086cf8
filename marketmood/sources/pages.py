"""Post extraction from saved search-result pages.

A page is parsed the way a browser tokenises it: comments are skipped, script
and style bodies are raw text that holds no elements, and character
references are decoded. Each ``article`` element (counted in document order,
0-based) yields its first descendant ``div`` with a ``lang`` attribute and its
first descendant ``time`` element; an article lacking either gives no row.

Tokenising uses the standard library's HTML tokenizer inside an Arrow-batched
UDF, one page per call; pages are spread over tasks by Spark, so the work
grows with the number of pages, never through the driver.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Workers need only the standard library and pandas for the UDF below.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POST_TYPE = T.ArrayType(T.StructType([
    T.StructField("article_pos", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("text", T.StringType()),
]))

# Elements that never have content, so a start tag is also their end.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())


class _ArticleCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = []      # articles whose element is still open
        self.done = []      # every article seen, in document order
        self.captures = []  # [article, div depth] for divs whose text is being read

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        attrs = dict(reversed(attrs))
        if tag == "article":
            art = {"pos": len(self.done), "div": None, "time": None, "has_time": False}
            self.done.append(art)
            self.open.append(art)
            return
        for cap in self.captures:
            if tag == "div":
                cap[1] += 1
        if tag == "div" and "lang" in attrs:
            for art in self.open:
                if art["div"] is None:
                    art["div"] = []
                    self.captures.append([art, 1])
        elif tag == "time":
            for art in self.open:
                if not art["has_time"]:
                    art["has_time"] = True
                    art["time"] = attrs.get("datetime")

    def handle_startendtag(self, tag, attrs):
        # Browsers ignore the slash: such an element stays open.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "article":
            if self.open:
                closing = self.open.pop()
                self.captures = [c for c in self.captures if c[0] is not closing]
            return
        if tag == "div":
            for cap in self.captures:
                cap[1] -= 1
            self.captures = [c for c in self.captures if c[1] > 0]

    def handle_data(self, data):
        for art, _ in self.captures:
            art["div"].append(data)


def posts_of_page(html: str | None) -> list[dict]:
    """(article_pos, timestamp, text) of every complete post element of one page."""
    if html is None:
        return []
    parser = _ArticleCollector()
    parser.feed(html)
    parser.close()
    out = []
    for art in parser.done:
        if art["div"] is None or art["time"] is None:
            continue
        text = " ".join("".join(art["div"]).split())
        out.append({"article_pos": art["pos"], "timestamp": art["time"], "text": text})
    return out


@F.pandas_udf(POST_TYPE)
def _page_posts(html: pd.Series) -> pd.Series:
    return html.map(posts_of_page)


def extract_posts_from_pages(pages: DataFrame) -> DataFrame:
    """One row per complete post element: page_id, article_pos, timestamp, text."""
    rows = pages.select("page_id", F.explode(_page_posts(F.col("html"))).alias("p"))
    return rows.select("page_id", "p.article_pos", "p.timestamp", "p.text")
