"""Page facts: what an HTML page contains, read once per page in an Arrow-batched UDF.

Spark has no HTML parser, so this is the one place where Python looks at page
markup. It uses the standard library's tokenizer with a lenient tree rule
(void elements never open, an end tag closes everything above its match, a
stray end tag is ignored, character references are decoded) and reports plain
facts in document order. It makes no business decision: choosing a name, a
phone number or a next page is done by native Spark expressions over these
facts (see ``crawlframe.operators.pages``).
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions.slices import map_rows

# Elements that never take children (HTML void elements plus legacy ones).
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is not part of an element's visible text.
NON_TEXT_CONTAINERS = frozenset(["script", "style"])
LINK_TAGS = frozenset(["a", "link", "button"])

LINK_TYPE = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("rel", T.ArrayType(T.StringType())),
        T.StructField("testid", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("abs_url", T.StringType()),
        T.StructField("abs_stripped", T.StringType()),
    ]
)

PAGE_FACTS_TYPE = T.StructType(
    [
        T.StructField("links", T.ArrayType(LINK_TYPE)),
        T.StructField("ld_json", T.ArrayType(T.StringType())),
        T.StructField("h1_texts", T.ArrayType(T.StringType())),
        T.StructField("has_h1", T.BooleanType()),
        T.StructField("address_texts", T.ArrayType(T.StringType())),
        T.StructField("has_address", T.BooleanType()),
        T.StructField("digit_texts", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

_DIGIT = re.compile(r"\d")


def _resolve(base: str, href: str | None) -> str | None:
    if not href:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return None


class _FactCollector(HTMLParser):
    def __init__(self, page_url: str) -> None:
        super().__init__(convert_charrefs=True)
        self.page_url = page_url
        self.stack: list[dict] = []
        self.open_tags: Counter[str] = Counter()
        self.readers: list[dict] = []  # the open elements that take in text
        self.scripts: list[dict] = []  # the open JSON-LD scripts
        self.pending: list[str] = []
        self.links: list[dict] = []
        self.ld_json: list[str] = []
        self.h1: dict | None = None
        self.address: dict | None = None
        self.digit_texts: list[str] = []

    # -- text nodes -------------------------------------------------------
    def _flush(self) -> None:
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        if _DIGIT.search(text):
            self.digit_texts.append(text)
        if any(self.open_tags[tag] for tag in NON_TEXT_CONTAINERS):
            if self.scripts:
                self.scripts[-1]["ld"].append(text)
            return
        for entry in self.readers:
            entry["texts"].append(text)

    def handle_data(self, data: str) -> None:
        self.pending.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush()
        if _DIGIT.search(data):
            self.digit_texts.append(data)

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    def unknown_decl(self, data: str) -> None:
        self._flush()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section like ``<![name[...]]>`` is skipped like a comment, also if its name is unknown."""
        end = self.rawdata.find(">", i)
        if end < 0:
            return -1
        self.unknown_decl(self.rawdata[i + 3 : end])
        return end + 1

    # -- elements ---------------------------------------------------------
    def _open(self, tag: str, attrs: list) -> dict:
        attr = {}
        for key, value in attrs:
            attr[key] = "" if value is None else value
        entry: dict = {"tag": tag}
        if tag in LINK_TAGS:
            href = attr.get("href")
            rel = attr.get("rel")
            link = {
                "tag": tag,
                "href": href,
                "rel": rel.split() if rel is not None else None,
                "testid": attr.get("data-testid"),
                "text": None,
                "abs_url": _resolve(self.page_url, href),
                "abs_stripped": _resolve(self.page_url, href.strip() if href is not None else None),
            }
            self.links.append(link)
            entry["link"] = link
            entry["texts"] = []
        elif tag == "h1" and self.h1 is None:
            entry["texts"] = []
            self.h1 = entry
        elif tag == "address" and self.address is None:
            entry["texts"] = []
            self.address = entry
        elif tag == "script" and attr.get("type") == "application/ld+json":
            entry["ld"] = []
        return entry

    def _close(self, entry: dict) -> None:
        link = entry.get("link")
        if link is not None:
            link["text"] = "".join(t.strip() for t in entry["texts"] if t.strip())
        ld = entry.get("ld")
        if ld is not None:
            self._take_json("".join(ld))

    def _take_json(self, text: str) -> None:
        if not text:
            return
        try:
            value = json.loads(text, parse_constant=_reject_constant)
            written = json.dumps(value, ensure_ascii=False, allow_nan=False)
            # Escapes can name half of a surrogate pair, which no UTF-8 text can hold.
            self.ld_json.append(written.encode("utf-16", "surrogatepass").decode("utf-16", "replace"))
        except (ValueError, RecursionError):
            return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._flush()
        entry = self._open(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._close(entry)
            return
        self.stack.append(entry)
        self.open_tags[tag] += 1
        if "texts" in entry:
            self.readers.append(entry)
        if "ld" in entry:
            self.scripts.append(entry)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self._flush()
        self._close(self._open(tag, attrs))

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        if self.open_tags[tag]:
            while self._close_last() != tag:
                pass

    def _close_last(self) -> str:
        entry = self.stack.pop()
        self.open_tags[entry["tag"]] -= 1
        for kept in (self.readers, self.scripts):
            if kept and kept[-1] is entry:
                kept.pop()
        self._close(entry)
        return entry["tag"]

    def finish(self) -> None:
        self.close()
        self._flush()
        while self.stack:
            self._close_last()


def _reject_constant(name: str):
    raise ValueError(name)


def collect_facts(page_url: str | None, html: str | None) -> dict | None:
    """Facts of one page as a dict matching ``PAGE_FACTS_TYPE``."""
    if html is None:
        return None
    collector = _FactCollector(page_url or "")
    error = None
    try:
        collector.feed(html)
        collector.finish()
    except Exception as exc:  # a tokenizer failure marks the page, never the job
        error = f"{type(exc).__name__}: {exc}"[:200]
    h1 = collector.h1
    address = collector.address
    return {
        "links": collector.links,
        "ld_json": collector.ld_json,
        "h1_texts": h1["texts"] if h1 else [],
        "has_h1": h1 is not None,
        "address_texts": address["texts"] if address else [],
        "has_address": address is not None,
        "digit_texts": collector.digit_texts,
        "error": error,
    }


@F.arrow_udf(PAGE_FACTS_TYPE)
def _page_facts_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    return map_rows(collect_facts, PAGE_FACTS_TYPE, batches)


page_facts_udf = _page_facts_udf.asNondeterministic()


def page_facts(url: Column, html: Column) -> Column:
    """Column of ``PAGE_FACTS_TYPE`` for a page's URL and decoded HTML."""
    return page_facts_udf(url, html)


# Ship this module's code inside the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
