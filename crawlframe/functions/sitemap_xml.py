"""Sitemap bytes: gzip inflation and XML reading, in Arrow-batched UDFs.

Spark has no gzip function, and its XML functions neither reject a wrong root
element nor require the sitemap namespace, so these two steps run the standard
library's codecs over the (few) sitemap rows. Everything that decides which
sitemaps to follow or which entries to keep is native Spark.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions.slices import map_rows

# The sitemap protocol's namespace; entries must be in it, under any prefix.
SITEMAP_NS = "http://www.sitemaps.org/schemas/sitemap/0.9"
# Per kind of document: the element of an entry. Its loc child names the URL.
ENTRY_ELEMENTS = {"sitemapindex": "sitemap", "urlset": "url"}

INFLATED_TYPE = T.StructType(
    [T.StructField("content", T.BinaryType()), T.StructField("error", T.StringType())]
)
PARSED_TYPE = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("locs", T.ArrayType(T.StringType()))]
)


def inflate(url: str | None, body: bytes | None) -> dict:
    """Decompress a body whose URL ends in '.gz'; other bodies pass unchanged."""
    if body is None:
        return {"content": None, "error": None}
    if url is None or not url.endswith(".gz"):
        return {"content": body, "error": None}
    try:
        return {"content": gzip.decompress(body), "error": None}
    except (OSError, EOFError, zlib.error):
        return {"content": None, "error": "gzip"}


class _LocReader:
    """Reads a sitemap as a stream of elements, keeping the open ones and each loc as it closes, but no tree."""

    def __init__(self) -> None:
        self.kind: str | None = None
        self.locs: list[str] = []
        self.open: list[str] = []
        self.wanted: list[str] = []
        self.text: list[str] | None = None
        self.parser = expat.ParserCreate("utf-8", " ")  # names come as "namespace local"
        self.parser.StartElementHandler = self.start
        self.parser.EndElementHandler = self.end
        self.parser.CharacterDataHandler = self.characters

    def start(self, name: str, attributes: dict) -> None:
        if self.kind is None:
            self.kind = name.rpartition(" ")[2]
            if entry := ENTRY_ELEMENTS.get(self.kind):
                self.wanted = [name, f"{SITEMAP_NS} {entry}", f"{SITEMAP_NS} loc"]
        if self.text is not None:  # only what stands before a nested element names the URL
            self.finish_loc()
        self.open.append(name)
        if self.open == self.wanted:
            self.text = []

    def characters(self, data: str) -> None:
        if self.text is not None:
            self.text.append(data)

    def end(self, name: str) -> None:
        if self.text is not None:
            self.finish_loc()
        self.open.pop()

    def finish_loc(self) -> None:
        if loc := "".join(self.text).strip():
            self.locs.append(loc)
        self.text = None


def parse_sitemap(content: bytes | None) -> dict | None:
    """Classify a document by its root element and list its loc texts in document order."""
    if content is None:
        return None
    reader = _LocReader()
    try:
        reader.parser.Parse(content.decode("utf-8", errors="replace").encode("utf-8"), True)
    except expat.ExpatError:
        return {"kind": "malformed", "locs": []}
    finally:
        reader.parser = None  # it refers back to the reader, which would keep both until Python looks for such cycles
    return {"kind": reader.kind if reader.kind in ENTRY_ELEMENTS else "other", "locs": reader.locs}


@F.arrow_udf(INFLATED_TYPE)
def _inflate_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    return map_rows(inflate, INFLATED_TYPE, batches)


@F.arrow_udf(PARSED_TYPE)
def _parse_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return map_rows(parse_sitemap, PARSED_TYPE, ((contents,) for contents in batches))


_inflate = _inflate_udf.asNondeterministic()
_parse = _parse_udf.asNondeterministic()


def inflated(url: Column, body: Column) -> Column:
    return _inflate(url, body)


def parsed(content: Column) -> Column:
    return _parse(content)


# Ship this module's code inside the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
