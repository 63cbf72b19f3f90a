"""URL expressions: split a URL the way Python's ``urllib.parse.urlparse`` does, natively.

The split follows RFC 3986 appendix B with Python's scheme rule, after removing
leading C0/space characters and tabs and line breaks. ``;params`` of the last
path segment are not part of the path. A URL whose authority has unbalanced or
invalid brackets cannot be parsed; every predicate built on these expressions
drops it instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"


def clean(url: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(url, r"^[\x{00}-\x{20}]+", ""), r"[\t\r\n]", "")


def has_authority(url: Column) -> Column:
    return F.regexp_extract(clean(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//", 0) != ""


def authority(url: Column) -> Column:
    return F.regexp_extract(clean(url), _SPLIT, 2)


def raw_path(url: Column) -> Column:
    return F.regexp_extract(clean(url), _SPLIT, 3)


def path(url: Column) -> Column:
    """The path without the ``;params`` of its last segment."""
    return F.regexp_replace(raw_path(url), r";[^/]*$", "")


def query(url: Column) -> Column:
    return F.regexp_extract(clean(url), _SPLIT, 4)


def parsable(url: Column) -> Column:
    """False when the authority has unbalanced or malformed brackets."""
    auth = authority(url)
    has_open = auth.contains("[")
    has_close = auth.contains("]")
    good_bracket = auth.rlike(r"^([^@]*@)?\[(v[0-9A-Fa-f]+\.[^\]]+|[0-9A-Fa-f:.]+)\](:[^\[\]]*)?$")
    return url.isNotNull() & ~((has_open | has_close) & ~(has_open & has_close & good_bracket))


def host(url: Column) -> Column:
    """Lower-cased host without user info, port or IPv6 brackets."""
    hostport = F.regexp_extract(authority(url), r"^(?:.*@)?(.*)$", 1)
    bracketed = F.regexp_extract(hostport, r"^\[([^\]]*)\]", 1)
    plain = F.regexp_extract(hostport, r"^([^:]*)", 1)
    return F.lower(F.when(hostport.startswith("["), bracketed).otherwise(plain))


def segments(url: Column) -> Column:
    """Non-empty parts of the path split on '/'."""
    return F.array_remove(F.split(path(url), "/"), "")


def query_values(url: Column, name: str) -> Column:
    """All decoded values of one query parameter, as ``parse_qs`` returns them.

    Pairs are split on '&'; a pair without '=' or with an empty value is
    skipped; '+' means a space and percent escapes decode as UTF-8. A '%' that
    begins no escape stands for itself; a value whose escapes are not valid
    UTF-8 is kept with only '+' decoded.
    """
    pairs = F.split(query(url), "&")

    def decode(x: Column) -> Column:
        return F.coalesce(F.try_url_decode(F.regexp_replace(x, "%(?![0-9A-Fa-f]{2})", "%25")), F.replace(x, F.lit("+"), F.lit(" ")))

    def value_of(p: Column) -> Column:
        return F.regexp_extract(p, r"(?s)^[^=]*=(.*)$", 1)

    named = F.filter(
        pairs,
        lambda p: p.contains("=")
        & (F.length(value_of(p)) > 0)
        & (decode(F.substring_index(p, "=", 1)) == F.lit(name)),
    )
    return F.transform(named, lambda p: decode(value_of(p)))


def host_suffixes(host_col: Column) -> Column:
    """The host and every dotted suffix of it: 'www.a.example' gives itself, 'a.example', 'example'."""
    parts = F.split(host_col, r"\.")
    n = F.size(parts)
    return F.when(
        n > 0,
        F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(parts, i, n - i + F.lit(1)), ".")),
    ).otherwise(F.array())


def on_domain(url: Column, domain: Column) -> Column:
    """Host equal to ``domain`` or one of its subdomains (dot boundary); ports do not matter."""
    h = host(url)
    d = F.lower(domain)
    return parsable(url) & has_authority(url) & ((h == d) | h.endswith(F.concat(F.lit("."), d)))
