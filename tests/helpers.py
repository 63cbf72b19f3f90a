"""Small builders of made-up crawl rows for tests."""

from __future__ import annotations

import datetime as dt

from crawlframe.schemas import FETCH_SCHEMA, SITE_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def fetch_rows(spark, rows):
    """rows: (fetch_id, url, attempt, status_code, content bytes|str|None)."""
    out = []
    for fetch_id, url, attempt, status, content in rows:
        if isinstance(content, str):
            content = content.encode("utf-8")
        host = url.split("/")[2].lower() if url and "://" in url else None
        out.append((fetch_id, url, host, attempt, status, content, "text/html", T0, T0))
    return spark.createDataFrame(out, FETCH_SCHEMA)


def site_rows(spark, domain="directory.example", site_id=1):
    base = f"https://www.{domain}"
    return spark.createDataFrame(
        [(site_id, domain, base, base + "/sitemaps/sitemap_index.xml", "CH", ["fr", "de", "it", "en"], "d",
          ["suivant", "next"], ["localbusiness", "professionalservice", "organization", "dentist", "physician", "store"])],
        SITE_SCHEMA,
    )
