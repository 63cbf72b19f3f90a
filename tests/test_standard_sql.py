"""The standard jobs against their reference SQL, on the samples and the odd sample."""

import datetime as dt
import os

import duckdb
import pytest

from crawlframe.plans import standard, standard_sql

CASES = [
    ("resolve_responses", standard.resolve_responses, standard_sql.RESOLVE_RESPONSES_SQL),
    ("late_fetch_records", standard.late_fetch_records, standard_sql.LATE_FETCH_RECORDS_SQL),
    ("read_postal_codes", standard.read_postal_codes_job, standard_sql.POSTAL_CODES_SQL),
    ("normalise_postal_codes", standard.normalise_postal_codes_job, standard_sql.NORMALISED_POSTAL_CODES_SQL),
    ("site_crawl_report", standard.site_crawl_report, standard_sql.SITE_OUTCOME_COUNTS_SQL),
    ("domain_filter", standard.domain_filter, standard_sql.SITE_URLS_SQL),
    ("read_crawl", standard.read_crawl, standard_sql.READ_CRAWL_SQL),
    ("site_retry_profile", standard.site_retry_profile, standard_sql.SITE_RETRY_PROFILE_SQL),
    ("language_filter", standard.language_filter, standard_sql.LANGUAGE_FR_URLS_SQL),
]


def norm(value):
    """Bytes and UTC timestamps in one form, whichever engine returned them."""
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def duck(sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["fetches", "sites", "postal_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return rows(con.execute(sql).fetchall())


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, sample, name, job, sql):
    folder = os.path.join(data_dir, sample)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sample} sample")
    got = rows(job(spark, folder).collect())
    assert got == duck(sql, folder)
