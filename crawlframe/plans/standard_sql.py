"""Reference SQL (DuckDB dialect) for the standard jobs that SQL can state.

Each constant computes, over the tables registered as views under their own
names, what the job of the same purpose in ``crawlframe.plans.standard``
returns; tests compare the two. DuckDB's regular expressions are ASCII-only for
``\\s``, so white space is spelled out as Python's ``str.isspace`` set.
"""

# Python's white-space characters, as a regular-expression class.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_OUTCOMES = """
WITH numbered AS (
  SELECT url, attempt, status_code,
         row_number() OVER (PARTITION BY url, attempt ORDER BY fetch_id) AS rn
  FROM fetches
  WHERE url IS NOT NULL AND fetch_id IS NOT NULL AND attempt >= 1
), heads AS (
  SELECT url, attempt, status_code FROM numbered WHERE rn = 1
), firsts AS (
  SELECT url, min(attempt) FILTER (WHERE status_code IN (200, 404)) AS a FROM heads GROUP BY url
), outcomes AS (
  SELECT f.url,
         CASE WHEN f.a <= 3 AND h.status_code = 200 THEN 'ok'
              WHEN f.a <= 3 THEN 'not_found' ELSE 'failed' END AS outcome,
         CASE WHEN f.a <= 3 THEN f.a END AS decided_attempt,
         CASE WHEN f.a <= 3 THEN h.status_code END AS status_code
  FROM firsts f LEFT JOIN heads h ON h.url = f.url AND h.attempt = f.a
)
"""

RESOLVE_RESPONSES_SQL = _OUTCOMES + "SELECT url, outcome, decided_attempt, status_code FROM outcomes"

LATE_FETCH_RECORDS_SQL = """
SELECT DISTINCT fetch_id, url,
       CAST(floor((epoch_us(logged_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM fetches
WHERE fetch_id IS NOT NULL AND epoch_us(logged_at) - epoch_us(fetched_at) > 3600000000
"""

POSTAL_CODES_SQL = f"""
WITH lines AS (SELECT DISTINCT list_id, line_no, line FROM postal_lines),
stripped AS (
  SELECT list_id, line_no,
         regexp_replace(regexp_replace(
           CASE WHEN line_no = 1 THEN regexp_replace(line, '^\\x{{feff}}', '') ELSE line END,
           '^{_WS}+', ''), '{_WS}+$', '') AS code
  FROM lines
)
SELECT list_id, line_no, code FROM stripped WHERE code <> ''
"""

NORMALISED_POSTAL_CODES_SQL = f"""
SELECT DISTINCT list_id, code FROM (
  SELECT list_id, regexp_replace(code, '{_WS}+', '', 'g') AS code FROM ({POSTAL_CODES_SQL})
) WHERE code <> ''
"""

_HOSTS = """
hosts AS (
  SELECT url,
         lower(regexp_extract(regexp_extract(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1),
               '^(?:.*@)?(.*)$', 1), '^([^:]*)', 1)) AS host
  FROM (SELECT DISTINCT url FROM fetches WHERE url IS NOT NULL)
), owned AS (
  SELECT s.site_id, h.url FROM hosts h JOIN sites s
    ON h.host <> '' AND (h.host = lower(s.domain) OR ends_with(h.host, '.' || lower(s.domain)))
)
"""

SITE_OUTCOME_COUNTS_SQL = (
    _OUTCOMES.rstrip() + ",\n" + _HOSTS.strip() + """
SELECT o.site_id, r.outcome, count(*)::BIGINT AS urls
FROM owned o JOIN outcomes r ON r.url = o.url
GROUP BY o.site_id, r.outcome
"""
)

SITE_URLS_SQL = "WITH " + _HOSTS.strip() + "\nSELECT url FROM owned WHERE site_id = 1"

READ_CRAWL_SQL = """
SELECT DISTINCT fetch_id, url, attempt, status_code, content, fetched_at, logged_at
FROM fetches
WHERE url IS NOT NULL AND attempt IS NOT NULL AND fetch_id IS NOT NULL AND attempt >= 1
"""

# Distinct fetched URLs whose path language is 'fr' (or whose path is empty). The path is taken
# the way urllib splits a URL: leading controls and spaces dropped, tabs and line breaks removed,
# ';params' of the last segment left out; URLs with broken brackets in the authority are dropped.
LANGUAGE_FR_URLS_SQL = r"""
WITH cleaned AS (
  SELECT url, regexp_replace(regexp_replace(url, '^[\x00-\x20]+', ''), '[\t\r\n]', '', 'g') AS u
  FROM (SELECT DISTINCT url FROM fetches WHERE url IS NOT NULL)
), split AS (
  SELECT url,
         regexp_extract(u, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://([^/?#]*))?', 1) AS auth,
         regexp_replace(regexp_extract(u, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS path
  FROM cleaned
), segs AS (
  SELECT url, auth, list_filter(string_split(path, '/'), lambda x: x <> '') AS s FROM split
)
SELECT url FROM segs
WHERE (NOT (contains(auth, '[') OR contains(auth, ']'))
       OR regexp_matches(auth, '^([^@]*@)?\[(v[0-9A-Fa-f]+\.[^\]]+|[0-9A-Fa-f:.]+)\](:[^\[\]]*)?$'))
  AND (len(s) = 0
       OR lower(CASE WHEN s[1] = 'sitemaps' AND len(s) >= 2 THEN s[2] ELSE s[1] END) = 'fr')
"""

SITE_RETRY_PROFILE_SQL = """
WITH numbered AS (
  SELECT url, attempt, status_code,
         row_number() OVER (PARTITION BY url, attempt ORDER BY fetch_id) AS rn
  FROM fetches
  WHERE url IS NOT NULL AND fetch_id IS NOT NULL AND attempt >= 1
), firsts AS (
  SELECT url, min(attempt) FILTER (WHERE status_code IN (200, 404)) AS a
  FROM numbered WHERE rn = 1 GROUP BY url
), buckets AS (
  SELECT url, CASE WHEN a IS NULL THEN 'never' WHEN a >= 4 THEN '4+' ELSE CAST(a AS VARCHAR) END AS attempts
  FROM firsts
),
""" + _HOSTS.strip() + """
SELECT o.site_id, b.attempts, count(*)::BIGINT AS urls
FROM owned o JOIN buckets b ON b.url = o.url
GROUP BY o.site_id, b.attempts
"""
