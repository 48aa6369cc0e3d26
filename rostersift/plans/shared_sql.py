"""DuckDB SQL fragments shared across queries."""

RECOGNIZED_STATUSES = (
    "('connected', 'not_connected', 'unknown', 'pending', 'success', 'failed')"
)
IS_OUTSTANDING = "(status IS NULL OR status IN ('pending', 'failed'))"
IS_FINISHED = "status IN ('success', 'not_connected')"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def normalize_url_sql(url: str) -> str:
    """Build a SQL expression that normalizes a profile URL, yielding null if it is invalid."""
    return f"""CASE WHEN contains({url}, '/in/') THEN
        CASE WHEN starts_with({url}, '/') THEN 'https://example.com' || split_part({url}, '?', 1)
             WHEN starts_with({url}, 'http') THEN split_part({url}, '?', 1) END END"""


LEDGER_CTE = """ledger AS (
    SELECT account_id, url, status, coalesce(message, '') AS message,
           coalesce(ts, logged_at) AS ts, seq, logged_at
    FROM status_log WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, url ORDER BY seq DESC) = 1)"""

UNREPLIED_CTE = """inbox AS (
    SELECT *,
           bool_or(sender = owner_name) OVER (PARTITION BY account_id, conversation_id) AS answered
    FROM messages JOIN accounts USING (account_id)
    WHERE conversation_id IS NOT NULL AND sender IS NOT NULL),
unreplied AS (
    SELECT account_id, conversation_id, sender AS from_name, count(*) AS from_count
    FROM inbox WHERE NOT answered GROUP BY ALL),
named AS (SELECT *, first_name || ' ' || last_name AS from_name FROM contacts),
matched AS (
    SELECT account_id, conversation_id, from_name, from_count, url
    FROM unreplied JOIN named USING (account_id, from_name) WHERE url IS NOT NULL)"""

PROFILE_OCCURRENCES_CTE = f"""saved AS (SELECT DISTINCT * FROM page_results),
entries AS (
    SELECT crawl_id, page_no, unnest(profiles) AS entry,
           generate_subscripts(profiles, 1)::INT AS card_pos
    FROM saved WHERE NOT timed_out AND error IS NULL),
sightings AS (
    SELECT * FROM (
        SELECT crawl_id, page_no, {normalize_url_sql("entry.url")} AS url, card_pos,
               regexp_replace(regexp_extract(coalesce(entry.name, ''), '^[^\\n•]*'),
                              '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS name,
               coalesce(nullif(entry.location, ''), 'Unknown') AS location
        FROM entries)
    WHERE url IS NOT NULL)"""

CRAWL_RESULTS_CTE = f"""{PROFILE_OCCURRENCES_CTE},
capped AS (
    SELECT *, coalesce(max_pages, CASE WHEN dry_run THEN 2 ELSE 100 END) AS page_cap FROM crawls),
judged_pages AS (
    SELECT crawl_id, page_no, row_number() OVER (PARTITION BY crawl_id ORDER BY page_no) AS turn,
           CASE WHEN page_no <> turn THEN 'missing_page'
                WHEN timed_out THEN 'timeout'
                WHEN error IS NOT NULL THEN 'error'
                WHEN found IS NULL THEN 'empty'
                WHEN page_no >= page_cap THEN 'cap'
                WHEN has_next IS NOT TRUE THEN 'last_page' END AS reason
    FROM saved JOIN capped USING (crawl_id)
    LEFT JOIN (SELECT DISTINCT crawl_id, page_no, true AS found FROM sightings)
        USING (crawl_id, page_no)
    WHERE page_no >= 1),
crawl_ends AS (
    SELECT crawl_id, arg_min(reason, turn) FILTER (reason IS NOT NULL) AS reason,
           coalesce(min(turn - (reason NOT IN ('cap', 'last_page'))::INT), count(*)) AS last_page
    FROM judged_pages GROUP BY crawl_id),
seen AS (
    SELECT sightings.* FROM sightings JOIN crawl_ends USING (crawl_id)
    WHERE page_no BETWEEN 1 AND last_page),
crawled AS (
    SELECT crawl_id, url, name, location, page_no,
           (row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, card_pos))::INT AS ordinal
    FROM (SELECT * FROM seen
          QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY page_no, card_pos) = 1))"""

HTTP_MESSAGE = """'HTTP ' || http_status || ' error when accessing ' || url || CASE http_status
    WHEN 403 THEN ' - Access forbidden (may be rate limited or blocked)'
    WHEN 429 THEN ' - Rate limited (too many requests)'
    WHEN 500 THEN ' - Server error'
    WHEN 503 THEN ' - Service unavailable' ELSE '' END"""

CLASSIFIED_ATTEMPTS_CTE = f"""judged AS (
    SELECT *, verdict[1] AS status, verdict[2] AS outcome, verdict[3] AS new_status,
           verdict[4] AS reason, verdict[5] AS message,
           min(seq) FILTER (timed_out OR http_status >= 400) OVER (PARTITION BY run_id) AS stop_seq
    FROM (SELECT DISTINCT *, CASE
        WHEN http_status >= 400 THEN [NULL, 'aborted', NULL, 'http_error', {HTTP_MESSAGE}]
        WHEN timed_out THEN [NULL, 'timeout', 'failed', 'timeout', 'Timeout after 90.0s']
        WHEN outer_error IS NOT NULL THEN
            [NULL, 'failed', 'failed', 'unexpected_error', 'Unexpected error: ' || outer_error]
        WHEN step_error IS NOT NULL THEN
            ['unknown', 'failed', 'failed', 'step_error', 'Error: ' || step_error]
        WHEN NOT coalesce(more_visible, false) AND connect_visible THEN
            ['not_connected', 'skipped', 'not_connected', NULL, 'Already not connected']
        WHEN NOT coalesce(more_visible, false) THEN
            ['unknown', 'failed', 'failed', 'status_unknown',
             'Could not determine connection status']
        WHEN NOT coalesce(remove_found, false) THEN
            ['connected', 'failed', CASE WHEN NOT dry_run THEN 'failed' END, 'no_remove_option',
             'Could not find ''Remove connection'' option']
        WHEN dry_run THEN
            ['connected', 'success', NULL, NULL,
             '[DRY RUN] Successfully found all selectors - would remove connection']
        WHEN connect_after OR NOT coalesce(more_after, false) THEN
            ['connected', 'success', 'success', NULL, 'Successfully removed']
        ELSE ['connected', 'failed', 'failed', 'not_verified', 'Removal verification failed']
        END AS verdict FROM attempts)),
kept AS (SELECT * FROM judged WHERE stop_seq IS NULL OR seq <= stop_seq)"""

RUN_COUNTERS = """
    count(*) FILTER (outcome = 'success' AND (seq > stop_seq) IS NOT TRUE) AS success,
    count(*) FILTER (outcome = 'failed' AND (seq > stop_seq) IS NOT TRUE) AS failed,
    count(*) FILTER (outcome = 'skipped' AND (seq > stop_seq) IS NOT TRUE) AS skipped"""

STATUS_COUNTS = """
    count(*) FILTER (status = 'success') AS success,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'not_connected') AS not_connected,
    count(*) FILTER (status = 'pending') AS pending"""

OTHER_COUNT = """count(*) FILTER (
    status IS NULL OR status NOT IN ('success', 'failed', 'not_connected', 'pending')) AS other"""
