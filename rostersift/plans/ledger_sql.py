"""DuckDB SQL equivalents of the ledger queries."""

from rostersift.plans.shared_sql import (
    CRAWL_RESULTS_CTE,
    IS_FINISHED,
    IS_OUTSTANDING,
    CLASSIFIED_ATTEMPTS_CTE,
    LEDGER_CTE,
    OTHER_COUNT,
    RECOGNIZED_STATUSES,
    STATUS_COUNTS,
    UNREPLIED_CTE,
    normalize_url_sql,
)

_WRITES = "writes AS (SELECT DISTINCT * FROM status_log WHERE url IS NOT NULL)"
_IS_UNKNOWN = f"(status IN {RECOGNIZED_STATUSES}) IS NOT TRUE"

_NEW_LINES = f"""{LEDGER_CTE},
new_lines AS (
    SELECT url_lists.*, seq IS NOT NULL AS was_reset
    FROM url_lists LEFT JOIN ledger USING (account_id, url)
    WHERE url IS NOT NULL AND {_IS_UNKNOWN}
    QUALIFY row_number() OVER (PARTITION BY account_id, url ORDER BY load_id, line_no) = 1)"""


def _apply_attempts_sql(table: str) -> str:
    return f"""{CLASSIFIED_ATTEMPTS_CTE},
applied_writes AS (
    SELECT * FROM kept
    SEMI JOIN (SELECT * FROM {table} WHERE {IS_OUTSTANDING}) USING (account_id, url)
    WHERE new_status IS NOT NULL
    QUALIFY count(*) FILTER (new_status <> 'failed') OVER (
        PARTITION BY account_id, url ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0),
applied AS (
    SELECT account_id, url, arg_max(new_status, seq) AS status, arg_max(message, seq) AS message,
           arg_max(ts, seq) AS ts, count(*) AS writes, max(seq) AS attempt_seq
    FROM applied_writes GROUP BY account_id, url)"""


LEDGER_CURRENT = (
    f"WITH {LEDGER_CTE} SELECT account_id, url, status, message, ts, seq FROM ledger"
)

LEDGER_MERGE = f"""WITH {LEDGER_CTE}
SELECT account_id, url, status, message, ts, seq,
       CASE WHEN logged_at < '2025-09-01' THEN 'kept'
            WHEN first_logged < '2025-09-01' THEN 'replaced' ELSE 'inserted' END AS change
FROM ledger
JOIN (SELECT account_id, url, min(logged_at) AS first_logged FROM status_log GROUP BY ALL)
    USING (account_id, url)"""

LEDGER_SUMMARY = f"""WITH {LEDGER_CTE}
SELECT account_id, {STATUS_COUNTS}, {OTHER_COUNT}, count(*) AS total FROM ledger GROUP BY ALL"""

OUTSTANDING_URLS = f"""WITH {LEDGER_CTE}
SELECT account_id, url, status, seq FROM ledger WHERE {IS_OUTSTANDING}"""

STATUS_LOOKUP = f"""WITH {LEDGER_CTE}
SELECT load_id, line_no, account_id, url, seq IS NOT NULL AS in_ledger,
       CASE WHEN status IN {RECOGNIZED_STATUSES} THEN status END AS status
FROM url_lists LEFT JOIN ledger USING (account_id, url)"""

WORK_BATCHES = f"""WITH {LEDGER_CTE}
SELECT run_id, url, account_id, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS ordinal
FROM ledger JOIN cleanup_runs USING (account_id)
WHERE {IS_OUTSTANDING} AND run_id IN (SELECT max(run_id) FROM cleanup_runs GROUP BY account_id)
QUALIFY (NOT dry_run OR ordinal <= 5) AND (num_profiles IS NULL OR ordinal <= num_profiles)"""

NORMALIZE_PROFILE_URLS = f"""
SELECT load_id, line_no, url,
       CASE WHEN coalesce(url, '') = '' THEN 'missing'
            WHEN NOT contains(url, '/in/') THEN 'not_a_profile'
            WHEN NOT regexp_matches(url, '^(/|http)') THEN 'bad_start' ELSE 'ok' END AS verdict,
       {normalize_url_sql("url")} AS normalized_url
FROM url_lists"""

LOAD_REPORT = f"""WITH {_NEW_LINES}
SELECT load_id, listed.account_id, count(was_reset) AS new_count,
       count(listed.url) - count(was_reset) AS existing_count,
       count(*) - count(listed.url) AS rejected_count, count(listed.url) AS total_count
FROM url_lists listed LEFT JOIN new_lines USING (load_id, line_no) GROUP BY ALL"""

ENQUEUE_URLS = f"""WITH {_NEW_LINES}
SELECT account_id, url, 'pending' AS status, '' AS message, loaded_at AS ts, load_id, was_reset
FROM new_lines"""

INBOX_TO_LEDGER = f"""WITH {LEDGER_CTE}, {UNREPLIED_CTE}
SELECT DISTINCT account_id, url, ledger.status AS previous_status, {_IS_UNKNOWN} AS enqueued,
       CASE WHEN enqueued THEN 'pending' ELSE ledger.status END AS status
FROM matched LEFT JOIN ledger USING (account_id, url) WHERE from_count >= 3"""

CRAWL_TO_LEDGER = f"""WITH {LEDGER_CTE}, {CRAWL_RESULTS_CTE}
SELECT account_id, url, min(crawl_id) AS crawl_id, status AS previous_status,
       {_IS_UNKNOWN} AS enqueued
FROM crawled JOIN crawls USING (crawl_id) LEFT JOIN ledger USING (account_id, url)
WHERE NOT dry_run GROUP BY ALL"""

CLEANUP_JOB = f"""WITH {LEDGER_CTE}, {_apply_attempts_sql("ledger")}
SELECT account_id, url, coalesce(applied.status, ledger.status) AS status,
       coalesce(applied.message, ledger.message) AS message, coalesce(applied.ts, ledger.ts) AS ts,
       coalesce(writes, 0) AS writes
FROM ledger LEFT JOIN applied USING (account_id, url)"""

CLEANUP_CYCLE = f"""WITH {_NEW_LINES},
loaded AS (
    SELECT account_id, url, was_reset IS NOT NULL AS is_new,
           CASE WHEN is_new THEN 'pending' ELSE ledger.status END AS status
    FROM ledger FULL JOIN new_lines USING (account_id, url)),
{_apply_attempts_sql("loaded")}
SELECT account_id, count(*) AS total, count(*) FILTER (is_new) AS enqueued,
       {STATUS_COUNTS}, {OTHER_COUNT}
FROM (SELECT account_id, is_new, coalesce(applied.status, loaded.status) AS status
      FROM loaded LEFT JOIN applied USING (account_id, url))
GROUP BY account_id"""

WORK_QUEUE_JOB = f"""WITH {LEDGER_CTE}, {UNREPLIED_CTE}, {CRAWL_RESULTS_CTE},
offers AS (
    SELECT account_id, url, 'inbox' AS source, [1, -from_count, 0] AS place
    FROM matched WHERE from_count >= 3
    UNION ALL SELECT account_id, url, 'crawl', [2, crawl_id, ordinal]
    FROM crawled JOIN crawls USING (crawl_id) WHERE NOT dry_run
    UNION ALL SELECT account_id, url, 'list', [3, load_id, line_no]
    FROM url_lists WHERE url IS NOT NULL),
taken AS (
    SELECT offers.* FROM offers LEFT JOIN ledger USING (account_id, url) WHERE {_IS_UNKNOWN}
    QUALIFY row_number() OVER (PARTITION BY account_id, url ORDER BY place) = 1),
queued AS (
    SELECT account_id, url, CASE WHEN place IS NULL THEN ledger.status ELSE 'pending' END AS status,
           coalesce(source, 'log') AS source, coalesce(place, [0, seq, 0]) AS queued_at
    FROM ledger FULL JOIN taken USING (account_id, url)),
{_apply_attempts_sql("queued")},
worked AS (
    SELECT account_id, url, coalesce(applied.status, queued.status) AS status, source,
           attempt_seq, queued_at
    FROM queued LEFT JOIN applied USING (account_id, url))
SELECT account_id, url, status, source, row_number() OVER (
    PARTITION BY account_id ORDER BY attempt_seq NULLS FIRST, queued_at, url) AS ordinal
FROM worked WHERE {IS_OUTSTANDING}"""

RUN_LEDGER_REPORT = f"""WITH {LEDGER_CTE}, {_apply_attempts_sql("ledger")},
spans AS (
    SELECT kept.run_id, kept.account_id, min(seq) AS first_seq, max(seq) AS last_seq,
           count(applied_writes.url) AS writes
    FROM kept LEFT JOIN applied_writes USING (seq) GROUP BY ALL),
states AS (
    SELECT spans.run_id, account_id, url,
           coalesce(arg_max(new_status, step.seq) FILTER (step.seq < first_seq),
                    any_value(ledger.status), 'pending') AS at_start,
           coalesce(arg_max(new_status, step.seq) FILTER (step.seq <= last_seq),
                    any_value(ledger.status), 'pending') AS at_end
    FROM spans JOIN ledger USING (account_id) LEFT JOIN applied_writes step USING (account_id, url)
    GROUP BY ALL)
SELECT run_id, account_id,
       count(*) FILTER (at_start IN ('pending', 'failed')) AS outstanding_before, writes,
       count(*) FILTER (at_end IN ('pending', 'failed')) AS outstanding_after,
       count(*) FILTER (at_end = 'success') AS success,
       count(*) FILTER (at_end = 'failed') AS failed,
       count(*) FILTER (at_end = 'not_connected') AS not_connected
FROM spans LEFT JOIN states USING (run_id, account_id) GROUP BY ALL"""

STATUS_TRANSITIONS = f"""WITH {_WRITES}
SELECT from_status, to_status, count(*) AS write_count, count(DISTINCT account_id) AS account_count
FROM (SELECT account_id,
             CASE WHEN status IN {RECOGNIZED_STATUSES} THEN status ELSE 'unrecognized' END AS to_status,
             lag(to_status, 1, 'absent') OVER (PARTITION BY account_id, url ORDER BY seq)
                 AS from_status
      FROM writes)
GROUP BY ALL"""

STUCK_URLS = f"""WITH {_WRITES}
SELECT account_id, url, count(*) FILTER (in_streak) AS streak,
       count(*) FILTER (status = 'failed') AS total_failures,
       arg_min(logged_at, seq) FILTER (in_streak) AS failing_since,
       arg_max(coalesce(message, ''), seq) AS last_message
FROM (SELECT *, bool_and(status IS NOT DISTINCT FROM 'failed')
                    OVER (PARTITION BY account_id, url ORDER BY seq DESC) AS in_streak
      FROM writes)
GROUP BY ALL HAVING streak >= 3"""

LEDGER_DAILY_BACKLOG = f"""WITH {_WRITES},
days AS (
    SELECT account_id, logged_at::DATE AS log_date, count(*) AS write_count
    FROM writes GROUP BY ALL)
SELECT account_id, log_date, write_count, count(*) AS total,
       count(*) FILTER ({IS_OUTSTANDING}) AS outstanding,
       count(*) FILTER ({IS_FINISHED}) AS finished
FROM (SELECT * FROM days JOIN writes USING (account_id) WHERE logged_at::DATE <= log_date
      QUALIFY row_number() OVER (PARTITION BY account_id, log_date, url ORDER BY seq DESC) = 1)
GROUP BY ALL"""

LEDGER_URL_VARIANTS = f"""WITH {LEDGER_CTE}
SELECT account_id, {normalize_url_sql("url")} AS normalized_url, list(url ORDER BY url) AS variants,
       count(*) FILTER ({IS_OUTSTANDING}) AS outstanding,
       count(*) FILTER ({IS_FINISHED}) AS finished
FROM ledger WHERE normalized_url IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

LEDGER_CONTACT_AUDIT = f"""WITH {LEDGER_CTE},
checked AS (
    SELECT *, EXISTS (SELECT 1 FROM contacts c WHERE c.account_id = ledger.account_id
                      AND {normalize_url_sql("c.url")} = {normalize_url_sql("ledger.url")}) AS listed
    FROM ledger WHERE account_id IN (SELECT account_id FROM contacts))
SELECT account_id, url, status, 'still_listed' AS finding
FROM checked WHERE listed AND {IS_FINISHED}
UNION ALL
SELECT account_id, url, status, 'not_a_contact'
FROM checked WHERE NOT listed AND {IS_OUTSTANDING}"""

QUEUED_CONTACT_REVIEW = f"""WITH {LEDGER_CTE}, {UNREPLIED_CTE}
SELECT account_id, url, status, count(DISTINCT conversation_id) AS conversation_count,
       max(owner_at) AS owner_last_at
FROM ledger JOIN named USING (account_id, url)
JOIN (SELECT DISTINCT account_id, conversation_id, sender AS from_name
      FROM inbox WHERE sender <> owner_name) USING (account_id, from_name)
JOIN (SELECT account_id, conversation_id, max(sent_at) AS owner_at
      FROM inbox WHERE sender = owner_name GROUP BY ALL) USING (account_id, conversation_id)
WHERE {IS_OUTSTANDING} GROUP BY ALL"""
