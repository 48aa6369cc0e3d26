"""DuckDB reference SQL for the inbox queries."""

from rostersift.plans.shared_sql import (
    WHITESPACE_PATTERN,
    UNREPLIED_CTE,
    normalize_url_sql,
)

_SUMMARY = """owned AS (SELECT * FROM messages JOIN accounts USING (account_id)),
summary AS (
    SELECT account_id, conversation_id, from_name, coalesce(from_count, 0) AS from_count,
           coalesce(user_count, 0) AS user_count
    FROM (SELECT DISTINCT account_id, conversation_id FROM owned)
    LEFT JOIN (SELECT account_id, conversation_id, count(*) AS user_count
               FROM owned WHERE sender = owner_name GROUP BY ALL)
        USING (account_id, conversation_id)
    LEFT JOIN (SELECT account_id, conversation_id, sender AS from_name, count(*) AS from_count
               FROM owned WHERE sender <> owner_name GROUP BY ALL)
        USING (account_id, conversation_id))"""


def _top_five_sql(column: str) -> str:
    return f"""
SELECT account_id, {column}, count(*) AS message_count,
       (row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, {column}))::INT
           AS ordinal
FROM messages WHERE {column} IS NOT NULL GROUP BY account_id, {column} QUALIFY ordinal <= 5"""


def _normalize_name_sql(name: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({name})), '{WHITESPACE_PATTERN}+', ' ', 'g'))"


REMOVAL_CANDIDATES = f"""WITH {UNREPLIED_CTE}
SELECT account_id, from_name, from_count, url FROM matched WHERE from_count >= 3"""

TOP_SENDERS = _top_five_sql("sender")

TOP_CONVERSATIONS = _top_five_sql("conversation_id")

CONVERSATION_SUMMARY = f"WITH {_SUMMARY} SELECT * FROM summary"

UNREPLIED_CONVERSATIONS = f"""WITH {_SUMMARY}
SELECT account_id, conversation_id, from_name, from_count,
       row_number() OVER (PARTITION BY account_id ORDER BY from_count DESC,
                          conversation_id NULLS LAST, from_name NULLS LAST) AS ordinal
FROM summary WHERE user_count = 0"""

NEVER_ANSWERED_SENDERS = f"""WITH {UNREPLIED_CTE}
SELECT account_id, from_name, sum(from_count)::BIGINT AS message_count,
       count(*) AS conversation_count, max(from_count) AS most_in_one
FROM unreplied
ANTI JOIN (SELECT account_id, sender AS from_name FROM inbox WHERE answered)
    USING (account_id, from_name)
GROUP BY ALL HAVING sum(from_count) >= 3"""

UNANSWERED_STREAKS = """
SELECT account_id, conversation_id, sender AS from_name, count(*) AS streak, owner_last_at,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM (SELECT *, max(sent_at) FILTER (sender = owner_name)
                    OVER (PARTITION BY account_id, conversation_id) AS owner_last_at
      FROM messages JOIN accounts USING (account_id)
      WHERE conversation_id IS NOT NULL AND sent_at IS NOT NULL)
WHERE sender <> owner_name AND (owner_last_at IS NULL OR sent_at > owner_last_at)
GROUP BY ALL HAVING count(*) >= 3"""

CROSS_ACCOUNT_SENDERS = f"""WITH {UNREPLIED_CTE},
by_profile AS (
    SELECT {normalize_url_sql("sender_url")} AS url, account_id, conversation_id, answered,
           count(*) AS sent
    FROM inbox WHERE sender <> owner_name GROUP BY ALL)
SELECT url, count(DISTINCT account_id) FILTER (NOT answered AND sent >= 3) AS accounts_flagging,
       count(DISTINCT account_id) AS accounts_messaged, sum(sent)::BIGINT AS message_count,
       accounts_flagging / accounts_messaged AS flag_share
FROM by_profile WHERE url IS NOT NULL GROUP BY url HAVING accounts_flagging >= 2"""

UNREPLIED_SENDER_MATCHES = f"""WITH {UNREPLIED_CTE}
SELECT account_id, conversation_id, from_name, from_count, count(first_name) AS contact_rows,
       count(DISTINCT named.url) AS url_count,
       CASE WHEN contact_rows = 0 THEN 'not_a_contact' WHEN url_count = 0 THEN 'no_url'
            WHEN url_count = 1 THEN 'unique' ELSE 'ambiguous' END AS resolution,
       CASE WHEN url_count = 1 THEN max(named.url) END AS url
FROM unreplied LEFT JOIN named USING (account_id, from_name)
GROUP BY account_id, conversation_id, from_name, from_count"""

INBOX_FUNNEL = f"""WITH {UNREPLIED_CTE}
SELECT account_id,
    (SELECT count(*) FROM messages WHERE account_id = a.account_id) AS message_rows,
    (SELECT count(*) FROM contacts WHERE account_id = a.account_id) AS contact_rows,
    (SELECT count(DISTINCT (conversation_id, sender)) FROM inbox
     WHERE account_id = a.account_id AND sender <> owner_name) AS sender_pairs,
    (SELECT count(*) FROM unreplied WHERE account_id = a.account_id) AS unreplied_pairs,
    (SELECT count(*) FROM matched WHERE account_id = a.account_id) AS matched_rows,
    (SELECT count(*) FROM matched
     WHERE account_id = a.account_id AND from_count >= 3) AS candidate_rows,
    (SELECT count(DISTINCT url) FROM matched
     WHERE account_id = a.account_id AND from_count >= 3) AS candidate_urls
FROM accounts a"""

CANDIDATE_THRESHOLD_SWEEP = f"""WITH {UNREPLIED_CTE}
SELECT threshold::INT AS threshold,
       count(DISTINCT (account_id, url)) FILTER (url IS NOT NULL) AS contact_count,
       count(DISTINCT account_id) AS account_count
FROM range(1, 11) thresholds(threshold) LEFT JOIN matched ON from_count >= threshold GROUP BY ALL"""

CANDIDATE_REVIEW_SHEET = f"""WITH {UNREPLIED_CTE},
evidence AS (
    SELECT account_id, from_name, count(DISTINCT conversation_id) AS conversation_count,
           count(*) AS message_count, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
           first(content ORDER BY sent_at DESC NULLS LAST, content DESC NULLS LAST) AS last_content
    FROM (SELECT *, sender AS from_name FROM inbox)
    JOIN unreplied USING (account_id, conversation_id, from_name)
    WHERE from_count >= 3 GROUP BY ALL)
SELECT account_id, from_name, url, conversation_count, message_count, first_sent, last_sent,
       last_content, count(*) OVER (PARTITION BY account_id, from_name) > 1 AS has_namesake
FROM evidence
JOIN (SELECT DISTINCT account_id, from_name, url FROM matched) USING (account_id, from_name)"""

LOOSE_NAME_MATCHES = f"""WITH {UNREPLIED_CTE}
SELECT s.account_id, s.from_name, c.from_name AS full_name, c.url, max(from_count) AS from_count
FROM (SELECT * FROM unreplied ANTI JOIN matched USING (account_id, from_name)) s
JOIN named c ON c.account_id = s.account_id AND {_normalize_name_sql("c.from_name")} = {_normalize_name_sql("s.from_name")}
WHERE from_count >= 3 AND c.url IS NOT NULL GROUP BY ALL"""

CANDIDATES_BY_PROFILE_URL = f"""WITH by_profile AS (
    SELECT account_id, conversation_id, {normalize_url_sql("sender_url")} AS url
    FROM messages JOIN accounts USING (account_id) WHERE conversation_id IS NOT NULL
    QUALIFY count(*) FILTER (sender = owner_name)
        OVER (PARTITION BY account_id, conversation_id) = 0)
SELECT account_id, conversation_id, url, count(*) AS from_count
FROM by_profile
SEMI JOIN (SELECT account_id, {normalize_url_sql("url")} AS url FROM contacts) USING (account_id, url)
GROUP BY ALL HAVING count(*) >= 3"""

CANDIDATES_BY_COMPANY = f"""WITH {UNREPLIED_CTE}
SELECT company, count(DISTINCT (account_id, url)) AS contact_count,
       count(DISTINCT (account_id, url)) FILTER (from_count >= 3) AS candidate_count,
       candidate_count / contact_count AS candidate_share
FROM named JOIN accounts USING (account_id) LEFT JOIN unreplied USING (account_id, from_name)
WHERE url IS NOT NULL GROUP BY company"""

AMBIGUOUS_CONTACT_NAMES = """
SELECT account_id, first_name || ' ' || last_name AS full_name, count(DISTINCT url) AS url_count,
       list_sort(list(DISTINCT url)) AS urls
FROM contacts WHERE url IS NOT NULL AND full_name IS NOT NULL GROUP BY ALL HAVING url_count >= 2"""

IDENTITY_GROUPS = f"""WITH RECURSIVE ties AS (
    SELECT * FROM (
        SELECT account_id, sender AS name, {normalize_url_sql("sender_url")} AS url FROM messages
        UNION SELECT account_id, first_name || ' ' || last_name, {normalize_url_sql("url")} FROM contacts)
    WHERE name IS NOT NULL AND url IS NOT NULL),
links AS (
    SELECT DISTINCT account_id, a.url AS via, b.url AS other
    FROM ties a JOIN ties b USING (account_id, name)),
reach(account_id, url, via) AS (
    SELECT account_id, url, url FROM ties
    UNION SELECT account_id, url, other FROM reach JOIN links USING (account_id, via)),
members AS (SELECT account_id, url, min(via) AS group_url FROM reach GROUP BY ALL)
SELECT account_id, url, group_url, url_count, name_count
FROM members JOIN (
    SELECT account_id, group_url, count(DISTINCT url) AS url_count,
           count(DISTINCT name) AS name_count
    FROM members JOIN ties USING (account_id, url) GROUP BY ALL) USING (account_id, group_url)"""
