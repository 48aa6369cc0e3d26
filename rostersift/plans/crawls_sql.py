"""DuckDB reference SQL for the crawl queries."""

from rostersift.plans.shared_sql import CRAWL_RESULTS_CTE, PROFILE_OCCURRENCES_CTE

CRAWL_PROFILES = f"WITH {CRAWL_RESULTS_CTE} SELECT * FROM crawled"

PAGE_PROFILES = f"""WITH {PROFILE_OCCURRENCES_CTE}
SELECT * FROM sightings
QUALIFY row_number() OVER (PARTITION BY crawl_id, page_no, url ORDER BY card_pos) = 1"""

CRAWL_STOPS = f"""WITH {CRAWL_RESULTS_CTE}
SELECT crawl_id, page_cap, coalesce(reason, 'missing_page') AS stop_reason,
       coalesce(last_page, 0)::INT AS pages_read, (pages_saved - pages_read)::INT AS pages_unused
FROM capped
JOIN (SELECT crawl_id, count(*) AS pages_saved FROM saved GROUP BY ALL) USING (crawl_id)
LEFT JOIN crawl_ends USING (crawl_id)"""

CRAWL_PROGRESS = f"""WITH {CRAWL_RESULTS_CTE}
SELECT crawl_id, page_no, profile_count, coalesce(first_seen, 0) AS new_profiles,
       (sum(first_seen) OVER (PARTITION BY crawl_id ORDER BY page_no))::BIGINT AS total_profiles
FROM (SELECT crawl_id, page_no, count(DISTINCT url) AS profile_count FROM seen GROUP BY ALL)
LEFT JOIN (SELECT crawl_id, page_no, count(*) AS first_seen FROM crawled GROUP BY ALL)
    USING (crawl_id, page_no)"""

CRAWL_REPORT_LINES = f"""WITH {CRAWL_RESULTS_CTE}
SELECT crawl_id, ordinal,
       repeat(' ', 4 - length(ordinal::VARCHAR)) || ordinal || '. '
       || name || repeat(' ', 40 - length(name)) || ' | '
       || location || repeat(' ', 30 - length(location)) || ' | ' || url AS line
FROM crawled"""

PROFILES_BY_LOCATION = f"""WITH {CRAWL_RESULTS_CTE}
SELECT crawl_id, location, count(*) AS profile_count,
       count(*) / sum(count(*)) OVER (PARTITION BY crawl_id) AS crawl_share
FROM crawled GROUP BY crawl_id, location"""

CRAWL_CHANGES = f"""WITH {CRAWL_RESULTS_CTE},
pairs AS (
    SELECT crawl_id, lag(crawl_id) OVER (PARTITION BY account_id, search_url ORDER BY crawl_id)
               AS previous_crawl_id
    FROM crawls WHERE NOT dry_run AND crawl_id IN (SELECT crawl_id FROM crawled)
    QUALIFY previous_crawl_id IS NOT NULL),
later AS (SELECT pairs.*, url, name, location FROM pairs JOIN crawled USING (crawl_id)),
earlier AS (
    SELECT pairs.*, url, name, location
    FROM pairs JOIN crawled ON crawled.crawl_id = previous_crawl_id)
SELECT crawl_id, url, previous_crawl_id,
       CASE WHEN earlier.name IS NULL THEN 'appeared' WHEN later.name IS NULL THEN 'disappeared'
            ELSE 'changed' END AS change,
       earlier.name AS old_name, later.name AS new_name,
       earlier.location AS old_location, later.location AS new_location
FROM later FULL JOIN earlier USING (crawl_id, previous_crawl_id, url)
WHERE old_name IS DISTINCT FROM new_name OR old_location IS DISTINCT FROM new_location"""

MERGE_PROFILES = f"""WITH {PROFILE_OCCURRENCES_CTE}
SELECT crawl_id, url, name, location, page_no > 2 AS added FROM sightings
QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY page_no, card_pos) = 1"""
