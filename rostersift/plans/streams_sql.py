"""DuckDB SQL queries for the final results of the streaming jobs."""

from rostersift.plans.ledger_sql import ENQUEUE_URLS
from rostersift.plans.shared_sql import (
    CLASSIFIED_ATTEMPTS_CTE,
    LEDGER_CTE,
    RUN_COUNTERS,
    PROFILE_OCCURRENCES_CTE,
    STATUS_COUNTS,
    UNREPLIED_CTE,
)

STREAM_PROFILES = f"""WITH {PROFILE_OCCURRENCES_CTE}
SELECT crawl_id, url, name, location, page_no FROM sightings
QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY page_no, card_pos) = 1"""

STREAM_LEDGER = f"""WITH {LEDGER_CTE}, {CLASSIFIED_ATTEMPTS_CTE},
latest AS (
    SELECT * FROM judged WHERE new_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, url ORDER BY seq DESC) = 1)
SELECT account_id, url, coalesce(new_status, ledger.status) AS status,
       coalesce(latest.message, ledger.message) AS message, latest.seq AS attempt_seq
FROM ledger FULL JOIN latest USING (account_id, url)"""

# Lists in one micro-batch are processed in load order; across batches, the first load_id is kept.
STREAM_ENQUEUE = f"SELECT account_id, url, status, load_id FROM ({ENQUEUE_URLS})"

STREAM_LEDGER_TOTALS = f"""WITH {LEDGER_CTE}
SELECT account_id, {STATUS_COUNTS}, count(*) AS total FROM ledger GROUP BY ALL"""

STREAM_REMOVAL_CANDIDATES = f"""WITH {UNREPLIED_CTE}
SELECT DISTINCT account_id, conversation_id, from_name, url, from_count
FROM matched WHERE from_count >= 3"""

STREAM_RUN_PROGRESS = f"""WITH {CLASSIFIED_ATTEMPTS_CTE}
SELECT run_id, {RUN_COUNTERS}, stop_seq FROM judged GROUP BY run_id, stop_seq"""
