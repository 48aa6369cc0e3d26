"""DuckDB reference SQL for the attempt queries."""

from rostersift.plans.shared_sql import (
    CLASSIFIED_ATTEMPTS_CTE,
    LEDGER_CTE,
    RUN_COUNTERS,
)

ATTEMPT_CLASSIFICATION = f"""WITH {CLASSIFIED_ATTEMPTS_CTE}
SELECT seq, status, CASE WHEN status IS NOT NULL THEN outcome = 'success' END AS success, message
FROM judged"""

ATTEMPT_OUTCOMES = f"""WITH {CLASSIFIED_ATTEMPTS_CTE}
SELECT seq, run_id, account_id, url, outcome, new_status FROM kept"""

RUN_SUMMARY = f"""WITH {CLASSIFIED_ATTEMPTS_CTE}
SELECT run_id, {RUN_COUNTERS}, count(*) FILTER (seq > stop_seq) AS dropped,
       coalesce(max(reason) FILTER (seq = stop_seq), 'completed') AS ended
FROM cleanup_runs LEFT JOIN judged USING (run_id) GROUP BY run_id"""

FAILURE_REASONS = f"""WITH {CLASSIFIED_ATTEMPTS_CTE}
SELECT ts::DATE AS attempt_date, reason, count(*) AS failures,
       count(DISTINCT account_id) AS account_count, count(*) / max(day_total) AS day_share
FROM (SELECT *, count(*) OVER (PARTITION BY ts::DATE) AS day_total FROM kept)
WHERE reason IS NOT NULL GROUP BY ALL"""

DRY_RUN_VS_LIVE = f"""WITH {CLASSIFIED_ATTEMPTS_CTE}
SELECT dry.outcome AS dry_outcome, coalesce(live.outcome, 'none') AS live_outcome,
       count(*) AS attempt_count
FROM (SELECT * FROM kept WHERE dry_run) dry
ASOF LEFT JOIN (SELECT * FROM kept WHERE NOT dry_run) live
    ON live.account_id = dry.account_id AND live.url = dry.url AND live.seq > dry.seq
GROUP BY ALL"""

ATTEMPT_FATES = f"""WITH {CLASSIFIED_ATTEMPTS_CTE}, {LEDGER_CTE}
SELECT judged.seq, run_id, account_id, url,
       CASE WHEN judged.seq > stop_seq THEN 'after_run_end'
            WHEN new_status IS NULL THEN 'nothing_to_write'
            WHEN ledger.seq IS NULL THEN 'not_in_ledger'
            WHEN ledger.status NOT IN ('pending', 'failed') THEN 'not_outstanding'
            WHEN EXISTS (SELECT 1 FROM kept WHERE kept.account_id = judged.account_id
                         AND kept.url = judged.url AND kept.seq < judged.seq
                         AND kept.new_status <> 'failed') THEN 'finished_by_earlier_attempt'
            ELSE 'applied' END AS fate
FROM judged LEFT JOIN ledger USING (account_id, url)"""
