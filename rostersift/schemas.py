"""Input table schemas and key columns shared across jobs."""

ACCOUNT_KEY = ["account_id"]
CONVERSATION_KEY = ["account_id", "conversation_id"]
SENDER_KEY = ["account_id", "from_name"]
ACCOUNT_URL_KEY = ["account_id", "url"]
UPLOAD_KEY = ["file_id", "account_id"]
PAGE_KEY = ["crawl_id", "page_no"]
CRAWL_URL_KEY = ["crawl_id", "url"]

TABLE_SCHEMAS = {
    "accounts": "account_id bigint, owner_name string",
    "messages": """
        account_id bigint, conversation_id string, sender string, sender_url string,
        recipients string, sent_at timestamp_ntz, subject string, content string, folder string""",
    "contacts": """
        account_id bigint, first_name string, last_name string, url string, company string,
        job_title string, connected_on date""",
    "export_files": """
        file_id bigint, account_id bigint, kind string, uploaded_at timestamp_ntz,
        content string""",
    "url_lists": """
        load_id bigint, line_no int, account_id bigint, loaded_at timestamp_ntz, url string""",
    "status_log": """
        seq bigint, account_id bigint, url string, status string, message string,
        ts timestamp_ntz, logged_at timestamp_ntz""",
    "cleanup_runs": """
        run_id bigint, account_id bigint, dry_run boolean, num_profiles int,
        started_at timestamp_ntz""",
    "attempts": """
        seq bigint, run_id bigint, account_id bigint, dry_run boolean, ts timestamp_ntz,
        url string, http_status int, timed_out boolean, outer_error string, step_error string,
        more_visible boolean, connect_visible boolean, remove_found boolean,
        connect_after boolean, more_after boolean""",
    "crawls": """
        crawl_id bigint, account_id bigint, search_url string, dry_run boolean, max_pages int,
        started_at timestamp_ntz""",
    "captures": """
        crawl_id bigint, page_no int, captured_at timestamp_ntz, timed_out boolean, url string,
        http_status int, html string""",
    "page_results": """
        crawl_id bigint, page_no int, captured_at timestamp_ntz, timed_out boolean,
        has_next boolean, error string,
        profiles array<struct<url: string, name: string, location: string>>,
        stats struct<total_containers: int, final_count: int>""",
    "profile_pages": """
        visit_id bigint, account_id bigint, dry_run boolean, captured_at timestamp_ntz,
        url string, final_url string, http_status int, html string, html_after string""",
}
