"""End-to-end CLI tests, from raw files to final totals, using synthetic exports and pages."""

import pytest

from rostersift.cli import main
from rostersift.jobs.ledger import open_ledger
from rostersift.sources.csv_lists import PROFILE_LIST
from rostersift.sources.versions import get_current_version
from tests.support.frames import to_multiset, write_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``~`` with ``tmp_path``."""
    return lambda command: main(command.replace("~", str(tmp_path)).split())


@pytest.fixture
def write(tmp_path):
    def write_file(name, text):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    return write_file


def read_saved_output(spark, folder):
    return spark.read.parquet(get_current_version(spark, str(folder)))


def test_exports_to_ledger_cleanup_end_to_end(spark, tmp_path, run, write):
    write(
        "in/1/messages/m.csv",
        "CONVERSATION ID,FROM\n" + "c,Ann Lee\nd,Bo Ray\n" * 2 + "d,Me\n",
    )
    write(
        "in/1/contacts/c.csv",
        "Notes:\n-\n\nFirst Name,Last Name,URL\nAnn,Lee,a\nBo,Ray,b\n",
    )
    write("more.csv", "Name,URL\nCy,c\n")
    attempt = {"url": "a", "more_visible": True, "remove_found": True}
    write_table(tmp_path / "attempts.parquet", "attempts", [attempt])

    assert (
        run("review --input ~/in --output ~/review --owner 1=Me --min-messages 2") == 0
    )
    assert run("queue-reviewed --list ~/review/candidates --ledger ~/ledger") == 0
    assert run("load --input ~/more.csv --account 1 --ledger ~/ledger") == 0
    assert run("batch --ledger ~/ledger --profiles 1 --save ~/batch") == 0
    assert run("cleanup --ledger ~/ledger --attempts ~/attempts.parquet") == 0
    assert run("status --ledger ~/ledger --url a --save ~/status") == 0

    assert to_multiset(
        read_saved_output(spark, tmp_path / "batch"), "url"
    ) == to_multiset([("a",)])
    assert to_multiset(
        read_saved_output(spark, tmp_path / "status"), "message"
    ) == to_multiset([("Successfully removed",)])
    ledger = open_ledger(spark, f"{tmp_path}/ledger").read()
    assert to_multiset(ledger, "url", "status") == to_multiset(
        [("a", "success"), ("c", "pending")]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_queue_reviewed_accepts_manually_edited_list(
    spark, tmp_path, run, write, line_end
):
    lines = ["from name,from count,URL,account_id", "Ann Lee,3,a,7", "Bo Ray,4,,7", ""]
    write("pruned.csv", line_end.join(lines))
    assert run("queue-reviewed --list ~/pruned.csv --ledger ~/ledger") == 0
    ledger = open_ledger(spark, f"{tmp_path}/ledger").read()
    assert to_multiset(ledger, "account_id", "url") == to_multiset([(7, "a")])


def test_extract_reads_folder_of_pages(spark, tmp_path, run, write, capsys):
    for page_no in (1, 2, 3, 4):
        card = f'<div data-view-name="people-search-result"><a href="/in/p{page_no}">P</a></div>'
        write(f"pages/9/{page_no}.html", f"<main>{card}</main><button>Next</button>")

    assert run("extract --input ~/pages --output ~/out --dry-run") == 0
    assert capsys.readouterr().out.count("https://example.com/in/p") == 2
    assert not (tmp_path / "out").exists()

    assert (
        run(
            "extract --input ~/pages --output ~/out --max-pages 3 --origin https://x.test"
        )
        == 0
    )
    urls = [row.url for row in PROFILE_LIST.read(spark, f"{tmp_path}/out").collect()]
    assert urls == [f"https://x.test/in/p{page_no}" for page_no in (1, 2, 3)]


def test_recovered_profiles_are_queued_with_receipts_and_looked_up(
    spark, tmp_path, run
):
    card = '<main><div data-view-name="people-search-result"><a href="/in/a">Ann</a>'
    (tmp_path / "pages/1").mkdir(parents=True)
    for page_no, html in enumerate(["", card], 1):
        (tmp_path / f"pages/1/{page_no}.html").write_text(html)
    assert run("recover --input ~/pages --output ~/out --save ~/report") == 0
    assert to_multiset(
        read_saved_output(spark, tmp_path / "report"), "page_no", "recovered"
    ) == to_multiset([(1, 0), (2, 1)])

    common_args = "--input ~/out/recovered --account 1 --ledger ~/ledger"
    assert run(f"load {common_args} --receipts ~/load") == 0
    assert run(f"look-up {common_args} --save ~/found") == 0
    assert to_multiset(
        read_saved_output(spark, tmp_path / "load/receipts"), "action"
    ) == to_multiset([("new",)])
    assert to_multiset(
        read_saved_output(spark, tmp_path / "found"), "status"
    ) == to_multiset([("pending",)])


def test_imported_status_can_be_overridden_and_superseded_versions_listed(
    spark, tmp_path, run
):
    write_table(
        tmp_path / "log.parquet", "status_log", [{"url": "a", "status": "pending"}]
    )
    assert run("import-log --status-log ~/log.parquet --ledger ~/ledger") == 0
    assert (
        run("set-status --ledger ~/ledger --account 1 --url a --status connected") == 0
    )
    assert run("import-log --status-log ~/log.parquet --ledger ~/ledger") == 0
    assert open_ledger(spark, f"{tmp_path}/ledger").version() == 2
    assert run("compact --ledger ~/ledger") == 0
    assert run("superseded --folder ~/ledger --save ~/out") == 0
    assert to_multiset(
        open_ledger(spark, f"{tmp_path}/ledger").read(), "status"
    ) == to_multiset([("connected",)])
    assert read_saved_output(spark, tmp_path / "out").count() == 2


def test_file_is_ingested_once_across_batch_and_streaming(spark, tmp_path, run, write):
    write("in/7/url_list/3.csv", "URL\na\nb\n")
    assert run("ingest --input ~/in --store ~/store") == 0
    write("in/7/url_list/4.csv", "URL\nc\n")
    assert (
        run("ingest --input ~/in --store ~/store --checkpoint ~/seen --save ~/out") == 0
    )
    assert to_multiset(read_saved_output(spark, tmp_path / "out")) == to_multiset(
        [(7, "url_list", 2, 0, 3, 4)]
    )


def test_check_filters_by_url(spark, tmp_path, run):
    visits = [{"url": url, "html": "<button>Connect</button>"} for url in "ab"]
    write_table(tmp_path / "visits.parquet", "profile_pages", visits)
    assert run("check --visits ~/visits.parquet --url b --save ~/out") == 0
    assert to_multiset(
        read_saved_output(spark, tmp_path / "out"), "url", "status"
    ) == to_multiset([("b", "not_connected")])


def test_load_rejects_list_without_url_column_and_logs_header(run, write, caplog):
    write("list.csv", "Name,Link\nAnn,a\n")
    assert run("load --input ~/list.csv --account 1 --ledger ~/ledger") == 0
    assert "missing_column" in caplog.text
    assert "['Name', 'Link']" in caplog.text


@pytest.mark.parametrize("name", ["missing", "missing.parquet"])
def test_missing_input_is_reported_without_creating_ledger(tmp_path, run, caplog, name):
    assert run(f"load --input ~/{name} --ledger ~/ledger") == 1
    assert "Input not found" in caplog.text
    assert not (tmp_path / "ledger").exists()


def test_stream_resumes_after_restart(spark, tmp_path, run):
    for seq in (1, 2):
        write_table(
            tmp_path / f"in/attempts.parquet/{seq}.parquet", "attempts", [{"seq": seq}]
        )
        assert (
            run("follow stream_run_progress --data ~/in --store ~/store --save ~/out")
            == 0
        )
        assert to_multiset(
            read_saved_output(spark, tmp_path / "out"), "failed"
        ) == to_multiset([(seq,)])


def test_query_runs_by_name(spark, tmp_path, run, odd_dir):
    assert run(f"query top_senders --data {odd_dir} --save ~/out") == 0
    assert read_saved_output(spark, tmp_path / "out").count() == 20


def test_all_result_rows_are_printed(run, write, capsys):
    urls = [f"u{number}" for number in range(45)]
    write("list.txt", "\n".join(["URL", *urls]))
    assert run("load --input ~/list.txt --account 1 --ledger ~/ledger") == 0
    for command in ("batch", "remaining"):
        capsys.readouterr()
        assert run(f"{command} --ledger ~/ledger") == 0
        output_lines = capsys.readouterr().out.splitlines()
        assert [line.split("\t")[1] for line in output_lines] == ["url", *urls]


@pytest.mark.parametrize(
    "load",
    ["load --account 1 --input", "queue-extracted --crawls ~/crawls.parquet --list"],
)
def test_only_profiles_from_latest_extraction_are_queued(
    spark, tmp_path, run, write, load
):
    write_table(tmp_path / "crawls.parquet", "crawls", [{"crawl_id": 9}])
    for name in ("dropped", "kept"):
        card = f'<div data-view-name="people-search-result"><a href="/in/{name}">P</a></div>'
        write("pages/9/1.html", f"<main>{card}</main>")
        assert run("extract --input ~/pages --output ~/out") == 0
    assert run(f"{load} ~/out --ledger ~/ledger") == 0
    ledger = open_ledger(spark, f"{tmp_path}/ledger").read()
    assert to_multiset(ledger, "url") == to_multiset([("https://example.com/in/kept",)])


def test_data_folder_jobs_share_one_ledger(spark, tmp_path, run, odd_dir):
    assert run("work-queue --data ~/missing --ledger ~/ledger") == 1
    assert not (tmp_path / "ledger").exists()
    for command in (
        f"work-queue --data {odd_dir}",
        f"queue-searches --data {odd_dir} --output ~/lists",
        f"cleanup-by-run --attempts {odd_dir}/attempts.parquet",
    ):
        assert run(f"{command} --ledger ~/ledger --save ~/out") == 0
        assert not read_saved_output(spark, tmp_path / "out").isEmpty()
