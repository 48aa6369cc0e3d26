"""Compare sketch estimates with exact counts on data whose cardinality exceeds sketch capacity."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from rostersift.operators import sketches
from rostersift.sources.tables import read_table
from tests.support.frames import ORIGIN, to_multiset, table, write_table


@pytest.fixture(scope="module")
def rows():
    """Generate skewed messages with some nulls: a few profiles send many, and most send one."""
    rng = random.Random(0)

    def sample_skewed_id():
        return (
            int(rng.paretovariate(0.4)) if rng.random() < 0.4 else rng.getrandbits(40)
        )

    rows = [
        {
            "account_id": rng.randrange(3000),
            "conversation_id": rng.choice([f"c{rng.randrange(9)}"] * 9 + [None]),
            "sender": rng.choice(["Ann"] * 20 + ["Bo"] * 5 + ["Owner", None]),
            "profile": rng.choice([f"/in/p{sample_skewed_id()}"] * 9 + [None]),
            "sent_at": rng.choice(
                [datetime(2025, 1, 31, 23), datetime(2025, 2, 1), None]
            ),
        }
        for _ in range(150_000)
    ]
    rows.append(
        dict.fromkeys(rows[0]) | {"account_id": 1, "sent_at": datetime(2025, 3, 5)}
    )
    for row in rows:
        url_formats = (
            ["{}", ORIGIN + "{}", "{}?from=inbox"] if row["profile"] else ["/company/x"]
        )
        row["sender_url"] = rng.choice(url_formats).format(row["profile"])
    return rows


@pytest.fixture(scope="module")
def messages(spark, rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messages")
    for part in range(5):
        write_table(data_dir / f"{part}.parquet", "messages", rows[part::5])
    return read_table(spark, str(data_dir), "messages")


def test_monthly_distinct_counts_are_within_five_percent(rows, messages):
    rows_by_month = defaultdict(list)
    for row in rows:
        if row["sent_at"]:
            rows_by_month[row["sent_at"].date().replace(day=1)].append(row)
    estimates = sketches.summarize_monthly_activity(messages).collect()
    assert {estimate.month_start for estimate in estimates} == set(rows_by_month)
    for month_start, message_count, *approx_counts in estimates:
        month_rows = rows_by_month[month_start]
        conversation_keys = {
            (row["account_id"], row["conversation_id"]) for row in month_rows
        }
        distinct_sets = [
            {row["profile"] for row in month_rows} - {None},
            {key for key in conversation_keys if None not in key},
            {row["account_id"] for row in month_rows},
        ]
        assert message_count == len(month_rows)
        assert approx_counts == pytest.approx(
            [len(values) for values in distinct_sets], rel=0.05
        )


def test_duplicates_and_row_order_do_not_change_monthly_estimates(messages):
    original_df = messages.coalesce(1)
    duplicated_df = messages.union(messages).repartition(3)
    estimates = [
        to_multiset(sketches.summarize_monthly_activity(df).drop("message_count"))
        for df in (original_df, duplicated_df)
    ]
    assert estimates[0] == estimates[1]


@pytest.mark.parametrize("min_share", [0.0005, 0.02])
def test_finds_all_frequent_senders_within_error_bounds(rows, messages, min_share):
    exact_counts = Counter(ORIGIN + row["profile"] for row in rows if row["profile"])
    threshold = min_share * exact_counts.total()
    estimates = dict(sketches.find_frequent_senders(messages, min_share).collect())
    assert (
        set()
        < {url for url, count in exact_counts.items() if count >= threshold}
        <= set(estimates)
    )
    for url, estimate in estimates.items():
        assert exact_counts[url] >= threshold / 2
        assert abs(estimate - exact_counts[url]) <= threshold / 2


def test_quantile_rank_error_is_within_one_thousandth(spark, rows, messages):
    message_counts = Counter(
        (row["account_id"], row["conversation_id"], row["sender"]) for row in rows
    )
    unreplied_counts = [
        count
        for (account_id, conversation_id, sender), count in message_counts.items()
        if account_id < 2900
        and conversation_id
        and sender
        and not message_counts[account_id, conversation_id, "Owner"]
    ]
    accounts_df = table(
        spark,
        "accounts",
        *({"account_id": n, "owner_name": "Owner"} for n in range(2900)),
    )
    quantiles = sketches.estimate_unreplied_quantiles(messages, accounts_df).collect()
    assert [quantile.percent for quantile in quantiles] == [50, 75, 90, 95, 99]
    for percent, estimate, value_count in quantiles:
        assert value_count == len(unreplied_counts)
        assert sum(value < estimate for value in unreplied_counts) <= (
            percent / 100 + 0.001
        ) * len(unreplied_counts)
        assert sum(value <= estimate for value in unreplied_counts) >= (
            percent / 100 - 0.001
        ) * len(unreplied_counts)
