"""Random low-cardinality tables that force duplicates, ties and other edge cases.

All names, messages, files and pages are synthetic, and many are intentionally malformed.
"""

import random
from datetime import date, datetime, timedelta

from tests.support.frames import ORIGIN

OWNER = "Olga Owner"
# The first account is a hot key, and the last has no row in the accounts table.
ACCOUNTS = [2**40, 2**40, 2**40, 2, -3, 99]
PEOPLE = [
    ("Ann", "Lee"),
    ("ann", "LEE"),
    ("Ann ", "Lee"),
    ("Bo", "Bé"),
    ("Bo", "Be\u0301"),
    ("Cy", 'O"Neil, Jr'),
    ("Di\nDo", "Ray\\"),
    ("Ed", "🌱"),
    ("Ed", "～"),
    ("", ""),
    ("Olga", "Owner"),
    ("Flo", None),
    (None, "Gil"),
    ("Hal", "NA"),
]
SENDERS = [f"{first} {last}" for first, last in PEOPLE[:10]] + [
    "ANN\xa0 lee",
    "Flo",
    "",
    None,
]
URLS = [
    *(f"{ORIGIN}/in/p{number}" for number in range(12)),
    "/in/p1",
    "/in/p1?x=1",
    f"{ORIGIN}/in/p2?a=/b",
    f"{ORIGIN}/in/p3/",
    "/in/p4#top",
    "/x?u=/in/a",
    "/in/🌱",
    "/in/～",
    " /in/p1",
    "www.example.com/in/p5",
    "/company/c",
    "HTTP://X/IN/P",
    "",
    None,
]
STATUSES = [
    "pending",
    "failed",
    "failed",
    "failed",
    "failed",
    "success",
    "not_connected",
    "connected",
    "unknown",
    "done",
    "SUCCESS",
    "",
    None,
]
DISPLAY_NAMES = [
    "Ann • 1st",
    "\nBo",
    "\xa0Cy\u2003\nBoss",
    "Di 🌱",
    "x" * 50,
    '"Ed", Jr',
    "",
    None,
]
LOCATIONS = ["Oslo", "oslo", " ", "Rome, IT\r\nEU", "y" * 40, "", None]
CSV_VALUES = [
    "plain",
    " padded ",
    '"a,b"',
    '"say ""hi"""',
    '"two\nlines"',
    '"crlf\r\ninside"',
    'mid"quote',
    '"closed"tail',
    "back\\",
    '"back\\"',
    "lone\rreturn",
    "N/A",
    '"NA"',
    '""',
    "",
    "é🌱",
    "2025-08-14 09:05:00 UTC",
    "2025-02-30 09:05:00 UTC",
    "05 Mar 2021",
    "31 Feb 2021",
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    return {
        "accounts": [
            {"account_id": account_id, "owner_name": OWNER}
            for account_id in (2**40, 2, -3, 7)
        ],
        "messages": generator.with_copies(generator.messages()),
        "contacts": generator.with_copies(generator.contact() for _ in range(60)),
        "export_files": [generator.upload(file_id) for file_id in range(90)],
        "url_lists": list(generator.url_lists()),
        "status_log": generator.with_copies(
            generator.write(seq * 7) for seq in range(-20, 400)
        ),
        "cleanup_runs": [generator.run(run_id) for run_id in range(32)],
        "attempts": generator.with_copies(
            generator.attempt(seq * 3) for seq in range(400)
        ),
        "crawls": [generator.crawl(crawl_id) for crawl_id in range(2, 45)],
        "captures": generator.with_copies(generator.pages(generator.capture)),
        "page_results": generator.with_copies(generator.pages(generator.page_result)),
        "profile_pages": [generator.visit(visit_id) for visit_id in range(150)],
    }


class _RowGenerator(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def flag(self):
        return self.choice([True, True, False, None])

    def rarely(self, *values, otherwise=None):
        return self.choice(values) if self.chance(0.06) else otherwise

    def time(self):
        return datetime(2025, 8, 29) + timedelta(hours=12 * self.randrange(12))

    def with_copies(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        self.shuffle(rows)
        return rows

    def messages(self):
        for _ in range(260):
            conversation = {
                "account_id": self.choice(ACCOUNTS),
                "conversation_id": self.choice(
                    [None, "", "🌱", *(f"c{n}" for n in range(25))]
                ),
                "sender": OWNER if self.chance(0.1) else self.choice(SENDERS),
                "sender_url": self.choice(URLS),
            }
            for _ in range(self.choice([1, 1, 2, 3, 4, 12])):
                content = self.choice(["buy now", "🌱", "～", "", None])
                yield conversation | {
                    "sent_at": self.rarely(None, otherwise=self.time()),
                    "content": content,
                }

    def contact(self):
        first_name, last_name = self.choice(PEOPLE)
        return {
            "account_id": self.choice(ACCOUNTS[:-2] + ACCOUNTS[-1:]),
            "first_name": first_name,
            "last_name": last_name,
            "url": self.choice(URLS),
            "company": self.choice(["Acme", "ACME", "", None]),
            "connected_on": self.choice([date(2021, 3, 5), None]),
        }

    def upload(self, file_id):
        kind = self.choice(
            ["messages", "messages", "contacts", "contacts", "url_list", "other"]
        )
        values_by_header = {
            "CONVERSATION ID": ["c1", "c2", "c3"],
            "FROM": [
                "Ann Lee",
                "Ann Lee",
                '"Ann Lee"',
                "Bo NA",
                self.rarely(OWNER, otherwise=""),
            ],
            "First Name": ["Ann", "Bo"],
            "Last Name": ["Lee", "NA"],
            "URL": URLS[:-1],
        }
        headers = {
            "messages": [
                "CONVERSATION ID",
                "FROM",
                "DATE",
                "CONTENT",
                "CONTENT",
                "Extra",
            ],
            "contacts": ["First Name", "Last Name", "URL", "Connected On", "Position"],
        }.get(kind, self.choice([["URL"], ["Name", "URL"], [" URL"]]))
        headers = [
            self.rarely(header.lower(), f'"{header}"', otherwise=header)
            for header in headers
        ]
        self.shuffle(headers)
        lines = [",".join(headers)]
        for _ in range(self.choice([0, 3, 8, 25, 25])):
            values = [
                self.choice(values_by_header.get(header, CSV_VALUES))
                for header in headers
            ]
            lines.append(",".join(self.rarely(values[:1], [], otherwise=values)))
        if kind == "contacts" and self.chance(0.9):
            lines = ["Notes:", 'an "odd quote', "", *lines]
        line_end = self.choice(["\n", "\r\n"])
        suffix = self.rarely(
            f'{line_end}"open',
            f"{line_end},,,,,,,,",
            otherwise=self.choice(["", line_end, line_end * 2]),
        )
        content = self.choice(["", "\ufeff"]) + line_end.join(lines) + suffix
        return {
            "file_id": file_id,
            "account_id": self.choice(ACCOUNTS),
            "kind": kind,
            "uploaded_at": self.time(),
            "content": self.rarely(None, "", "\ufeff\r\n", otherwise=content),
        }

    def url_lists(self):
        for load_id in range(12):
            load = {"load_id": load_id, "account_id": self.choice([*ACCOUNTS, 7])}
            for line_no in range(1, 13):
                yield load | {
                    "line_no": line_no,
                    "url": self.choice(URLS),
                    "loaded_at": self.time(),
                }

    def ledger_key(self):
        if self.chance(0.3):
            return {"account_id": ACCOUNTS[0], "url": URLS[0]}
        return {"account_id": self.choice(ACCOUNTS), "url": self.choice(URLS)}

    def write(self, seq):
        return self.ledger_key() | {
            "seq": seq,
            # End the log with consecutive failures so that some URLs remain stuck.
            "status": "failed" if seq > 2500 else self.choice(STATUSES),
            "message": self.choice(["Error: 1", "Timeout", "", None]),
            "ts": self.choice([self.time(), None]),
            "logged_at": self.time(),
        }

    def run(self, run_id):
        return {
            "run_id": run_id,
            "account_id": self.choice(ACCOUNTS),
            "dry_run": self.chance(0.3),
            "num_profiles": self.choice([None, None, None, 7, 2, 0, -1]),
        }

    def attempt(self, seq):
        key = self.ledger_key()
        flags = [
            "more_visible",
            "connect_visible",
            "remove_found",
            "connect_after",
            "more_after",
        ]
        return {name: self.flag() for name in flags} | {
            "seq": seq,
            "run_id": self.randrange(3, 36),
            "account_id": key["account_id"],
            "url": key["url"] or "/in/unlisted",
            "dry_run": self.chance(0.4),
            "ts": self.time(),
            "http_status": self.rarely(
                400, 403, 429, 500, 503, 399, None, None, otherwise=200
            ),
            "timed_out": self.chance(0.03),
            "outer_error": self.rarely("", "busy"),
            "step_error": self.rarely("", "two\nlines"),
        }

    def crawl(self, crawl_id):
        return {
            "crawl_id": crawl_id,
            "account_id": self.choice(ACCOUNTS),
            "search_url": self.choice(["s1", "s1", "s2"]),
            "dry_run": self.chance(0.2),
            "max_pages": self.choice([None, None, None, 0, -1, 3]),
        }

    def pages(self, make_content):
        for crawl_id in range(42):
            for page_no in range(self.rarely(0, 2, otherwise=1), self.randrange(2, 9)):
                if self.chance(0.95):
                    page = {
                        "crawl_id": crawl_id,
                        "page_no": page_no,
                        "captured_at": self.time(),
                    }
                    yield page | {"timed_out": self.chance(0.04)} | make_content()

    def page_result(self):
        profiles = [
            {
                "url": self.choice(URLS),
                "name": self.choice(DISPLAY_NAMES),
                "location": self.choice(LOCATIONS),
            }
            for _ in range(self.randrange(1, 9))
        ]
        return {
            "has_next": self.rarely(False, None, otherwise=True),
            "error": self.rarely("", "No main element"),
            "profiles": self.rarely(
                None, [], otherwise=self.choice([profiles, [None, *profiles]])
            ),
        }

    def address(self):
        paths = [
            "/search/x",
            "/login",
            "/uas/login?to=example.com/feed",
            "/in/login-lee",
            "/in/a",
        ]
        return ORIGIN + self.choice([*paths, "/feed", "/checkpoint", "/checkpoint"])

    def page(self, body):
        marker = self.choice(
            [
                '<nav aria-label="Main navigation" hidden></nav>',
                '<nav aria-label="main navigation"></nav>',
                "<HEADER DATA-TEST-ID=global-nav></HEADER>",
                '<!-- <div data-test-id="feed-container"> -->',
                "<script>'<main role=\"main\"><button>Next Connect</button>'</script>",
            ]
        )
        html = f"<!DOCTYPE html><html><body>{marker}{body}</body></html>"
        return self.rarely(None, "", html[: self.randrange(len(html))], otherwise=html)

    def link(self):
        text = self.choice(
            [
                "Ann &amp; Co&nbsp;&bull; 1st",
                " Bo\n  Bé ",
                "Cy<br>Boss",
                "🌱🌱🌱",
                "abcde",
                "<img>",
                "Di<span hidden>is the longest name of all</span>",
                "E<!-- x -->d",
            ]
        )
        return f'<a href="{self.choice(URLS[:-1])}">{text}</a>'

    def card(self):
        depth = self.choice([0, 1, 7, 8])
        nested_link = "<span>" * depth + self.link() + "</span>" * depth
        mutual_div = f"<div>{nested_link} <b>Mutual</b>\n connections</div>"
        location = self.choice(
            ["Oslo,&nbsp; NO", "Rome<br>IT", " ", "<i style='display: none'>x</i>"]
        )
        parts = [
            self.link(),
            mutual_div,
            f"<p>{self.link()}</p>",
            "<P>Boss",
            *[f"<p>{location}</p>"] * 2,
        ]
        inner_html = "".join(self.sample(parts, self.randrange(1, 7)))
        return f'<div data-view-name="people-search-result">{inner_html}</div>'

    def capture(self):
        buttons = [
            '<button aria-label="Next">',
            '<button aria-label="Next slide" disabled>',
            '<button aria-label="go next" hidden>',
            "<button><span>NEXT</span>",
            "<button>Back",
        ]
        pagination = "".join(
            f"{button}</button>"
            for button in self.sample(buttons, self.randrange(1, 5))
        )
        cards = "".join(self.card() for _ in range(self.randrange(9)))
        results_html = self.rarely(
            cards,
            f"<main></main><main>{cards}</main>",
            otherwise=f"<main>{cards}</main>",
        )
        return {
            "url": self.address(),
            "http_status": self.rarely(429, 404, None, otherwise=200),
            "html": self.page(self.card() + results_html + pagination),
        }

    def profile(self):
        dropdown = '<button class="x artdeco-dropdown__trigger"'
        controls = [
            f"{dropdown}>MORE</button>",
            f"{dropdown}><span>More</span></button>",
            f"{dropdown}>Share</button>",
            f"{dropdown} hidden>More</button>",
            f"<div style='color:red;DISPLAY:none'>{dropdown}>More</button></div>",
            '<button class="artdeco-dropdown__trigger-icon">More</button>',
            "<button>Connected</button>",
            "<button>Disconnect</button>",
            '<div hidden><div role="button" aria-label="Remove your connection to A"></div></div>',
            '<div role="button" aria-label="Remove your connection"></div>',
            '<div aria-label="Remove your connection"></div>',
        ]

        def sample_controls():
            return "".join(self.sample(controls, self.randrange(4)))

        return self.page(
            f'{sample_controls()}<div class="ph5 pb5">{sample_controls()}</div><main>{sample_controls()}</main>'
        )

    def visit(self, visit_id):
        return {
            "visit_id": visit_id,
            "dry_run": self.chance(0.3),
            "captured_at": self.time(),
            "url": self.choice(URLS[:-1]),
            "final_url": self.rarely(None, otherwise=self.address()),
            "http_status": self.rarely(403, 999, None, otherwise=200),
            "html": self.profile(),
            "html_after": self.choice([None, self.profile(), self.profile()]),
        }
