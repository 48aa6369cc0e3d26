"""Character-by-character reference CSV parser, used to verify the Spark expressions."""

import re
from datetime import datetime

from rostersift.functions.csv_text import NULL_MARKERS

HEADERS = {
    "messages": [
        "CONVERSATION ID",
        "FROM",
        "SENDER PROFILE URL",
        "TO",
        "DATE",
        "SUBJECT",
        "CONTENT",
        "FOLDER",
    ],
    "contacts": [
        "First Name",
        "Last Name",
        "URL",
        "Company",
        "Position",
        "Connected On",
    ],
    "url_list": ["URL"],
}
REQUIRED_HEADERS = {
    "messages": HEADERS["messages"][:2],
    "contacts": HEADERS["contacts"][:3],
}


def parse(text):
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    fields = []
    value = ""
    state = "line start"
    for char in re.findall(r"\r\n|.", text, re.DOTALL) + ["\n"]:
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"' and state != "plain":
            state, value = "quoted", value + '"' * (state == "closed")
        elif char == ",":
            fields = [*fields, value]
            value = ""
            state = "field start"
        elif char in ("\n", "\r\n"):
            if state != "line start":
                records.append([*fields, value])
            fields, value, state = [], "", "line start"
        else:
            state, value = "plain", value + char
    return None if state == "quoted" else records


def validate_file(file):
    """Return the validation status, header and records for an ``export_files`` row."""
    text = (file["content"] or "").removeprefix("\ufeff")
    if file["kind"] == "contacts":
        text = "".join(text.split("\n", 3)[3:])
    rows = parse(text)
    if rows == []:
        return "empty", None, []
    if rows is None or max(map(len, rows)) > len(rows[0]):
        return "malformed", None, []
    if not set(REQUIRED_HEADERS.get(file["kind"], ["URL"])) <= set(rows[0]):
        return "missing_column", rows[0], []
    return "ok", rows[0], rows[1:]


def typed_records(files, kind):
    """Yield the file ID, account ID and typed values of each record in valid files of ``kind``."""
    for file in files:
        _, header, records = validate_file(file)
        for record in records if file["kind"] == kind else ():
            padded = record + [""] * len(header)
            raw_values = {name: padded[header.index(name)] for name in header}
            values = (
                _cast_value(name, raw_values.get(name, "")) for name in HEADERS[kind]
            )
            yield file["file_id"], file["account_id"], *values


def get_latest_valid_files(files, kind):
    """Map each account ID to its valid file of ``kind`` with the highest file ID."""
    valid_files = (
        file
        for file in files
        if file["kind"] == kind and validate_file(file)[0] == "ok"
    )
    return {
        file["account_id"]: file
        for file in sorted(valid_files, key=lambda f: f["file_id"])
    }


def _cast_value(column_name, text):
    date_format = {"DATE": "%Y-%m-%d %H:%M:%S UTC", "Connected On": "%d %b %Y"}.get(
        column_name
    )
    if date_format is None:
        return None if text in ("", *NULL_MARKERS) else text
    try:
        timestamp = datetime.strptime(text, date_format)
    except ValueError:
        return None
    if timestamp.strftime(date_format) != text:
        return None
    return timestamp if column_name == "DATE" else timestamp.date()
