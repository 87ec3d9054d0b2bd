"""Losses of text in returned files; the files are made up, and damaged on purpose, for the test."""

from __future__ import annotations

import datetime as dt

from tallyfin import jobs

from .builders import write_tables

HEAD = "person name=A\r\nfram run name=r\r\nfram run id=2\r\nfram db name=d\r\n----\r\n"
FILE = HEAD + (
    "fram.stock.id,escapement.flag\r\n"  # line 6
    "1,1\r\n"  # 7: in a section that a later one replaces
    ",,\r\n"
    "\r\n"
    "----\r\n"
    "\r\n"
    "Fram.Fishery.Id, fram.time.step ,fishery.flag,Nonselective.Catch,Colour,colour,Colour,,,,,\r\n"  # 12
    '1,1,2,"1,5",red,,,,,,,\r\n'  # 13: a number with a comma
    "2,1,2,1e-04,,,,,,,,\r\n"
    "2,x,2.5,3,,,,,,,,\r\n"  # 15: two key fields that can't be read
    ' 3,1,2,5,"red\r\n'  # 16: a quote without its end
    '4,1,2,5,"say ""red""",,,,,late\r\n'  # 17: text beyond the last column name
    "5,1,,,,,,,,,,\r\n"  # 18: no flag
    "----\r\n"
    "fram.stock.id,escapement.flag,recruit.scalar,comment\r\n"
    "1,1,none,\n"  # 21: a word for a number
    "2,1,,a"
)


def test_each_lost_text_is_named_once(spark):
    came = dt.datetime(2020, 1, 1)
    folder = write_tables(spark, submissions=[
        dict(file_name="f", received_at=came, content=FILE), dict(file_name="unreadable", received_at=came, content='a,"b'),
        dict(file_name="bare", received_at=came, content=HEAD + "fram.stock.id"), dict(file_name="empty", received_at=came, content=""),
        dict(file_name="none", received_at=came, content=None),
    ])
    lines = FILE.replace("\r\n", "\n").split("\n")
    got = sorted((tuple(r) for r in jobs.submission_text_losses(spark, folder).collect()), key=str)
    assert got == sorted([
        ("f", 7, "replaced_section", None, "1,1"),
        ("f", 12, "unknown_column", "Colour", lines[11]), ("f", 12, "unknown_column", "colour", lines[11]),
        ("f", 13, "unread_value", "Nonselective.Catch", "1,5"),
        ("f", 15, "unread_value", "fram.time.step", "x"), ("f", 15, "unread_value", "fishery.flag", "2.5"),
        ("f", 15, "dropped_row", None, lines[14]), ("f", 16, "unbalanced_quote", None, lines[15]),
        ("f", 17, "surplus_field", None, lines[16]), ("f", 18, "dropped_row", None, lines[17]),
        ("f", 21, "unread_value", "recruit.scalar", "none"),
    ], key=str)


def test_no_files_lose_nothing(spark):
    assert jobs.submission_text_losses(spark, write_tables(spark)).count() == 0
