"""WARC archives round-trip intact for any split size, even when payloads look like records."""

import gzip
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from comeback.llm.warc.boundaries import find_chain_ends
from comeback.llm.warc.reading import index_pages, list_archives, read_records
from comeback.llm.warc.records import serialize
from comeback.llm.warc.writing import write_archives
from comeback.session import create_local_df
from tests.llm.corpora import make_prose
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RESOURCE_HEADERS = {"WARC-Type": "resource"}


def make_adversarial_payloads(gzip_level):
    """Return synthetic payloads with nested records and headers that overstate the content length."""
    nested_records = b"".join(
        serialize(RESOURCE_HEADERS, b"inner %d" % n, gzip_level) for n in range(12)
    )
    ends_at_outer_boundary = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
    overstated_length = b"WARC/1.0\r\nContent-Length: 999999999999\r\n\r\n"
    return [
        b"",
        nested_records,
        ends_at_outer_boundary,
        overstated_length,
        b"WARC/1.1\r\n\x1f\x8b\x08" * 40,
        nested_records,
        b"last",
    ]


def test_chains_end_at_first_non_candidate_offset():
    offsets = np.array([0, 5, 10, 20, 30, 35])
    successors = np.array([10, 17, 20, 30, 90, 99])
    assert find_chain_ends(offsets, successors).tolist() == [90, 17, 90, 90, 90, 99]


def test_records_inside_payloads_are_rejected(spark, tmp_path):
    expected = []
    # At level 0 a gzip member stores its content verbatim, including any nested members.
    for name, level in {
        "plain.warc": None,
        "stored.warc.gz": 0,
        "packed.warc.gz": 6,
    }.items():
        payloads = make_adversarial_payloads(level)
        records = [serialize(RESOURCE_HEADERS, payload, level) for payload in payloads]
        records[-1] = serialize(
            {"Long": "x" * 5000, "Folded": "a\r\n b"}, payloads[-1], level
        )
        (tmp_path / name).write_bytes(b"".join(records))
        offsets = accumulate(map(len, records[:-1]), initial=0)
        expected += [(name, *record) for record in zip(offsets, payloads, strict=True)]
    (tmp_path / "empty.warc").touch()
    actual = read_records(
        list_archives(spark, f"{tmp_path}/*"), split_bytes=450
    ).collect()
    assert_same_rows(
        [(Path(row.path).name, row.offset, row.payload) for row in actual], expected
    )
    assert [row.fields["folded"] for row in actual if row.payload == b"last"] == [
        "a b"
    ] * 3


def test_truncated_archive_fails_unless_damage_is_allowed(spark, tmp_path):
    for name, level in {"plain.warc": None, "stored.warc.gz": 0}.items():
        records = [
            serialize(RESOURCE_HEADERS, payload, level)
            for payload in make_adversarial_payloads(level)[:2]
        ]
        (tmp_path / name).write_bytes(b"".join(records)[:-30])
    archives = list_archives(spark, str(tmp_path))
    assert_same_rows(
        read_records(archives, 500, allow_damage=True).select("offset"), [(0,), (0,)]
    )
    with pytest.raises(Exception, match="No record begins at byte"):
        read_records(archives).collect()


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    warc_like_html = serialize(RESOURCE_HEADERS, b"x" * 100, None).decode()
    # Each case is (page, expected refers_to).
    cases = [
        *(
            ((n, "http://a.example/", "é" * 50), 3 if n > 3 else None)
            for n in (9, 3, 3, 7, 7)
        ),
        *(((n, None, "x" * 99), None) for n in (10, 11)),
        ((None, "", "é" * 50), None),
        ((12, "http://a.example/\r\n\r\nWARC-Type: revisit", None), None),
        ((13, "http://a.example/ü x", ""), None),
        ((-2, None, warc_like_html), None),
        ((-1, None, warc_like_html), -2),
        ((14, None, make_prose(1, 50_000)), None),
    ]
    pages_df = create_local_df(spark, [page for page, _ in cases], PAGE_SCHEMA)
    pages_df = pages_df.selectExpr("*", "1 AS digest", "2 AS payload", "3 AS original")
    archives = write_archives(pages_df, str(tmp_path), file_bytes=1000)
    expected = []
    for (page_id, _, html), refers_to in cases:
        payload = (html or "").encode()
        record_type = "response" if refers_to is None else "revisit"
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), record_type, refers_to)
        )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert_same_rows(
        index_pages(read_records(archives, 60_000)).select(*columns), expected
    )

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count("é".encode() * 50) == 3


def test_empty_input_produces_no_records(spark, tmp_path):
    archives = write_archives(
        create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path), gzip_level=None
    )
    assert index_pages(read_records(archives)).isEmpty()
