"""Test that WARC archives can be read by both the library and a plain Zstandard decoder."""

import hashlib
import random
import re
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpus import create_df, generate_text
from tests.parallel import side_by_side
from tillstream.llm.warc import read_archives, read_record, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"


def make_site_pages():
    """Generate synthetic pages that share an HTML template."""
    rng = random.Random(7)
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>'
        for word in generate_text(rng, 30).split()
    )
    template = "<!DOCTYPE html><html><body><ul>{}</ul><p>{}</p></body></html>"
    return [
        (i, f"https://example.com/{i}", template.format(menu, generate_text(rng, 40)))
        for i in range(600)
    ]


@side_by_side
def test_pages_round_trip_and_large_duplicates_refer_to_max_page_id(
    spread_spark, output
):
    large_html = "é" * 500
    small_html = "e" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        warc_like_html,
        generate_text(random.Random(8), 300_000),
    ]
    rows = [
        *make_site_pages(),
        *((-i, f"http://example.org/{i}", html) for i, html in enumerate(htmls, 1)),
    ]
    write_archives(
        create_df(spread_spark, rows, PAGES_SCHEMA, "payload", "digest", "original"),
        output,
    )

    records = {
        row.page_id: row for row in read_archives(spread_spark, output).collect()
    }
    assert len(records) == len(rows)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        record_type, refers_to = (
            ("revisit", -1) if page_id in (-2, -3) else ("response", None)
        )
        digest = hashlib.sha1(payload).hexdigest()
        body = None if refers_to else payload
        assert records[page_id][1:7] == (
            url,
            record_type,
            refers_to,
            len(payload),
            digest,
            body,
        )
    for row in (records[-9], records[-8], records[77]):
        assert read_record(f"{output}/{row.file}", row.offset)["payload"] == row.payload


@side_by_side
def test_archive_contains_dictionary_then_one_compact_frame_per_record(spark, output):
    pages = [
        *make_site_pages(),
        (1000, "https://example.com/mirror", make_site_pages()[0][2]),
    ]
    write_archives(create_df(spark, pages, PAGES_SCHEMA).coalesce(1), output)
    (content,) = (file.read_bytes() for file in Path(output).glob("*.warc.zst"))
    magic, dict_size = struct.unpack_from("<II", content)
    assert (magic, content[8:12]) == (0x184D2A5D, struct.pack("<I", 0xEC30A437))

    decoder = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    )
    remaining, records = content[8 + dict_size :], []
    while remaining:
        frame_decoder = decoder.decompressobj()
        records.append(frame_decoder.decompress(remaining))
        remaining = frame_decoder.unused_data
    assert len(records) == 1 + len(pages)
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Length: %d" % (len(block) - 4)
        )
    (original_id,) = re.findall(rb"WARC-Refers-To: (\S+)", b"".join(records))
    assert [
        b"/mirror" in rec for rec in records if b"WARC-Record-ID: " + original_id in rec
    ] == [True]
    assert len(content) - dict_size < 0.6 * sum(
        len(zstandard.compress(rec)) for rec in records
    )


@side_by_side
def test_edge_case_ids_and_urls_are_archived_and_truncated_file_fails_on_read(
    spark, output
):
    html = "x" * 1000
    rows = [
        (None, None, html),
        (5, "http://a/ü b\r\nPage-ID: 9", html),
        (0, "", "y"),
        (0, "", "y"),
    ]
    write_archives(create_df(spark, rows, PAGES_SCHEMA), output)
    records_df = read_archives(spark, output).orderBy("page_id")
    assert [row[:4] for row in records_df.collect()] == [
        (None, "about:blank", "revisit", 5),
        (0, "about:blank", "response", None),
        (0, "about:blank", "response", None),
        (5, "http://a/%C3%BC%20b%0D%0APage-ID:%209", "response", None),
    ]
    file = next(Path(output).glob("*.warc.zst"))
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="manifest"):
        read_archives(spark, output).collect()


@side_by_side
def test_empty_input_writes_no_archives(spark, output):
    assert write_archives(create_df(spark, [], PAGES_SCHEMA), output).isEmpty()
    assert read_archives(spark, output).collect() == []
