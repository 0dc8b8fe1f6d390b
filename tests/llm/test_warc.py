"""Archives give back exactly what was written."""

import base64
import hashlib
import random

import pytest

from smogline.llm import queries, warc
from smogline.llm.common import text_session


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    text_session(spark)
    r = random.Random(6)
    long = "".join(r.choice("abcé\r\n 😀") for _ in range(150_000))
    rows = [(1, "u", "a"), (2, None, "a"), (3, "u", None), (4, "u", ""), (5, "u\r\nx: y", long), (6, "u", long), (7, "u", "\r\n\r\nWARC/1.0\r\n\r\n")]
    rows += [(8, "u", "0" * n) for n in (warc.CHUNK_BYTES, warc.SEGMENT_BYTES, warc.SEGMENT_BYTES + 1)[:1]] + [(9, "u", "x" * 32_600), (9, "u", "x" * 32_600)]
    pages = spark.createDataFrame([(*x, "extra") for x in rows], "page_id long, url string, html string, digest string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = {x.page_id: x for x in queries.archive_pages(spark, str(tmp_path)).collect()}
    assert set(got) == {x[0] for x in rows}
    for page_id, _, html in rows:
        x, same = got[page_id], max(i for i, _, h in rows if (h or "") == (html or ""))
        assert x.payload_bytes == len((html or "").encode()) and x.payload_digest == digest(html)
        assert (x.record_type, x.refers_to) == (("response", None) if same == page_id else ("revisit", same))
    folder = str(tmp_path / "archives")
    warc.write_archives(warc.plan_records(pages.drop("digest"), least_bytes=10**9), folder)
    back = {warc_row.digest: bytes(warc_row.payload) for warc_row in warc.read_archives(spark, folder).collect()}
    assert back == {digest(h): (h or "").encode() for _, _, h in rows}
    warc.write_archives(warc.plan_records(pages.drop("digest").limit(0)), folder + "-none")
    assert warc.read_archives(spark, folder + "-none").collect() == []


def test_repeated_pages_of_several_segments_all_come_back(spark, tmp_path):
    text_session(spark)
    long = "x" * (3 * warc.SEGMENT_BYTES)
    rows = [(1, "u", long)] * 3 + [(None, "u", long + "y"), (None, "v", long + "y"), (2, "u", long), (3, "u", "short"), (3, "u", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = queries.archive_pages(spark, str(tmp_path)).collect()
    assert sorted((x.page_id or 0, x.payload_bytes) for x in got) == sorted((i or 0, len(h)) for i, _, h in rows)
    planned = warc.plan_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    warc.write_archives(planned, str(tmp_path / "archives"))
    back = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert len({x.record_id for x in back}) == len(rows)
    assert {x.refers_to for x in back} - {None} <= {x.record_id for x in back}


def test_missing_segment_and_broken_files(spark, tmp_path):
    text_session(spark)
    records = warc.page_records(1, "u", b"x" * 100_000, "D", None)
    assert len(records) > 3
    rows = spark.createDataFrame([(x.decode(),) for x in records[:2] + records[3:]], "record string")
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(str(tmp_path / "a"))
    assert [x.payload for x in warc.read_archives(spark, str(tmp_path / "a")).collect()] == [None]
    with pytest.raises(ValueError):
        list(warc.parse_records(b"nothing\r\n\r\n"))
    with pytest.raises(ValueError):
        list(warc.parse_records(records[0][:-1]))
