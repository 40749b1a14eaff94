"""Round trips through web archives, with pages that hold archives."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quotelake.llm import warc
from quotelake.session import run_folder

INNER = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
#: Pages made up for the test: plain, odd, repeated, and holding archive text.
PAGES = [(1, "http://a", "x" * 200), (2, "http://b c\r\nX: y", "x" * 200), (3, None, None), (4, "http://d", ""),
         (5, "u", INNER * 3), (6, "u", "WARC/1.0\r\n"), (7, "u", "a\r\n\r\nb\r\n\r\n"), (8, "u", "short"),
         (9, "u", "short"), (10, "u", INNER * 400 + "é" * 3000), (11, "u", "x" * 200),
         (12, "u", "WARC/1.0\r\nContent-Length: 999999999\r\n\r\n"), *[(i, "u", f"<p>{i}</p>" * 50) for i in range(20, 90)]]


def read_back(spark, pages):
    folder = run_folder(spark, "archive-test")
    records = warc.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                 "page_id", F.col("html"))
    warc.write_archives(records.coalesce(2), "page_id", "url", folder)
    rows = warc.read_archives(spark, folder).collect()
    assert all(r.intact for r in rows)
    return {int(r.header.split("<urn:page:")[1].split(">")[0]): r for r in rows}, len(rows)


@pytest.mark.parametrize("sent", [0, warc.SENT_DIGESTS])
def test_round_trip(spark, monkeypatch, sent):
    monkeypatch.setattr(warc, "SENT_DIGESTS", sent)
    found, count = read_back(spark, PAGES)
    assert count == len(PAGES) == len(found)
    for page, _, html in PAGES:
        record, text = found[page], html or ""
        revisit = page in (2, 11)
        assert ("WARC-Type: revisit" in record.header) == revisit
        assert record.payload == ("" if revisit else text)
        assert hashlib.sha256(text.encode()).hexdigest() in record.header
        assert ("WARC-Refers-To: <urn:page:1>" in record.header) == revisit


def test_parts_of_any_size(spark):
    """Tasks that start inside records, or inside archives within pages."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found, count = read_back(spark, PAGES)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert count == len(PAGES)
    assert all(found[p].payload == (h or "") for p, _, h in PAGES if p not in (2, 11))


def test_no_pages(spark):
    assert read_back(spark, [])[1] == 0
