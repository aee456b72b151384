"""Archives written by the test, converted and read back."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from slopekit.llm.archives import arc_captures, convert_archives, read_warc


def _arc(version: str, fields: str, lines: list[tuple[str, bytes]]) -> bytes:
    head = f"{version} 0 test\n{fields}\n".encode()
    parts = [b"filedesc://test.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(head) + head]
    return b"\n".join(parts + [f"{line} {len(body)}\n".encode() + body for line, body in lines]) + b"\n"


V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def test_versions_name_their_own_fields():
    old = _arc("1", V1, [("http://a.example/ 192.0.2.1 20200102030405 text/html", b"HTTP/1.0 200 OK\r\n\r\n<p>\n\n")])
    new = _arc("2", V2, [("http://a.example/ 192.0.2.1 20200102030405 text/html 200 - - 0 test.arc", b"HTTP/1.0 200 OK\r\n\r\n<p>\n\n")])
    for content in (old, new, old + new):
        for row in arc_captures(content, "x"):
            assert (row["url"], row["captured_at"], row["payload"]) == ("http://a.example/", "2020-01-02T03:04:05Z", b"<p>\n\n")


def test_a_damaged_record_costs_no_other():
    lines = [(f"http://a.example/{i} 192.0.2.1 20200102030405 text/html", b"HTTP/1.0 200 OK\r\n\r\nline\nbody %d\n" % i) for i in range(5)]
    sound = _arc("1", V1, lines)
    header = b"http://a.example/%d 192.0.2.1 20200102030405 text/html %d\n"
    size = len(lines[0][1])
    for damage in (b"http://a.example/%d garbled\n" % 2, header % (2, 10**9), (header % (2, size))[:-4] + b"\xff\n"):
        broken = sound.replace(header % (2, size), damage)
        rows = list(arc_captures(broken, "x"))
        assert [r["url"][-1] for r in rows] == ["0", "1", "3", "4"]
        assert [r["skipped"] > 0 for r in rows] == [False, False, True, False]
    cut = list(arc_captures(sound[:-9], "x"))
    assert [r["url"][-1] for r in cut] == ["0", "1", "2", "3"]


def test_round_trip_keeps_payloads_and_links_copies(spark, scratch_dir):
    bodies = [b"same", b"", b"WARC/1.0\r\n\r\n\r\n\r\n\xff", b"same", b"", b"same"]
    lines = [(f"http://a.example/{i} 192.0.2.1 2020010100000{i} text/html", b"HTTP/1.0 200 OK\r\n\r\n" + b) for i, b in enumerate(bodies)]
    os.makedirs(f"{scratch_dir}/arc")
    with gzip.open(f"{scratch_dir}/arc/one.arc.gz", "wb") as file:
        file.write(_arc("1", V1, lines))
    convert_archives(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc", order=F.col("captured_at"))
    rows = {r["url"][-1]: r for r in read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert len(rows) == len(bodies)
    for i, body in enumerate(bodies):
        row, last = rows[str(i)], max(k for k, b in enumerate(bodies) if b == body)
        assert row["payload_bytes"] == len(body)
        assert row["record_type"] == ("response" if i == last else "revisit")
        assert row["payload"] == (body if i == last else None)
        assert row["refers_to"] == (None if i == last else rows[str(last)]["record_id"])
