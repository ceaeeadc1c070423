import gzip
import hashlib
import random

import pytest

from callgrid.llm import warc


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "x" * 1500, 1), (2, None, "x" * 1500, 1), (3, "u", "x" * 1500, 1), (4, "u", "short", 1), (5, "u", "short", 1),
             (6, "u", None, 1), (7, "u", "", 1), (None, "u", "Ü\r\n\r\nWARC/1.1\r\n\r\n" * 200, 1), (8, "u", "é" * 200000, 1)]
    spark.createDataFrame(pages, "page_id long, url string, html string, size int").write.parquet(f"{tmp_path}/pages.parquet")
    rows = {tuple(r) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    raw = lambda h: (h or "").encode()
    assert rows == {(i, len(raw(h)), hashlib.sha1(raw(h)).hexdigest(), "revisit" if i in (1, 2) else "response", 3 if i in (1, 2) else None)
                    for i, _, h, _ in pages}


def _record(n: int) -> bytes:
    """A small archive record made up for the test."""
    payload = f"page {n} ".encode() * 20
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{n}>\r\nWARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_after_damage_are_recovered(pack):
    parts = [pack(_record(n)) for n in range(5)]
    parts[2] = parts[2][:60] + b"damage" + parts[2][66:]
    rows = list(warc.salvage_archive(b"".join(parts)))
    assert [r["page_id"] for r in rows if not r.get("error")] == ["0", "1", "3", "4"]
    assert any(r.get("error") for r in rows)


def test_damage_in_a_written_archive_loses_one_record(spark, tmp_path):
    """The pages are made up for the test, and so is the damage."""
    rng = random.Random(1)
    pages = [(n, "u", " ".join(str(rng.random()) for _ in range(40))) for n in range(300)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/archives")
    [path] = (tmp_path / "archives").glob("part-*")
    data = path.read_bytes()
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 300
    middle = len(data) // 2
    rows = list(warc.salvage_archive(data[:middle] + bytes(64) + data[middle + 64:]))
    found = {int(r["page_id"]): r["payload"].decode() for r in rows if not r.get("error")}
    assert len(found) >= 298 and found.items() <= {n: html for n, _, html in pages}.items()
    assert any(r.get("error") for r in rows)


def test_records_before_damage_in_one_member_are_kept():
    """The damage is made up for the test."""
    data = gzip.compress(b"".join(_record(n) + random.Random(n).randbytes(200) for n in range(100)))
    middle = len(data) // 2
    rows = warc.salvage_archive(data[:middle] + b"\xff" * 64 + data[middle + 64:])
    assert len([r for r in rows if not r.get("error")]) >= 45


def test_large_records(spark, tmp_path):
    pages = [(1, "u", "a" * (1 << 24)), (2, "u", "b")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/archives")
    rows = warc.read_archives(spark, f"{tmp_path}/archives", payloads=False).collect()
    assert sorted((r.page_id, r.payload_bytes, r.error) for r in rows) == [("1", 1 << 24, None), ("2", 1, None)]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0
