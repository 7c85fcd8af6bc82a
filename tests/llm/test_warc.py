import base64
import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from statframe.llm import warc
from statframe.llm.warc import joined_ranges, read_records, write_archives

DATE = "2024-01-01T00:00:00Z"
PAGES = "page_id long, url string, html string, payload string, sha1 string, file string"
# invented pages
ROWS = [(5, "http://a.example/ü\r\nX: 1", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://b.example", None), (2, "u", ""), (4, "u", "x\r\n\r\nWARC/1.1\r\n"), (4, "u", "x\r\n\r\nWARC/1.1\r\n"), (None, "n", "alone"), (8, "u", "y" * 300_000)]


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(*r, "p", "s", "f") for r in ROWS], PAGES)
    for least in (0, 1):
        index = write_archives(pages, f"{scratch_dir}/{least}", DATE, least)
        read = sorted(read_records(index).collect(), key=str)
        first = {sha1(h): min((i for i, _, x in ROWS if (x or "") == (h or "") and i is not None), default=None) for _, _, h in ROWS}
        want = []
        for i, _, h in ROWS:
            smallest = first[sha1(h)]
            revisit = smallest != i and len((h or "").encode()) >= least
            want.append((i, "revisit" if revisit else "response", smallest if revisit else None, len((h or "").encode()), sha1(h), None if revisit else (h or "").encode()))
        assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload else r.payload) for r in read), key=str) == sorted(((*w[:5], w[5] if w[5] else w[5]) for w in want), key=str)
        data = b"".join(gzip.decompress(f.read_bytes()) for f in Path(f"{scratch_dir}/{least}").iterdir())
        assert data.count(b"WARC-Record-ID: ") == len(ROWS) and b"\r\nX: 1" not in data


def test_selection_and_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([(*r, "p", "s", "f") for r in ROWS], PAGES)
    index = write_archives(pages, f"{scratch_dir}/a", DATE)
    assert [r.page_id for r in read_records(index.where("page_id = 8")).collect()] == [8]
    assert read_records(write_archives(pages.limit(0), f"{scratch_dir}/b", DATE)).count() == 0


def test_reads_join_neighbours_only():
    places = [("a", 0, 10), ("a", 20, 10), ("a", 10_000_000, 5), ("b", 10_000_005, 5)]
    assert list(joined_ranges(places)) == [("a", [(0, 10), (20, 10)]), ("a", [(10_000_000, 5)]), ("b", [(10_000_005, 5)])]


def test_archives_are_read_by_several_tasks(spark, scratch_dir, monkeypatch):
    pages = spark.range(400).selectExpr("id page_id", "null url", "repeat(cast(id as string), 50) html").repartition(4)
    index = warc.write_archives(pages, f"{scratch_dir}/a", date="2024-01-01T00:00:00Z")
    tasks = lambda: warc.read_records(index).groupBy(F.spark_partition_id()).count().count()
    several = tasks()
    assert several > 1
    monkeypatch.setattr(warc, "TASK_BYTES", 1000)
    assert tasks() > several
