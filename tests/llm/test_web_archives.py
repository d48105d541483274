import base64
import hashlib
import io
import zipfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from textmill.llm import web_archives as w


class Bytes(io.BytesIO):
    def size(self):
        return len(self.getbuffer())


@pytest.mark.parametrize("force", [False, True])
def test_directory_of_stored_members(monkeypatch, force):
    if force:  # every size and offset then stands in ZIP64 fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = Bytes()
    with zipfile.ZipFile(file, "w") as z:
        z.comment = b"a note at the end"
        z.writestr("a.txt", "first member" * 9)
        z.writestr("b/packed", "x" * 99, zipfile.ZIP_DEFLATED)
        with z.open("c", "w", force_zip64=True) as member:
            member.write(b"third")
    members = w.read_directory(file)
    assert set(members) == {"a.txt", "c"}
    for name, text in (("a.txt", b"first member" * 9), ("c", b"third")):
        start, size = members[name]
        assert file.getvalue()[start : start + size] == text
    with pytest.raises(ValueError, match="not a ZIP file"):
        w.read_directory(Bytes(b"no archive"))


def test_round_trip(spark, tmp_path):
    texts = ["<p>one</p>", "<p>é\r\n\r\n</p>", "", None, "x" * 300_000]
    rows = [(i, f"http://e.example/{i}" if i % 3 else None, texts[i * i % 7 % 5] if i < 40 else f"page {i}", "own") for i in range(80)]
    rows += [(3, "http://e.example/a\nb", texts[0], "own"), (None, None, "no id", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(4)
    packages = w.write_packages(pages, f"file://{tmp_path}/archives", max_bytes=2000)
    assert packages.count() > 4 and zipfile.is_zipfile(packages.first().path.removeprefix("file://"))
    ids = defaultdict(list)
    for i, _, text, _ in rows:
        ids[text or ""].append(-(2**63) if i is None else i)
    expected = []
    for i, url, text, _ in rows:
        data, i = (text or "").encode(), -(2**63) if i is None else i
        last = max(ids[text or ""])
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, url and url.replace("\n", "%0A"), "response" if i == last else "revisit", None if i == last else last,
                         digest, len(data), data if i == last else None))
    assert sorted(map(tuple, w.read_records(packages).collect()), key=repr) == sorted(expected, key=repr)


def test_large_payloads_only_and_no_pages(spark):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abcd"), (4, None, "abcd")], "page_id long, url string, html string")
    found = w.archive_and_read(spark, pages, min_revisit_bytes=3).collect()
    assert {r.id: r.refers_to for r in found} == {1: None, 2: None, 3: 4, 4: None}
    assert w.archive_and_read(spark, pages.limit(0)).collect() == []


def test_many_packages_are_read_by_many_tasks(spark, monkeypatch):
    pages = spark.range(64).select(F.col("id").alias("page_id"), F.lit(None).alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 5).alias("html"))
    packages = w.write_packages(pages.repartition(4), w.new_work_dir(spark, "test-archives"), max_bytes=500)
    assert packages.count() >= 16
    for task_bytes, least in ((w.TASK_BYTES, 4), (2000, 6)):
        monkeypatch.setattr(w, "TASK_BYTES", task_bytes)
        rows = w.read_records(packages).select("id", F.spark_partition_id().alias("task")).collect()
        assert sorted(r.id for r in rows) == list(range(64))
        assert len({r.task for r in rows}) >= least


def test_pages_with_columns_of_the_same_names(spark):
    pages = spark.createDataFrame([(1, None, "ab", 7, "x"), (2, None, "ab", 8, "y")], "page_id long, url string, html string, refers_to long, digest string")
    assert {r.id: r.refers_to for r in w.archive_and_read(spark, pages).collect()} == {1: 2, 2: None}
