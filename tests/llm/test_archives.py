"""Web archives: exact round trips and ZIP64 directories (all pages are made up)."""

from __future__ import annotations

import hashlib
import zipfile

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from campaignlens.llm.archives import read_archives, write_archives, zip_members


def test_round_trip(spark, tmp_path):
    long, other = "é" * 600, "x" * 999
    pages = [(1, "http://a/1", long), (2, None, long), (3, "http://a/\r\n3", long), (4, "u", other), (5, "u", other),
             (6, "u", None), (7, "u", ""), (None, "u", long), (8, "u", "\r\n\r\nbody\r\n\r\n"), (9, "u", "ab" * 500),
             (9, "u", "ab" * 500), (10, "u", "z" * 3_000_000)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    folder = f"{tmp_path}/archives"
    listed = write_archives(df.repartition(3), F.col("page_id"), F.col("url"), F.col("html"), folder, archive_bytes=900)
    assert listed.agg(F.sum("records")).first()[0] == len(pages) and listed.count() > 2
    got = read_archives(listed, folder).collect()
    key = lambda r: (r[0], r[1] or "", r[2], r[3], r[4] or "", r[5])
    want = []
    for i, url, html in pages:
        body = (html or "").encode()
        revisit = {1: "3", 2: "3", None: "3"}.get(i)
        want.append((str(i) if i else "none", url, hashlib.sha1(body).hexdigest(), len(body), revisit,
                     None if revisit else body))
    twin = next(w for w in want if w[0] == "9")
    want[want.index(twin)] = (*twin[:4], "9", None)
    have = [(r.record_id, r.url, r.digest, r.payload_bytes, r.refers_to,
             None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(map(str, have)) == sorted(map(str, want))
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)


@pytest.mark.parametrize("wide", [False, True])
def test_members_are_located(tmp_path, monkeypatch, wide):
    if wide:  # makes the standard library write ZIP64 structures for a small file
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        for name in ("one", "dir/två"):
            with z.open(name, "w", force_zip64=True) as member:
                member.write(name.encode() * 20)
        z.comment = b"made for the test"
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "a.zip")) as f:
        for name, m in zip_members(f).items():
            assert f.read_at(m.size, m.offset) == name.encode() * 20


def test_compressed_or_broken_files_are_refused(tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a", "a" * 100)
    (tmp_path / "b.zip").write_bytes(b"no zip")
    for name in ("a.zip", "b.zip"):
        with fs.LocalFileSystem().open_input_file(str(tmp_path / name)) as f, pytest.raises(ValueError):
            zip_members(f)


def test_empty(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    listed = write_archives(df, F.col("page_id"), F.col("url"), F.col("html"), f"{tmp_path}/none")
    assert read_archives(listed, f"{tmp_path}/none").collect() == []
