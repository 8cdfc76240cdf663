"""Exported WARC files hold every record byte for byte."""

from __future__ import annotations

import gzip
import re

from biblioflow.llm import warc
from biblioflow.session import new_work_path


def test_exported_records_read_back(spark, tmp_path):
    page = "<p>é 汉字</p>\r\n\r\n" * 100
    rows = [(1, "http://a", page), (2, "http://b", page), (3, "http://c", "small\n"), (4, None, None)]
    archive = new_work_path(spark, "export_test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), archive)
    warc.export_warc(warc.read_archive(spark, archive), f"{tmp_path}/files")
    found = {}
    for file in (tmp_path / "files").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            http, _, payload = rest[:length].partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and http.startswith(b"HTTP/1.1 200 OK\r\n")
            assert rest[length : length + 4] == b"\r\n\r\n"
            page_id = int(re.search(rb"\r\nWARC-Record-ID: <urn:page:(\d+)>", header)[1])
            found[page_id] = (re.search(rb"\r\nWARC-Type: (\w+)", header)[1], payload)
            data = rest[length + 4 :]
    assert found == {1: (b"revisit", b""), 2: (b"response", page.encode()), 3: (b"response", b"small\n"), 4: (b"response", b"")}
