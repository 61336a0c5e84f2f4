import gzip
import uuid
from collections import defaultdict
from glob import glob
from hashlib import sha1

import pytest

from feira.llm.warc import read_archives, write_archives
from feira.session import shared_dir

SCHEMA = "page_id long, url string, html string, type string"


@pytest.mark.parametrize("chunk_bytes", [700, 1 << 20])
def test_archives_round_trip(spark, chunk_bytes):
    breaks = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r"
    pages = [(1, "http://a/1", "x" * 1000), (2, "http://a/2\n", "x" * 1000), (3, None, "x" * 999), (4, "u", "x" * 999),
             (5, "u", None), (6, "u", ""), (7, "u", breaks * 90), (8, "u", "\r\n" * 1500), (9, "u", "é" * 2000), (10, "u", "é" * 2000),
             (11, "u", "é" * 2000), (12, "u", "a\r\n"), (13, "u", "a\r\n\r"), (None, "u", "x" * 1000)]
    path = shared_dir(spark, f"test-{uuid.uuid4().hex}")
    write_archives(spark.createDataFrame([(*p, "clash") for p in pages], SCHEMA).repartition(3), path, chunk_bytes=chunk_bytes)
    chunks = read_archives(spark, path).collect()
    payload, last = defaultdict(bytes), {}
    for r in sorted(chunks, key=lambda r: r.chunk):
        assert len(r.data) <= chunk_bytes
        payload[r.record] += bytes(r.data)
        if r.last:
            last[r.record] = r
    originals = {"1": "2", "": "2", "9": "11", "10": "11"}
    assert len(last) == len(pages)
    for number, _, html in pages:
        name, data = str(number or ""), (html or "").encode()
        r = last[name]
        assert (r.type, r.refers_to) == (("revisit", originals[name]) if name in originals else ("response", None))
        assert (r.bytes, r.sha1) == (len(data), sha1(data).hexdigest())
        assert payload[name] == (b"" if name in originals else data)
    files = [gzip.open(f).read() for f in glob(path.removeprefix("file:") + "/*.gz")]
    assert all(f.startswith(b"WARC/1.1\r\nWARC-Type: ") and f.endswith(b"\r\n\r\n") for f in files if f)


def test_no_pages(spark):
    path = shared_dir(spark, f"test-{uuid.uuid4().hex}")
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert read_archives(spark, path).count() == 0
