"""Archives must give back every page and open at any record."""

import base64
import hashlib
import io

import zstandard
from pyarrow import fs

from quarry.llm.web_archive import read_archives, read_record, write_archives
from quarry.sinks import Workspace


def test_round_trip_with_revisits(spark):
    long = "<p>" + "word é " * 5000
    rows = [(7, "http://a/1", long), (3, "http://a/ü b\n", long), (5, None, None), (4, "http://a/2", ""), (9, "http://b", "x"),
            (9, "http://b", "x"), (None, "http://c", "x"), (8, "http://d", "x\r\n\r\ny")]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, sha1 string")
    index = write_archives(pages, Workspace.fresh(spark, "test").root, frame_bytes=20_000, file_bytes=1)
    got = sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                   None if r.payload is None else bytes(r.payload)) for r in read_archives(index).collect()), key=str)
    first = {long: 3, "": 4, "x": 9, "x\r\n\r\ny": 8}
    expected = []
    for page_id, _, html in rows:
        body = (html or "").encode()
        origin = first[html or ""]
        copy = page_id is not None and page_id != origin
        expected.append(("" if page_id is None else str(page_id), "revisit" if copy else "response", str(origin) if copy else None,
                         len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), None if copy else body))
    assert got == sorted(expected, key=str)
    for place in index.collect():
        assert read_record(place.file, place.frame, place.offset)["page_id"] == place.page_id
        system, path = fs.FileSystem.from_uri(place.file)
        with system.open_input_file(path) as file:  # any Zstandard reader can unpack the whole file
            assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read(8) == b"WARC/1.1"


def test_folder_without_a_scheme_is_on_the_default_file_system(spark):
    pages = spark.createDataFrame([(1, None, "x")], "page_id long, url string, html string")
    index = write_archives(pages, Workspace.fresh(spark, "test").root.removeprefix("file:"))
    assert [r.file.startswith("file:/") for r in index.collect()] == [True]
    assert read_archives(index).count() == 1


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, Workspace.fresh(spark, "test").root)).count() == 0
