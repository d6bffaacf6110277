import gzip
import hashlib
import io

import pytest

from crmframe.llm.web_archives import arc_records, payload_summary, read_arc, read_warc, warc_records, with_record_types, write_warc


def version_block(version, fields):
    about = f"{version} 0 Example\n{fields}\n\n".encode()
    return b"filedesc://made.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about + b"\n"


# Made-up archives: version 1, then version 2 with an address that holds a space.
BODY = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + b"<p>same payload</p>" * 10
V1 = version_block(1, "URL IP-address Archive-date Content-type Archive-length")
V2 = version_block(2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length")


def one(url, content, more=b""):
    return url + b" 192.0.2.7 20010203040506 text/html " + more + b"%d\n" % len(content) + content + b"\n"


@pytest.mark.parametrize("packed", [True, False])
def test_both_versions_become_valid_records(spark, tmp_path, packed):
    pack = gzip.compress if packed else bytes
    odd = b"\xff\x00 not UTF-8 \r\n\r\nWARC/1.1\r\n\r\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "1.arc").write_bytes(
        pack(V1 + one(b"http://a.example/", BODY) + one(b"http://b.example/", odd) + one(b"http://c.example/", b"")))
    (tmp_path / "arc" / "2.arc").write_bytes(pack(V2 + one(b"http://d.example/a b", BODY, b"200 - - 0 made.arc ")))
    records = read_arc(spark, str(tmp_path / "arc"))
    assert records.count() == 4
    write_warc(records, "url", str(tmp_path / "warc"), compression="gzip" if packed else "none")
    read = read_warc(spark, str(tmp_path / "warc"))
    rows = {r.key: r for r in payload_summary(read).collect()}
    payload = BODY.partition(b"\r\n\r\n")[2]
    assert rows["http://a.example/"].record_type == "response"
    assert rows["http://b.example/"].payload_digest == hashlib.sha256(odd).hexdigest()
    assert rows["http://c.example/"].payload_bytes == 0
    last = rows["http://d.example/a b"]
    assert (last.record_type, last.refers_to, last.payload_bytes) == ("revisit", "http://a.example/", len(payload))
    assert last.payload_digest == hashlib.sha256(payload).hexdigest()
    assert last.recorded_at == "2001-02-03T04:05:06Z"
    assert len({r.record_id for r in rows.values()}) == 4


def test_damaged_records_are_set_aside_and_the_next_ones_read():
    found = lambda data: [(h.get("URL"), content, problem) for _, h, content, problem in arc_records(io.BytesIO(data))]
    good, last = one(b"http://a.example/", BODY), one(b"http://z.example/", b"end")
    bad_line = "no header line of this archive's version"
    assert found(V1 + good[:-20]) == [("http://a.example/", BODY[:-19], "cut short")]
    assert found(V2 + one(b"http://a.example/", b"abc")) == [(None, b"http://a.example/ 192.0.2.7 20010203040506 text/html 3\nabc\n", bad_line)]
    # A line end inside an address, and a record that is longer than it says.
    assert found(V1 + b"http://bro\n" + good + last) == [(None, b"http://bro\n", bad_line), ("http://a.example/", BODY, None), ("http://z.example/", b"end", None)]
    short = b"http://s.example/ 192.0.2.7 20010203040506 text/html 2\nabcdef\n"
    assert found(V1 + short + last) == [("http://s.example/", b"ab", None), (None, b"cdef\n", bad_line), ("http://z.example/", b"end", None)]
    assert found(b"") == []


def test_damaged_warc_records_are_set_aside():
    whole = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    found = lambda data: [(block, problem) for _, block, problem in warc_records(io.BytesIO(data))]
    assert found(whole + b"junk\r\n" + whole) == [(b"ab", None), (b"junk\r\n", "no record"), (b"ab", None)]
    assert found(b"WARC/1.1\r\nX: y\r\n\r\n" + whole) == [(b"", "no length"), (b"ab", None)]
    assert found(whole[:-5]) == [(b"a", "cut short")]
    assert found(b"") == []


def test_one_broken_file_does_not_stop_the_conversion(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    packed = gzip.compress(V1 + b"".join(one(b"http://%d.example/" % k, hashlib.sha512(b"%d" % k).digest() * 9) for k in range(50)))
    (tmp_path / "arc" / "broken.arc").write_bytes(packed[:len(packed) // 2])
    (tmp_path / "arc" / "good.arc").write_bytes(V1 + one(b"http://good.example/", BODY))
    records = read_arc(spark, str(tmp_path / "arc"))
    assert [r.problem for r in records.where("problem IS NOT NULL").collect()] == ["compressed data broken off"]
    write_warc(records, "url", str(tmp_path / "warc"))
    read = {r.key for r in payload_summary(read_warc(spark, str(tmp_path / "warc"))).collect()}
    assert "http://good.example/" in read and len(read) == records.where("problem IS NULL").count() > 1


def test_types_equal_brute_force_with_repeated_and_missing_keys(spark):
    large, other = b"x" * 100, b"y" * 100
    rows = [(3, large), (1, large), (1, large), (2, large), (2, large), (2, other), (None, large), (5, b"small"), (6, b"small"), (7, None)]
    found = with_record_types(spark.createDataFrame(rows, "key long, payload binary"), "key").collect()
    first = {p: min(k for k, q in rows if q == p and k is not None) for _, p in rows}
    expected = [(k, p, first[p] if p and len(p) >= 100 and k is not None and k != first[p] else None) for k, p in rows]
    assert sorted(map(repr, ((r.key, r.payload and bytes(r.payload), r.refers_to) for r in found))) == sorted(map(repr, expected))
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)
