import gzip

import pytest

from barmart.llm.web_archives import convert_arc, damaged_records, parse_arc, parse_warc, read_warc, warc_record

ABOUT = {1: b"1 0 X\nURL IP-address Archive-date Content-type Archive-length\n\n", 2: b"2 0 X\nURL and nine more\n\n"}


def arc(version, records):
    """A made-up ARC file."""
    more = b" 200 sum - 0 f.arc" if version == 2 else b""
    out = b"filedesc://f.arc 0.0.0.0 20010203 text/plain%s %d\n%s" % (more, len(ABOUT[version]), ABOUT[version])
    return out + b"".join(b"%s 1.2.3.4 20010203040506 text/html%s %d\n%s\n" % (url, more, len(b), b) for url, b in records)


@pytest.mark.parametrize("version", [1, 2])
def test_arc_records_by_declared_length(version):
    blocks = [(b"http://a", b"HTTP/1.0 200 OK\r\n\r\nfiledesc://no 1 2 3 4\n\n"), (b"dns:b", b""), (b"http://c", b"\n\n\xff")]
    for content in (arc(version, blocks), gzip.compress(arc(version, blocks))):
        assert [(u.encode(), b) for u, _, _, _, b in parse_arc(content)] == blocks
    with pytest.raises(ValueError, match="cut short"):
        list(parse_arc(arc(version, blocks)[:-3]))


def test_warc_record_round_trip():
    block = b"HTTP/1.0 200 OK\r\nContent-Length: 9\r\n\r\n\r\n\r\nWARC/"
    records = warc_record("http://a", "1.2.3.4", "20010203", block, None) + warc_record("http://a", "1.2.3.4", "20010204", block, ("<urn:x>", "http://b"))
    (first, body), (second, rest) = parse_warc(records)
    assert body == block and rest == block[: block.index(b"\r\n\r\n") + 4]
    assert first["warc-date"] == "2001-02-03T00:00:00Z" and first["warc-type"] == "response"
    assert second["warc-refers-to"] == "<urn:x>" and first["warc-payload-digest"] == second["warc-payload-digest"]


def test_convert_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    page = lambda n, text: b"HTTP/1.0 200 OK\r\nOrder: %d\r\nContent-Length: %d\r\n\r\n%s" % (n, len(text), text)
    (tmp_path / "in" / "a.arc").write_bytes(arc(1, [(b"http://a", page(1, b"same")), (b"http://b", page(3, b"same"))]))
    (tmp_path / "in" / "b.arc.gz").write_bytes(gzip.compress(arc(2, [(b"http://c", page(2, b"same")), (b"http://d", page(9, b"\xff\xfe"))])))
    convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "out"), "Order")
    got = {r.url: r for r in read_warc(spark, str(tmp_path / "out")).collect()}
    assert {u: r.record_type for u, r in got.items()} == {"http://a": "revisit", "http://b": "response", "http://c": "revisit", "http://d": "response"}
    assert got["http://a"].refers_to == got["http://c"].refers_to == got["http://b"].record_id
    assert got["http://a"].payload_bytes == 4 and bytes(got["http://d"].payload) == b"\xff\xfe"


def test_damaged_records_are_left_out_and_listed(spark, tmp_path):
    """The damage is made: a record line without its length, a cut record, and a cut compressed file."""
    (tmp_path / "in").mkdir()
    records = [(b"http://%d" % i, b"HTTP/1.0 200 OK\r\n\r\nbody %d of 1 2 3\nline" % i) for i in range(6)]
    whole = arc(1, records)
    line = whole.index(b"http://2 ")
    end = whole.index(b"\n", line)
    (tmp_path / "in" / "a.arc").write_bytes(whole[: end - 3] + whole[end:])
    (tmp_path / "in" / "b.arc").write_bytes(arc(2, [(b"http://x", b"first"), (b"http://y", b"second")])[:-4])
    rest = gzip.compress(arc(1, [(b"http://z", b"z" * 9)])) + gzip.compress(b"http://late 1 20010203040506 a 9\n")[:20]
    (tmp_path / "in" / "c.arc.gz").write_bytes(rest)
    convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "out"), "Order")
    got = {r.url for r in read_warc(spark, str(tmp_path / "out")).collect()}
    assert got == {"http://0", "http://1", "http://3", "http://4", "http://5", "http://x", "http://z"}
    damage = damaged_records(spark, str(tmp_path / "in")).collect()
    assert sorted(r.path.rsplit("/", 1)[1] for r in damage) == ["a.arc", "b.arc", "c.arc.gz"]
