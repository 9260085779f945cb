import gzip
import hashlib
import os
import tempfile

from tidewatch.llm.web_archives import convert_arc, read_arc

V1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
HEAD = b"HTTP/1.0 200 OK\r\nX-Note: WARC/1.1\r\n\r\n"
LONG = b"<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + bytes(range(256))  # made-up payload that looks like a record


def record(head, block):
    return head % len(block) + b"\n" + block + b"\n"


def folder_of(files):
    folder = tempfile.mkdtemp(prefix="arc-")
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)
    return folder


def test_conversion_of_both_versions(spark):
    one = [
        record(b"filedesc://one.arc 0.0.0.0 20010203 text/plain %d", V1),
        record(b"http://a.example/with space 192.0.2.7 20010203040506 text/html %d", HEAD + LONG),
        record(b"dns:a.example 192.0.2.7 20010203040507 text/dns %d", b"a.example. 1 IN A 192.0.2.7"),
        b"\n",
        record(b"http://a.example/empty 192.0.2.7 20010203040508 text/html %d", HEAD),
    ]
    two = [
        record(b"filedesc://two.arc 0.0.0.0 20020101000000 text/plain 200 - - 0 two.arc %d", V2),
        record(b"http://b.example/copy 2001:db8::1 20000101000000 text/html 200 - - 99 two.arc %d", HEAD + LONG),
        record(b"http://b.example/short 192.0.2.8 20020101000001 text/html 200 - - 99 two.arc %d", HEAD + b"short"),
        record(b"http://b.example/short 192.0.2.8 20020101000001 text/html 200 - - 99 two.arc %d", HEAD + b"short"),
        b"http://b.example/cut 192.0.2.8 20020101000002 text/html 200 - - 99 two.arc 5000\n" + HEAD + LONG[:150],
    ]
    arc = folder_of({"one.arc": b"".join(one), "two.arc.gz": b"".join(map(gzip.compress, two)), "none.arc": b""})
    warc = os.path.join(tempfile.mkdtemp(prefix="warc-"), "out")
    rows = convert_arc(spark, arc, warc).collect()
    by_uri = {}
    for row in rows:
        by_uri.setdefault(row.fields.get("warc-target-uri"), []).append(row)
    assert len(rows) == 9 and len({row.fields["warc-record-id"] for row in rows}) == 9
    assert [row.fields["warc-type"] for row in by_uri[None]] == ["warcinfo"] * 2

    (copy,), (first,) = by_uri["http://a.example/with space"], by_uri["http://b.example/copy"]
    assert first.payload == LONG and first.http == HEAD and first.fields["warc-type"] == "response"
    assert first.fields["warc-date"] == "2000-01-01T00:00:00Z" and first.fields["warc-ip-address"] == "2001:db8::1"
    assert first.fields["warc-payload-digest"] == "sha256:" + hashlib.sha256(LONG).hexdigest()
    assert copy.fields["warc-type"] == "revisit" and copy.payload == b"" and copy.http == HEAD
    assert copy.fields["warc-refers-to"] == first.fields["warc-record-id"]
    assert copy.fields["warc-refers-to-target-uri"] == "http://b.example/copy"
    assert copy.fields["warc-payload-length"] == str(len(LONG))

    assert [row.payload for row in by_uri["http://b.example/short"]] == [b"short"] * 2
    assert by_uri["http://a.example/empty"][0].payload == b""
    (dns,), (cut,) = by_uri["dns:a.example"], by_uri["http://b.example/cut"]
    assert dns.fields["warc-type"] == "resource" and dns.fields["content-type"] == "text/dns"
    assert cut.fields["warc-truncated"] == "unspecified" and cut.payload == LONG[:150]
    for row in rows:
        block = (row.http or b"") + row.payload
        assert row.fields["warc-block-digest"] == "sha256:" + hashlib.sha256(block).hexdigest()


def test_identifiers_and_missing_digits_of_dates(spark):
    arc = folder_of({"a.arc": record(b"filedesc://a.arc 0 2001 text/plain %d", V1) + record(b"http://a.example/ 0 200102 text/html %d", b"x" * 200) * 2})
    assert [row.date for row in read_arc(spark, arc).collect()] == ["2001-01-01T00:00:00Z"] + ["2001-02-01T00:00:00Z"] * 2
    runs = [convert_arc(spark, arc, os.path.join(tempfile.mkdtemp(prefix="warc-"), "out")).collect() for _ in range(2)]
    assert sorted(map(repr, (r.fields for r in runs[0]))) == sorted(map(repr, (r.fields for r in runs[1])))
    assert sorted(r.fields["warc-type"] for r in runs[0]) == ["resource", "revisit", "warcinfo"]
