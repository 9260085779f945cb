"""Convert legacy ARC web archives to WARC files, and read WARC files."""

from __future__ import annotations

import gzip
import io
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize

#: Fields of an ARC record's header line, by the version that the archive's first record states.
ARC_FIELDS = {
    1: "uri ip date mime length".split(),
    2: "uri ip date mime status checksum location offset archive length".split(),
}
CAPTURES = "archive string, position long, kind string, uri string, ip string, date string, mime string, http binary, payload binary, truncated boolean"
RECORDS = "archive string, fields map<string,string>, http binary, payload binary"
BATCH_BYTES = 16_000_000


def _opened(content: bytes) -> io.BufferedIOBase:
    """An archive's bytes as a stream, unzipped on the way whether it was zipped whole or record by record."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _http_parts(block: bytes) -> tuple[bytes | None, bytes]:
    """The head of an HTTP response with the empty line after it, and its payload; no head if it is none."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[: end.end()], block[end.end() :]) if end else (None, block)


def arc_captures(archive: str, content: bytes):
    """Rows of ``CAPTURES`` for one ARC file.

    The declared length alone says where a record ends.  Lines between records that are no header are passed
    over.  The URI may hold spaces, as all other fields are counted from the line's end.
    """
    stream, version, position = _opened(content), 1, 0
    while line := stream.readline():
        first, names = line.startswith(b"filedesc:"), ARC_FIELDS[version]
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        values = text.split(" ") if first else text.rsplit(" ", len(names) - 1)
        length = line.rsplit(b" ", 1)[-1].strip()
        if length.isdigit() and (len(values) >= 5 if first else len(values) == len(names)):
            block = stream.read(int(length))
            if first:
                version = 2 if block.startswith(b"2") else 1
            field = dict(zip(names, values))  # both versions start with the same four fields
            digits = re.sub(r"\D", "", field["date"])[:14]
            date = digits + "19700101000000"[len(digits) :]
            date = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z"
            http, payload = _http_parts(block)
            kind = "warcinfo" if first else "response" if http else "resource"
            yield archive, position, kind, field["uri"], field["ip"], date, field["mime"], http, payload, len(block) < int(length)
            position += 1


def warc_records(archive: str, content: bytes):
    """Rows of ``RECORDS`` for one WARC file; ``fields`` has the header's fields by their names in lower case."""
    stream = _opened(content)
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            yield archive, fields, *_http_parts(stream.read(int(fields["content-length"])))


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """Rows that ``parse`` finds in each file under ``path``; a file is read by one task, record by record."""
    columns = [c.strip().split(" ")[0] for c in re.split(r",(?![^<]*>)", schema)]

    def rows(batches):
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                found, size = [], 0
                for row in parse(archive, content):
                    found.append(row)
                    size += len(row[-1] if isinstance(row[-1], bytes) else row[-2])
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(found, columns=columns)
                        found, size = [], 0
                yield pd.DataFrame(found, columns=columns)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(rows, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files under ``path``, zipped or not, as rows of ``CAPTURES``.

    ``date`` is in the form that WARC uses; missing digits are filled up from 1970-01-01.  ``truncated`` marks
    a last record of which less is left than its header says.  An empty file has no records.
    """
    return _read(spark, path, arc_captures, CAPTURES)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, zipped or not, as rows of ``RECORDS``."""
    return _read(spark, path, warc_records, RECORDS)


def _line(name: str, value: Column) -> Column:
    """A header line, null (and so left out) without a value."""
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _uuid(*of: Column) -> Column:
    return F.regexp_replace(F.md5(F.concat_ws(" ", *of).cast("binary")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def write_warc(spark: SparkSession, captures: DataFrame, path: str, *, first_by: Column | None = None, least_revisit: int = 100) -> None:
    """Write ``captures`` (rows of ``CAPTURES``) as zipped WARC 1.1 files to the new folder ``path``.

    Identifiers follow from archive and position, so that a repeated conversion gives the same ones.  Of
    captures with equal payloads of at least ``least_revisit`` bytes, the first one by ``first_by`` (by default
    date, then URI) keeps its payload and the others become revisits of it, which hold the HTTP head only.
    Ties go to the first by archive and position.
    """
    digest = F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    captures = captures.withColumns({"digest": digest, "id": _uuid(F.col("archive"), F.col("position")), "bytes": F.octet_length("payload")})
    order = F.struct(*([first_by] if first_by is not None else [F.col("date"), F.col("uri")]), "archive", "position")
    can_revisit = (F.col("kind") != "warcinfo") & (F.col("bytes") >= least_revisit)
    first = captures.where(can_revisit).select("digest", order.alias("order"), F.struct("id", "uri", "date").alias("first"))
    first = first.groupBy("digest").agg(F.min_by("first", "order").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = materialize(spark, first, "repeated-payloads")

    info = F.encode(F.concat(F.lit("format: WARC File Format 1.1\r\nisPartOf: "), F.col("uri"), F.lit("\r\n")), "UTF-8")
    records = captures.join(first, "digest", "left").withColumn("revisit", F.coalesce(can_revisit & (F.col("first.id") != F.col("id")), F.lit(False)))
    records = records.withColumn("type", F.when(F.col("revisit"), "revisit").otherwise(F.col("kind"))).withColumn(
        "block", F.when(F.col("type") == "warcinfo", info).otherwise(
            F.concat(F.coalesce("http", F.lit(b"")), F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload")))
        )
    )
    is_info, of_first = F.col("type") == "warcinfo", lambda name: F.when(F.col("revisit"), F.col("first")[name])
    mime = F.when(is_info, "application/warc-fields").when(F.col("http").isNotNull(), "application/http; msgtype=response").otherwise(F.col("mime"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        _line("WARC-Type", F.col("type")),
        _line("WARC-Record-ID", F.col("id")),
        _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.when(~is_info, F.col("uri"))),
        _line("WARC-IP-Address", F.when(~is_info & F.col("ip").rlike("[.:]"), F.col("ip"))),
        _line("WARC-Payload-Digest", F.when(~is_info, F.col("digest"))),
        _line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("block", 256))),
        _line("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("WARC-Refers-To", of_first("id")),
        _line("WARC-Refers-To-Target-URI", of_first("uri")),
        _line("WARC-Refers-To-Date", of_first("date")),
        # not in the standard, which allows further fields: how long the payload is that a revisit leaves out
        _line("WARC-Payload-Length", F.when(F.col("revisit"), F.col("bytes"))),
        _line("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        _line("Content-Type", mime),
        _line("Content-Length", F.octet_length("block")),
    )
    # every record ends with two empty lines, which the text writer adds
    record = F.concat(F.encode(F.concat(head, F.lit("\r\n\r\n")), "UTF-8"), "block")
    records.select(record.cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def convert_arc(spark: SparkSession, arc: str, warc: str, **options) -> DataFrame:
    """Write the ARC files under ``arc`` as WARC files to the new folder ``warc``, and read these back."""
    write_warc(spark, read_arc(spark, arc), warc, **options)
    return read_warc(spark, warc)
