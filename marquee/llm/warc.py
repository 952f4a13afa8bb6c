"""Write pages to web archives and put their records together again.

Archives are gzip files of WARC 1.1 records.  A page whose payload equals that
of an earlier page becomes a revisit record that names the first one.  HTTP
bodies use chunked transfer framing, and a record longer than a segment goes on
in continuation records, which may lie anywhere in the archive.

Reading groups continuation records by the record they continue, orders them by
segment number, checks their number and total length, and removes the chunk
framing.  Records bounded by the segment length also bound the size of a file.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marquee.llm.text import whole_text
from marquee.storage import saved

CHUNK_BYTES = 1 << 13
SEGMENT_BYTES = 1 << 14
FILE_RECORDS = 1 << 12
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
END = "\r\n"
_FIELDS = (
    "record_id string, type string, uri string, refers_to string, digest string, "
    "segment int, total_length bigint, block binary"
)


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``digest`` and ``first_id`` of each payload that several pages share."""
    sized = pages.where(F.octet_length("payload") >= least_bytes)
    shared = sized.groupBy(F.sha2("payload", 256).alias("digest")).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("pages")
    )
    return shared.where("pages > 1").drop("pages")


def _pieces(data: Column, size: int) -> Column:
    """``data`` cut into pieces of ``size`` bytes; at least one."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(data) - 1, F.lit(0)), F.lit(size))
    return F.transform(starts, lambda at: F.substring(data, at + 1, F.lit(size)))


def _chunked(payload: Column) -> Column:
    """The payload in chunked transfer framing, as text that holds raw bytes."""
    framed = F.transform(
        F.filter(_pieces(payload.cast("binary"), CHUNK_BYTES), lambda piece: F.octet_length(piece) > 0),
        lambda piece: F.concat(F.hex(F.octet_length(piece)), F.lit(END), piece.cast("string"), F.lit(END)),
    )
    return F.concat(F.array_join(framed, ""), F.lit(f"0{END}{END}"))


def _page_name(page: str) -> Column:
    return F.coalesce(F.concat(F.lit("urn:page:"), F.col(page).cast("string")), F.lit("urn:no-page"))


def _copy_name(name: str, digest: str, number: Column) -> Column:
    """The name of one of several rows that share a page id."""
    return F.concat_ws(";", name, digest, number.cast("string"))


def _with_names(pages: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add ``record``, a name that no other row has.

    It is the page's name, and for the ``repeated`` ones also the payload's
    digest and a number among the rows that share both.
    """
    single = pages.join(repeated, "name", "left_anti").withColumn("record", F.col("name"))
    if repeated.isEmpty():
        return single
    number = F.row_number().over(Window.partitionBy("name", "digest").orderBy("uri"))
    several = pages.join(repeated, "name", "left_semi").withColumn("number", number)
    return single.unionByName(several.withColumn("record", _copy_name("name", "digest", F.col("number"))).drop("number"))


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one response or revisit record per page as archives under ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes, the
    one with the smallest id holds it.  Null payloads count as empty, null
    addresses as empty text.  Rows that repeat an id or have none are records of
    their own.
    """
    pages = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(whole_text(uri_col), "[\r\n]", " ").alias("uri"),
        whole_text(payload_col).alias("payload"),
    )
    # Stored first, so that Spark broadcasts the shared digests only at a known small size.
    named = pages.withColumn("name", _page_name("id"))
    repeated = saved(named.groupBy("name").count().where("count > 1").select("name"))
    firsts = revisits(pages).withColumn("name", _page_name("first_id")).join(repeated.withColumn("several", F.lit(True)), "name", "left")
    first = F.when(F.col("several"), _copy_name("name", "digest", F.lit(1))).otherwise(F.col("name"))
    shared = saved(firsts.select(F.col("digest").alias("shared"), "first_id", first.alias("first_record")))
    judged = _with_names(named.withColumn("digest", F.sha2("payload", 256)), repeated).join(
        shared, (F.col("digest") == F.col("shared")) & (F.octet_length("payload") >= LEAST_REVISIT_BYTES), "left"
    )
    again = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("id"))
    http = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
    body = F.when(
        again, F.concat(F.lit(f"{http}Content-Length: "), F.octet_length("payload"), F.lit(END + END))
    ).otherwise(F.concat(F.lit(f"{http}Transfer-Encoding: chunked{END}{END}"), _chunked(F.col("payload"))))
    blocks = judged.select("record", "uri", "digest", F.when(again, F.col("first_record")).alias("first_record"), body.cast("binary").alias("body"))
    parts = blocks.select(
        "record", "uri", "digest", "first_record", F.octet_length("body").alias("total"), F.posexplode(_pieces(F.col("body"), SEGMENT_BYTES)).alias("at", "part")
    )
    more = F.col("total") > SEGMENT_BYTES
    goes_on = F.col("at") > 0
    last = (F.col("at") + 1) * SEGMENT_BYTES >= F.col("total")
    in_brackets = lambda *name: F.concat(F.lit("<"), *name, F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    kind = F.when(goes_on, "continuation").when(F.col("first_record").isNotNull(), "revisit").otherwise("response")
    head = F.concat_ws(
        "",
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.when(goes_on, in_brackets("record", F.lit(":"), F.col("at") + 1)).otherwise(in_brackets("record"))),
        F.lit(f"WARC-Date: {captured_at}{END}"),
        line("WARC-Target-URI", F.col("uri")),
        F.when(~goes_on, line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))),
        F.when(~goes_on, line("WARC-Refers-To", in_brackets("first_record"))),
        F.when(goes_on, line("WARC-Segment-Origin-ID", in_brackets("record"))),
        F.when(more, line("WARC-Segment-Number", (F.col("at") + 1).cast("string"))),
        F.when(more & last, line("WARC-Segment-Total-Length", F.col("total").cast("string"))),
        F.lit(f"Content-Type: application/http;msgtype=response{END}"),
        line("Content-Length", F.octet_length("part").cast("string")),
        F.lit(END),
    )
    # A record ends with two line ends, which the text writer adds to each row.
    records = parts.select(F.concat(head, F.col("part").cast("string")))
    records.write.option("lineSep", END + END).option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS
    ).text(path)


def _records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive file, each as the fields of ``_FIELDS``."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at : body - 4].decode("utf-8", "replace").split("\r\n")
        named = (line.partition(":") for line in lines[1:])
        fields = {name.strip().lower(): value.strip() for name, _, value in named}
        end = body + int(fields["content-length"])
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        yield (
            fields.get("warc-segment-origin-id", fields["warc-record-id"]),
            fields["warc-type"],
            fields.get("warc-target-uri"),
            fields.get("warc-refers-to"),
            fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            None if number is None else int(number),
            None if total is None else int(total),
            archive[body:end],
        )
        at = end + 4


def _parsed(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """All records that are, or are not, segments of a longer one."""
    names = [field.split()[0] for field in _FIELDS.split(", ")]

    def parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for content in batch["content"]:
                rows = [row for row in _records(gzip.decompress(content)) if (row[5] is not None) == segmented]
                yield pd.DataFrame(rows, columns=names).astype({"segment": "Int32", "total_length": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, _FIELDS)


def reassembled(segments: DataFrame) -> DataFrame:
    """One record for each origin whose segments are all there.

    Segments are ordered by number.  A record with a missing or repeated
    segment, or another total length than its last segment says, gets a null
    block.
    """
    joined = segments.groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        *(F.min_by(name, "segment").alias(name) for name in ("type", "uri", "refers_to", "digest")),
    )
    numbers = F.transform("parts", lambda part: part.segment)
    block = F.array_join(F.transform("parts", lambda part: part.block.cast("string")), "").cast("binary")
    whole = (numbers == F.sequence(F.lit(1), F.size("parts"))) & (F.octet_length(block) == F.col("total_length"))
    return joined.select("record_id", "type", "uri", "refers_to", "digest", F.when(whole, block).alias("block"))


def dechunked(body: bytes) -> bytes | None:
    """The payload without chunk framing, or null where the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
        if end < 0 or body[at - 2 : at] != b"\r\n":
            return None


@F.pandas_udf(BinaryType())
def _payload(blocks: pd.Series) -> pd.Series:
    def payload(block):
        if block is None:
            return None
        head, _, body = block.partition(b"\r\n\r\n")
        return dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body

    return blocks.map(payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the archives under ``path``.

    Columns: ``record_id``, ``type``, ``uri``, ``refers_to``, ``digest`` (as
    stored), ``stated_bytes`` (the HTTP content length, which revisits carry)
    and ``payload`` (null where segments or chunks are damaged, empty for
    revisits).
    """
    fields = ["record_id", "type", "uri", "refers_to", "digest", "block"]
    records = _parsed(spark, path, segmented=False).select(fields).unionByName(reassembled(_parsed(spark, path, segmented=True)))
    stated = F.regexp_extract(F.substring("block", 1, 1024).cast("string"), r"(?i)\r\nContent-Length: ([0-9]+)\r\n", 1)
    return records.select(
        "record_id",
        "type",
        "uri",
        "refers_to",
        "digest",
        F.when(F.col("type") == "revisit", stated.cast("long")).alias("stated_bytes"),
        _payload("block").alias("payload"),
    )
