"""A web archive in WARC files: a record for every page, each distinct large payload stored once.

Of records with equal payloads of at least ``min_revisit_bytes``, the one with
the largest page id is the response and carries the payload; the others are
revisits that refer to it.  Smaller payloads are always responses.  Reading
parses the records, recomputes length and digest from the stored bytes, and
stops at any record that does not match its header.

An archive is a folder of gzipped WARC files under ``response`` and ``revisit``,
with its description under ``warcinfo``.  Each record names the archive's random
id in its first lines, where Spark splits the files; no payload can hold that id.

Defined cases: a null page body is an empty payload; a null address leaves out
the target line; control characters in an address are percent-encoded, so that
they cannot end a header line; rows repeated with their id are a record each, of
which one can be the response; an empty table gives an empty archive; other
columns are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import read_table, saved
from rivalry.operators.skew import find_hot, hot_keys_from_counts, salted_lookup
from rivalry.session import work_dir

MIN_REVISIT_BYTES = 1_000
HOT_PAYLOAD_ROWS = 1_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RESPONSE, REVISIT, WARCINFO = "response", "revisit", "warcinfo"
LINE_END = "\r\n"
BLANK_LINE = RECORD_END = LINE_END * 2

RECORDS_SQL = """
WITH p AS (
  SELECT page_id, encode(coalesce(html, '')) AS body FROM pages),
r AS (
  SELECT page_id, octet_length(body) AS n, sha1(body) AS digest,
         max(page_id) OVER (PARTITION BY sha1(body)) AS response_id
  FROM p)
SELECT page_id, n AS payload_bytes, digest AS payload_digest,
       CASE WHEN n >= 1000 AND page_id <> response_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN n >= 1000 AND page_id <> response_id THEN response_id END AS refers_to
FROM r
"""


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _record_start(record_type: str, archive_id: str) -> str:
    """The first lines of every record of a type, which no payload can hold."""
    return f"WARC/1.1{LINE_END}WARC-Type: {record_type}{LINE_END}WARC-Warcinfo-ID: <{archive_id}>{LINE_END}"


def _records(pages: DataFrame, record_type: str, archive_id: str, captured_at: str) -> DataFrame:
    """Whole WARC records of ``page_id, url, sha1`` and either ``payload`` or ``refers_to``."""
    revisit = record_type == REVISIT
    block = F.lit("") if revisit else F.col("payload").cast("string")
    target = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    return pages.select(F.concat(
        F.lit(_record_start(record_type, archive_id)),
        _line("WARC-Record-ID", _record_uri(F.coalesce(F.col("page_id").cast("string"), F.lit("none")))),
        _line("WARC-Date", F.lit(captured_at)),
        F.coalesce(_line("WARC-Target-URI", target), F.lit("")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        *([_line("WARC-Refers-To", _record_uri(F.col("refers_to"))), _line("WARC-Profile", F.lit(REVISIT_PROFILE))] if revisit else []),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(LINE_END), block).alias("record"))


def _write(records: DataFrame, path: str) -> None:
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files under ``path``."""
    archive_id = f"urn:uuid:{uuid.uuid4()}"
    about = f"format: WARC File Format 1.1{LINE_END}"
    info = LINE_END.join(["WARC/1.1", f"WARC-Type: {WARCINFO}", f"WARC-Record-ID: <{archive_id}>", f"WARC-Date: {captured_at}",
                          "Content-Type: application/warc-fields", f"Content-Length: {len(about)}", "", about])
    _write(pages.sparkSession.createDataFrame([(info,)], "record string"), f"{path}/{WARCINFO}")

    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    bodies = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    address = F.unhex(F.sha2("payload", 256)).alias("address")
    large = F.octet_length("payload") >= min_revisit_bytes
    newest = F.max(F.struct("page_id", "url"))
    # one copy of each large payload leaves a task, however many pages there carry it
    stored = (bodies.filter(large).groupBy(address).agg(newest.alias("page"), F.any_value("payload").alias("payload"), F.any_value("sha1").alias("sha1"))
              .select("page.page_id", "page.url", "payload", "sha1"))
    _write(_records(bodies.filter(~large).unionByName(stored), RESPONSE, archive_id, captured_at), f"{path}/{RESPONSE}")

    pages_of = saved(bodies.filter(large).groupBy("page_id", "url", "sha1", address).agg(F.count(F.lit(1)).cast("int").alias("copies")), "page-payloads")
    shared = saved(pages_of.groupBy("address").agg(F.sum("copies").alias("n"), newest.alias("response")).filter("n > 1"), "shared-payloads")
    hot = hot_keys_from_counts(shared, "address", "n", min_rows=HOT_PAYLOAD_ROWS)
    is_response = F.struct("page_id", "url").eqNullSafe(F.col("response"))
    revisits = (salted_lookup(pages_of, shared, "address", "address", hot, spread="page_id").filter("n > 1")
                .withColumn("revisits", F.col("copies") - F.when(is_response, 1).otherwise(0)).filter("revisits > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("revisits"))))
                .withColumn("refers_to", F.col("response.page_id")))
    _write(_records(revisits, REVISIT, archive_id, captured_at), f"{path}/{REVISIT}")


def _field(name: str, pattern: str) -> Column:
    value = F.regexp_extract("header", rf"(?:^|\r\n){name}: {pattern}\r\n", 1)
    return F.when(value != "", value)


def _stored(spark: SparkSession, path: str, record_type: str) -> tuple[str, DataFrame]:
    """The first lines that all records of a type share, and the ``rest`` of each record."""
    info = spark.read.text(f"{path}/{WARCINFO}", wholetext=True).select(F.col("value").alias("header"))
    archive_id = info.select(_field("WARC-Record-ID", "<(.*?)>")).first()[0]  # one record
    start = _record_start(record_type, archive_id)
    return start, spark.read.schema("rest string").text(f"{path}/{record_type}", lineSep=start).filter("rest <> ''")


def _parsed(records: DataFrame) -> DataFrame:
    """Header fields and the checked payload's length of each record."""
    head = F.octet_length("header")
    block = F.col("rest").cast("binary").substr(head + len(LINE_END) + 1, F.octet_length("rest") - head - len(LINE_END + RECORD_END))
    whole = F.octet_length("block").cast("string") == _field("Content-Length", r"(\d+)")
    refers_to = _field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long")
    digest = _field("WARC-Payload-Digest", "sha1:([0-9a-f]+)")
    intact = whole & (refers_to.isNotNull() | (F.sha1("block") == digest))
    return (records.withColumn("header", F.concat(F.substring_index("rest", BLANK_LINE, 1), F.lit(LINE_END))).withColumn("block", block)
            .select(_field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
                    F.octet_length("block").cast("long").alias("payload_bytes"),
                    F.when(intact, digest).otherwise(F.raise_error(F.lit("a stored record does not match its header"))).alias("payload_digest"),
                    refers_to.alias("refers_to")))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest are those of the stored bytes; a revisit has them from the response it refers to.
    """
    responses = saved(_parsed(_stored(spark, path, RESPONSE)[1]), "responses")
    revisits = saved(_parsed(_stored(spark, path, REVISIT)[1]).drop("payload_bytes"), "revisits")
    lengths = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    hot = find_hot(revisits, "payload_digest", min_rows=HOT_PAYLOAD_ROWS)
    found = salted_lookup(revisits, lengths, "payload_digest", "payload_digest", hot, spread="page_id").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", F.raise_error(F.lit("a revisit refers to a payload that is not stored")).cast("long")))
    columns = lambda record_type: ["page_id", "payload_bytes", "payload_digest", F.lit(record_type).alias("record_type"), "refers_to"]
    return responses.select(*columns(RESPONSE)).unionByName(found.select(*columns(REVISIT)))


def whole_records(spark: SparkSession, path: str) -> DataFrame:
    """The WARC records of all pages as bytes (``record``), as they stand in the files."""
    parts = [rest.select(F.concat(F.lit(start), "rest").cast("binary").alias("record"))
             for start, rest in (_stored(spark, path, record_type) for record_type in (RESPONSE, REVISIT))]
    return parts[0].unionByName(parts[1])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole pages table and read the records back."""
    path = work_dir(spark, "web-archive")
    write_archive(read_table(spark, root, "pages"), path)
    return read_records(spark, path)
