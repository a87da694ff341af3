"""Web pages as WARC archives with revisit records, and their merged index.

Spark writes the archives as text files whose record separator is the WARC
one, so any file system that Spark writes to will do, and only finished tasks
count.  Reading them back gives every archive's index in order of URL key and
capture time; these runs are merged into one history of captures.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.session import materialize, new_work_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The capture time in seconds, which WARC-Date can only give for the years 1970 to 9999.
SECONDS, LAST_SECOND = "X-Capture-Seconds", 253_402_300_799
#: Captures that one task merges.
CAPTURES_PER_TASK = 200_000
#: Shorter payloads are stored again each time.
MIN_REVISIT_BYTES = 1000
_INDEX = ("url_key string, captured_at long, page_id long, payload_bytes long, "
          "payload_digest string, record_type string, refers_to long, archive string")
_NAMES = [column.split()[0] for column in _INDEX.split(", ")]


def revisits(pages: DataFrame) -> DataFrame:
    """``(revisit_id, refers_to)``: pages whose payload, of at least
    ``MIN_REVISIT_BYTES``, is also that of a page with a higher id; the highest
    one is what they refer to."""
    payload = F.coalesce("html", F.lit(""))
    digests = (pages.filter(F.octet_length(payload) >= MIN_REVISIT_BYTES)
               .select("page_id", F.sha1(payload).alias("digest")))
    latest = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"),
                                            F.count(F.lit(1)).alias("n")).filter("n > 1"))
    return (digests.join(latest, "digest").filter("page_id <> refers_to")
            .groupBy(F.col("page_id").alias("revisit_id")).agg(F.max("refers_to").alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 64 << 20) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``,
    ``html``) into gzipped archives of about ``file_bytes`` before compression.

    A null page has an empty payload, a null URL no target.  ``captured_at``
    (seconds since 1970) is used where ``pages`` has it; else the page number,
    which follows the order of capture, stands for the time.  Repeated rows are
    records of their own.
    """
    pages = pages.select("page_id", "url", "html", F.coalesce(
        F.col("captured_at") if "captured_at" in pages.columns else F.col("page_id"),
        F.lit(0)).cast("long").alias("captured_at"))
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    n = max(1, -(-size // file_bytes))
    (pages.repartition(n, "page_id")
     .join(revisits(pages), F.col("page_id") == F.col("revisit_id"), "left")
     .select(_record().alias("record"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def _record() -> Column:
    payload, again = F.coalesce("html", F.lit("")), F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(payload))

    def page(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))

    headers = {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": F.coalesce(page(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.timestamp_seconds(
            F.greatest(F.lit(0), F.least("captured_at", F.lit(LAST_SECOND)))), F.current_timezone()),
                                   "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        SECONDS: F.col("captured_at").cast("string"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1(payload)),
        "WARC-Profile": F.when(again, PROFILE),
        "WARC-Refers-To": page(F.col("refers_to")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
             for name, value in headers.items()]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), block)


def url_key(url: str | None) -> str:
    """A URL as sort key: host name back to front, then path and query, in
    lower case, so that a site's pages stand together.  A malformed URL is its
    own key."""
    try:
        parts = urlsplit((url or "").lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed archive."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        at = end + 4 + int(headers["Content-Length"])
        yield headers, data[end + 4:at]
        at += 4


def archive_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The index of every archive in ``folder``, each sorted by URL key,
    capture time and page.  Sizes and digests are those of the payloads read;
    a revisit has them from its own headers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = sorted((_entry(*record, path) for record in read_records(
                    gzip.decompress(content.as_buffer()))), key=_order)
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_NAMES, row)) for row in rows], _schema())

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("path", "content").mapInArrow(run, _INDEX))


def _entry(headers: dict[str, str], block: bytes, archive: str) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
    digest = (headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
              else hashlib.sha1(payload).hexdigest())
    return (url_key(headers.get("WARC-Target-URI")), int(headers[SECONDS]), _page(headers["WARC-Record-ID"]), size, digest,
            headers["WARC-Type"], _page(headers.get("WARC-Refers-To", "")), archive)


def _page(name: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name)
    return int(found[1]) if found else None


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def _schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in _INDEX.split(", ")])


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the loser of its match and passes the winner up, so
    the next row costs one comparison per level, whatever the number of runs.
    """
    k = len(runs)
    at = [0] * k
    heads: list = [(_order(run[0]), i) if run else None for i, run in enumerate(runs)]

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] < heads[b]

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if k else 0
    while k and heads[winner] is not None:
        run = runs[winner]
        yield run[at[winner]]
        at[winner] += 1
        heads[winner] = (_order(run[at[winner]]), winner) if at[winner] < len(run) else None
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_history(runs: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page.

    Every task takes one range of keys out of all runs and merges them, so the
    tasks' results follow one another in order.  More captures make more ranges,
    not larger ones.
    """
    runs = materialize(runs, "archive-runs")
    tasks = max(1, -(-runs.count() // CAPTURES_PER_TASK))
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_archive: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                by_archive.setdefault(row[-1], []).append(row)
        rows = merge_runs(list(by_archive.values()))
        while part := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*part), _schema())], _NAMES)

    order = ["url_key", "captured_at", "page_id"]
    return (runs.repartitionByRange(tasks, *order).sortWithinPartitions("archive", *order)
            .mapInArrow(merge, _INDEX))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared work folder and return the history of
    captures read back from the archives."""
    folder = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    history = capture_history(archive_runs(pages.sparkSession, folder))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                          "url_key", "captured_at")
