"""WARC archives of crawled pages and their merged capture index.

Pages are written as WARC 1.1 records. Pages with equal payloads share one stored copy: that of
the largest id is a response, the others are revisits that refer to it. Reading an archive
yields one index entry per record. Each archive file is a run sorted by URL key and capture
time; a loser tree merges the runs of each key range, which gives globally ordered capture
histories.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import stage
from ledgerline.session import read_table, run_dir

FILE_BYTES = 32 << 20
# Index entries merged by one task; more entries make more key ranges.
RANGE_ENTRIES = 200_000
CAPTURED_AT = "1970-01-01T00:00:00Z"
END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of ``payload`` as 32 upper-case base32 characters: four for every five hex digits."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """Sortable form of a URL: host parts in reverse, then path and query, without scheme, port or fragment."""
    plain = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", ""))
    host = F.regexp_replace(F.regexp_extract(plain, r"^[^/?:]*", 0), r"^www\d*\.", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.regexp_replace(plain, r"^[^/?]*", ""))


def write_archives(pages: DataFrame, captured_at: Column | None = None, file_bytes: int = FILE_BYTES) -> str:
    """Write one record per page into gzipped WARC files of about ``file_bytes``; return their folder."""
    html = F.coalesce(F.col("html"), F.lit(""))
    stamp = F.coalesce((captured_at if captured_at is not None else F.lit(CAPTURED_AT)).cast("string"), F.lit(CAPTURED_AT))
    rows = pages.select("page_id", F.regexp_replace(F.regexp_replace(
        F.coalesce(F.col("url"), F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"), html.alias("html"),
        stamp.alias("stamp"), payload_digest(html).alias("digest"))
    repeats = stage(pages.select("page_id", payload_digest(html).alias("digest"), F.octet_length(html).alias("size"))
                    .groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"),
                                           F.sum("size").alias("size")), "warc-payloads")
    count, size = repeats.agg(F.sum("n"), F.sum("size")).first()
    rows = rows.join(repeats.where("n > 1").select("digest", "first_id"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("html"), F.lit(END + END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{END}WARC-Date: "), "stamp", F.lit(f"{END}WARC-Target-URI: "), "url",
        F.lit(f"{END}WARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit(f"{END}WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"),
                                 F.lit(f">{END}WARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit(f"{END}Content-Type: application/http;msgtype=response{END}Content-Length: "), F.octet_length(block),
        F.lit(END + END), block)
    path = run_dir(pages.sparkSession, "warc")
    per_file = max(1, int(file_bytes * (count or 1) / max(size or 1, 1)))
    rows.select(record.alias("value")).write.option("lineSep", END + END).option("compression", "gzip") \
        .option("maxRecordsPerFile", per_file).text(path)
    return path


def parse_records(archive: bytes) -> Iterator[dict]:
    """Header fields, payload size and digest of each record of an uncompressed archive.

    The payload of a response is read and its digest computed; that of a revisit is described by
    its HTTP header and its stated digest.
    """
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at:body - 4].decode("utf-8").split(END)
        fields = dict(line.partition(": ")[::2] for line in lines[1:])
        end = body + int(fields["Content-Length"])
        payload = archive.index(b"\r\n\r\n", body, end) + 4
        http = dict(line.partition(": ")[::2] for line in archive[body:payload - 4].decode("utf-8").split(END)[1:])
        fields |= {"offset": at, "length": end + 4 - at, "payload_bytes": int(http["Content-Length"]),
                   "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
        if fields["WARC-Type"] == "response":
            fields |= {"payload_bytes": end - payload, "payload_digest": base64.b32encode(
                hashlib.sha1(memoryview(archive)[payload:end]).digest()).decode()}
        yield fields
        at = end + 4


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


ENTRY = ("run string, offset long, length long, url string, captured_at string, page_id long, record_type string, "
         "refers_to long, payload_bytes long, payload_digest string")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One index entry per record of the archives below ``path``."""
    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for run, content in zip(frame["path"], frame["content"]):
                yield pd.DataFrame([(
                    run, r["offset"], r["length"], r["WARC-Target-URI"], r["WARC-Date"], _page_number(r["WARC-Record-ID"]),
                    r["WARC-Type"], _page_number(r.get("WARC-Refers-To")), r["payload_bytes"], r["payload_digest"])
                    for r in parse_records(gzip.decompress(content))],
                    columns=[c.split()[0] for c in ENTRY.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInPandas(read, ENTRY)


class LoserTree:
    """Merges sorted runs; each inner node keeps the loser of its match, the overall winner is on top."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.at, self.size = runs, [0] * len(runs), max(len(runs), 1)
        self.losers = [-1] * self.size
        for run in range(len(runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        if self.at[a] >= len(self.runs[a]):
            return False
        return self.at[b] >= len(self.runs[b]) or (self.runs[a][self.at[a]], a) < (self.runs[b][self.at[b]], b)

    def _play(self, run: int) -> None:
        node = (run + self.size) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = run
                return
            if self._before(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs:
            run = self.losers[0]
            if self.at[run] >= len(self.runs[run]):
                return
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            self._play(run)


def merge_index(entries: DataFrame, range_entries: int = RANGE_ENTRIES) -> DataFrame:
    """Capture histories: index entries in global order of URL key, capture time and page.

    Each range of about ``range_entries`` is merged from its sorted runs, one per archive file, by one
    task; a host or URL with very many captures is split over ranges by time and page.
    """
    entries = stage(entries, "warc-entries")
    ranges = entries.count() // range_entries + 1
    order = ["url_key", "captured_at", "page_id", "run", "offset"]
    keyed = entries.withColumn("url_key", url_key(F.col("url")))
    columns = keyed.columns

    def merge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat(list(frames) or [pd.DataFrame(columns=columns)], ignore_index=True)
        if len(whole):
            keys = list(zip(whole["url_key"], whole["captured_at"], whole["page_id"].fillna(-1), whole["run"],
                            whole["offset"], range(len(whole))))
            starts = [*whole.index[whole["run"] != whole["run"].shift()], len(whole)]
            yield whole.iloc[[key[-1] for key in LoserTree([keys[a:b] for a, b in zip(starts, starts[1:])])]]

    return keyed.repartitionByRange(ranges, *order).sortWithinPartitions("run", *order).mapInPandas(merge, keyed.schema)


def archive_pages(pages: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """Archive pages and return the merged index read back from the archives.

    ``pages`` needs ``page_id``, ``url`` and ``html``; ``captured_at`` is an ISO 8601 text. One row
    per page row. NULL html is an empty payload, a NULL URL an empty one; a page without an id is
    a response only if no page with an id has its payload. Repeated rows are archived each. An
    empty table gives an empty index.
    """
    return merge_index(read_archives(pages.sparkSession, write_archives(pages, captured_at)))


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """What the archives hold of each crawled page, in the order of the capture index."""
    return archive_pages(read_table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
