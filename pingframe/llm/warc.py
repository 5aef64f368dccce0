"""Web archives: write WARC files, read them back, merge their capture indexes.

Reading an archive yields its captures sorted by URL key and time, a sorted
run. The runs of all archives are merged into one global index, so that every
page's capture history is contiguous and in order.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.llm.columns import landed
from pingframe.session import new_run_dir

CRLF = "\r\n"
# Payloads of at least this many bytes are stored once and then referred to.
REVISIT_BYTES = 1000
# Bytes of payload in one archive file: a file is parsed in one piece.
ARCHIVE_BYTES = 16 << 20
# Captures that one merging task holds.
CAPTURES_PER_RANGE = 100_000

CAPTURE = ("run string, position long, url_key string, captured_at string, page_id long, payload_bytes long, "
           "payload_digest string, record_type string, refers_to long")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   payload: str = "html", captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row below folder, as gzip-compressed archives.

    The payload is the text in UTF-8, null being empty. Of equal payloads of
    REVISIT_BYTES or more, the one with the largest page_id is a response
    record and the others are revisit records that refer to it. Records with
    a null address have no target. Of repeated rows one is the response; pages
    are read twice for this and must come in the same order, as stored tables do. The text writer ends every record with the
    two line ends that the format asks for.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8").alias("payload"))
    rows = (rows.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
            .withColumn("digest", F.sha1("payload")).withColumn("row", F.monotonically_increasing_id()))
    payloads = (rows.groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("original"), F.count(F.lit(1)).alias("copies"),
                                           F.max("payload_bytes").alias("bytes")).checkpoint())
    size = payloads.agg(F.sum(F.col("bytes") * F.col("copies")).alias("bytes"), F.sum("copies").alias("records")).first()
    per_file = max(1, ARCHIVE_BYTES * (size["records"] or 0) // max(size["bytes"] or 0, 1))
    repeated = (payloads.filter((F.col("copies") > 1) & (F.col("bytes") >= REVISIT_BYTES))
                .select("digest", F.col("original.page_id").alias("original"), F.col("original.row").alias("original_row")))
    rows = rows.join(repeated, "digest", "left")
    is_revisit = F.col("original").isNotNull() & (F.col("row") != F.col("original_row"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("payload_bytes"), F.lit(CRLF * 2))
    target = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    # concat_ws leaves out null fields.
    head = F.concat_ws(
        CRLF, F.lit("WARC/1.1"),
        F.when(is_revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(is_revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))),
        F.when(is_revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "),
                 F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.col("payload_bytes"))))
    block = F.when(is_revisit, http).otherwise(F.concat(http, F.decode("payload", "UTF-8")))
    (rows.select(F.concat(head, F.lit(CRLF * 2), block).alias("value")).write
     .option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder))


def url_key(url: str) -> str:
    """Sort key of an address: host names from the right, then the path."""
    host, slash, rest = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split(CRLF)[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parse(archive: bytes) -> Iterator[tuple]:
    """The captures of one archive; payloads are measured, not trusted."""
    unzip = zlib.decompressobj(31)
    data = unzip.decompress(archive)
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = _fields(data[at:body - 4])
        end = body + int(fields["content-length"])
        payload = data.index(b"\r\n\r\n", body) + 4
        if fields["warc-type"] == "revisit":
            size = int(_fields(data[body:payload - 4])["content-length"])
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
        else:
            size, digest = end - payload, hashlib.sha1(data[payload:end]).hexdigest()
        yield (url_key(fields.get("warc-target-uri", "")), fields["warc-date"], _page(fields["warc-record-id"]),
               size, digest, fields["warc-type"], _page(fields.get("warc-refers-to")))
        at = end + 4


def capture_order(capture: tuple) -> tuple:
    """URL key, time, then page id with null first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of every archive below folder, a sorted run per archive."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                run = sorted(_parse(content), key=capture_order)
                yield _frame([(path, i, *capture) for i, capture in enumerate(run)])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInPandas(parse, CAPTURE)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in CAPTURE.split(", ")]
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def merge_sorted(runs: list[list], key) -> Iterator:
    """Merge sorted lists with a loser tree.

    Inner node i keeps the loser of the match between its two subtrees, so
    that each step replays only the matches on the winner's way up. Equal keys
    come out in the order of their runs.
    """
    count = len(runs)
    heads = [iter(run) for run in runs]
    done = (1,)

    def advance(k: int) -> None:
        item = next(heads[k], None)
        entries[k] = (done, k, None) if item is None else ((0, key(item)), k, item)

    entries: list = [None] * count
    for k in range(count):
        advance(k)
    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if entries[a][:2] <= entries[b][:2] else (b, a)
    best = winners[1] if count > 1 else 0
    while count and entries[best][0] != done:
        yield entries[best][2]
        advance(best)
        node = (best + count) // 2
        while node:
            if entries[losers[node]][:2] < entries[best][:2]:
                losers[node], best = best, losers[node]
            node //= 2


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge sorted capture runs into one globally ordered index.

    The key space is cut into ranges of a bounded number of captures (a hot
    address is cut by time and page too); a task merges what the runs have in
    its range. Partitions and rows are in order of URL key, time and page id.
    """
    runs = runs.checkpoint()
    ranges = runs.count() // CAPTURES_PER_RANGE + 1

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[str, list] = {}
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for row in batch.itertuples(index=False, name=None):
                parts.setdefault(row[0], []).append(row)
        yield _frame(list(merge_sorted(list(parts.values()), lambda row: capture_order(row[2:]))))

    return (runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
            .sortWithinPartitions("run", "position").mapInPandas(merge, CAPTURE))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all landed pages, then index what the archives hold."""
    archive = new_run_dir(spark, "warc")
    write_archives(landed(spark, folder, "pages"), archive)
    return (merge_runs(read_runs(spark, archive))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"))
