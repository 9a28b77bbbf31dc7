"""Writing pages as WARC archives and reading archives in parallel.

Archives are split at any byte. Reading tasks break them at every text that
looks like the start of a record, also inside payloads, and state where each
such candidate says its successor begins. Pointer jumping from the start of each
file then finds the candidates that the chain of records really reaches; what
lies between two of them belongs to the payload of the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.tables import stored
from quotelake.session import cut_lineage, run_dir, ship_package

END = "\r\n\r\n"
MAGIC = "WARC/1."
RECORDS_PER_FILE = 20_000


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32 (upper case, RFC 4648)."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record for each page (``page_id``, ``url``, ``html``) as uncompressed WARC files below ``path``.

    Of pages with equal payloads the one with the smallest id becomes a
    response; others become revisits that name it and hold no payload. A null
    ``html`` is an empty payload. Pages without an id are responses.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.encode("html", "UTF-8")))
    repeated = cut_lineage(pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                           .where("n > 1").select("digest", "first"), "repeated-payloads")
    revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    payload = F.when(revisit, "").otherwise(F.col("html"))
    url = F.regexp_replace("url", r"\s", "%20")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.uuid()), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))),
        F.when(revisit, F.concat(F.lit("Payload-Length: "), F.octet_length("html"))),
        F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), F.octet_length(payload)))
    (pages.join(repeated, "digest", "left").select(F.concat(header, F.lit(END), payload).alias("value"))
     .write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(path))


def header_field(name: str) -> Column:
    """A header field by name in any case, null where missing."""
    value = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def record_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Everything between two record starts, real or not, with the length that it claims for a record.

    The text that separates them cannot begin inside itself, so that a reader
    finds it wherever its buffer ends. Values lack it; the first of a file is
    what stands before its first record.
    """
    text = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), "value")
    header = F.substring_index("value", END, 1)
    claimed = F.regexp_extract(header, r"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$", 1)
    return text.withColumn("size", F.octet_length("value").cast("long")).withColumn(
        "claim", F.when(claimed != "", F.octet_length(header) + len(END) + claimed.cast("long")))


def chain(candidates: pd.DataFrame) -> pd.DataFrame:
    """Which record each candidate of one file belongs to, for those that are not a whole record of their own.

    A file whose records do not lead from its start to its end is an error.
    """
    c = candidates.sort_values(["block", "seq"])
    size, n = c["size"].to_numpy(), len(c)
    start = np.concatenate([[0], np.cumsum(size + len(MAGIC))])
    claim = c["claim"].fillna(-1).to_numpy(np.int64)
    after = start[:-1] + claim + len(END) + len(MAGIC)
    at = np.searchsorted(start, after)
    linked = (claim >= 0) & (start[np.minimum(at, n)] == after)
    linked[0], at[0] = size[0] == 0, 1  # nothing may stand before the first record
    jump = np.append(np.where(linked, at, np.arange(n)), n)
    reached = np.zeros(n + 1, bool)
    reached[0] = True
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all() and (jump[jump] == jump).all():
            break
        reached, jump = more, jump[jump]
    if not reached[n]:
        raise ValueError(f"{c['file'].iloc[0]}: a record's length leads to no record after byte {start[np.flatnonzero(reached)[-1]]}")
    reached, ids = reached[:n], c["seq"].to_numpy()
    owner = np.maximum.accumulate(np.where(reached, np.arange(n), 0))
    alone = reached & (np.bincount(owner, minlength=n) == 1)
    alone[0] = False
    return pd.DataFrame({"seq": ids, "owner": np.where(owner > 0, ids[owner], -1)})[~alone]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files: ``file``, ``header``, ``payload`` (binary) and common header fields.

    A file whose chain breaks, because a length leads to no record, is an error.
    An archive holds at most as many record starts as one task can sort (24
    bytes each).
    """
    ship_package(spark)
    candidates = stored(record_candidates(spark, path), "record-candidates")
    parts = cut_lineage(candidates.select("file", "block", "seq", "size", "claim").groupBy("file").applyInPandas(
        chain, "seq long, owner long"), "record-parts")
    whole = candidates.join(parts, "seq", "left_anti").select("file", "value")
    pieces = candidates.join(parts.where("owner >= 0"), "seq").groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("block", "seq", "value"))).alias("parts"))
    records = whole.union(pieces.select("file", F.array_join("parts.value", MAGIC).alias("value")))
    header = F.substring_index("value", END, 1)
    found = records.withColumn("header", header).withColumn("length", header_field("Content-Length").cast("int"))
    payload = F.substring(F.col("value").cast("binary"), F.octet_length("header") + len(END) + 1, F.col("length"))
    return found.where("length is not null").select(
        "file", "header", payload.alias("payload"), header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("record_id"), header_field("WARC-Target-URI").alias("url"),
        header_field("WARC-Payload-Digest").alias("payload_digest"), header_field("WARC-Refers-To").alias("refers_to"),
        header_field("Payload-Length").cast("long").alias("payload_length"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared work folder and return what reading them back gives, one row for each page.

    Size and digest of a response come from its payload as read; those of a
    revisit from its header.
    """
    path = run_dir(pages.sparkSession, "warc")
    write_pages(pages, path)
    records = read_records(pages.sparkSession, path)
    own = F.col("record_type") == "response"

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), F.when(own, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(own, base32_sha1(F.col("payload"))).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
