r"""Web archives (WARC): writing them, and reading them back in parallel.

A record is a header, a block and a blank line, and the next one begins where
the header's Content-Length says this one ends.  A task that starts in the
middle of a file cannot know whether a "WARC/1.0" it meets opens a record or
lies inside a page.  So reading takes two passes:

1. Every task lists the candidate records of its part of the file, each with
   its successor's offset, and shortens the chains within the part.  Pointer
   jumping from the start of the file then finds where the true chain enters
   each part.
2. Every task follows the chain through its part.  Text between two true
   records belongs to the first of them, whatever it looks like.

A record that holds no "WARC/1.0" itself never leaves its task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.shipping import ship_package
from quotelake.llm.words import text_bytes
from quotelake.sources.workspace import Workspace

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
#: Smaller payloads are stored again each time they occur.
REVISIT_BYTES = 100
#: Repeated payloads whose digests are sent to every task, about 100 MB; if there
#: are more, pages are shuffled by digest instead.
SENT_DIGESTS = 500_000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK
_LENGTH = re.compile(rb"(?:^|\r\n)Content-Length: (\d{1,18})\r\n", re.I)


def with_revisits(pages: DataFrame, key: str, payload: Column, smallest: int = REVISIT_BYTES) -> DataFrame:
    """Adds ``payload`` (null: empty), ``payload_digest``, ``payload_bytes``,
    ``record_type`` and ``refers_to``.

    Of the pages with one payload of at least ``smallest`` bytes, the one
    with the smallest key is the response and the others revisit it.
    """
    full = F.coalesce(payload, F.lit(""))
    made = pages.withColumns({"payload": full, "payload_digest": F.sha2(full, 256),
                              "payload_bytes": F.octet_length(full).cast("long")})
    repeated = (pages.select(F.col(key).alias("_first"), F.sha2(full, 256).alias("_digest"),
                             F.octet_length(full).alias("_bytes"))
                .where(F.col("_bytes") >= smallest).groupBy("_digest")
                .agg(F.min("_first").alias("_first"), F.count(F.lit(1)).alias("_pages"))
                .where("_pages > 1").drop("_pages"))
    repeated = Workspace.create(pages.sparkSession, "revisits").persist(repeated, "repeated")
    if repeated.count() <= SENT_DIGESTS:
        repeated = F.broadcast(repeated)
    revisit = F.col("_digest").isNotNull() & ~F.col(key).eqNullSafe(F.col("_first"))
    return (made.join(repeated, F.col("payload_digest") == F.col("_digest"), "left")
            .withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"),
                          "refers_to": F.when(revisit, F.col("_first"))})
            .drop("_digest", "_first"))


def write_archives(records: DataFrame, key: str, url: str, path: str,
                   written_at: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record per row of ``with_revisits``; a revisit has no
    payload of its own.  White space in a URL is dropped."""
    revisit = F.col("record_type") == "revisit"
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    lines = [
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col(key))),
        F.lit(f"WARC-Date: {written_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.regexp_replace(url, r"\s+", ""), F.lit("about:blank"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *lines), F.lit(BREAK), block)
    records.select(record.alias("value")).write.text(path, lineSep=BREAK, compression="none")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], int, int, pa.Array, int]]:
    """Text between two magics: its part of the file, where its own magic
    begins and it ends, counted from the part's start, and its place."""
    part, at = None, 0
    for batch in batches:
        _, offsets = text_bytes(batch.column("value"))
        sizes = np.diff(offsets).tolist()
        for i, here in enumerate(zip(batch.column("path").to_pylist(), batch.column("part").to_pylist())):
            if here != part:
                part, at = here, 0
            yield part, at - len(MAGIC), at + sizes[i], batch.column("value"), i
            at += sizes[i] + len(MAGIC)


def _successor(start: int, text: bytes) -> int | None:
    """Where the record after this one begins; None if this is no record."""
    head = text.find(BREAK.encode())
    length = _LENGTH.search(text[:head + 2]) if head >= 0 else None
    return start + len(MAGIC) + head + 2 * len(BREAK) + int(length[1]) if length else None


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass 1: the candidates of each part, with the last record of the chain
    that starts there and the offset at which it leaves the part."""
    def shortened(part: tuple[str, int], size: int, found: dict[int, int]) -> pa.RecordBatch:
        ways: dict[int, tuple[int, int]] = {}
        for start in reversed(found):
            ways[start] = ways.get(found[start], (start, found[start]))
        rows = [(start, last, leaves) for start, (last, leaves) in ways.items()] or []
        rows.append((None, None, None))
        start, last, leaves = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([part[0]] * len(rows)), *(pa.array(c, pa.int64()) for c in (
                [part[1]] * len(rows), [size] * len(rows), start, last, leaves))],
            names=["path", "part", "size", "start", "last", "leaves"])

    part, size, found = None, 0, {}
    for here, start, stop, texts, i in _segments(batches):
        if here != part:
            if part:
                yield shortened(part, size, found)
            part, found = here, {}
        size = stop + len(MAGIC)
        after = _successor(start, texts[i].as_py().encode())
        if after is not None:
            found[start] = after
    if part:
        yield shortened(part, size, found)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: ``header`` (without the first
    line), ``payload`` (the block after its own header) and ``intact``, false
    if the file ends before the record does."""
    ship_package(spark)
    raw = spark.read.text(path, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"), "value")
    space = Workspace.create(spark, "archive-read")
    chains = space.persist(raw.mapInArrow(
        _chains, "path string, part long, size long, start long, last long, leaves long"), "chains")

    before = Window.partitionBy("path").orderBy("part")
    parts = (chains.where("start IS NULL").select("path", "part", "size")
             .withColumn("base", F.sum("size").over(before) - F.col("size")))
    links = chains.where("start IS NOT NULL").join(parts.select("path", "part", "base"), ["path", "part"]).select(
        "path", "part", (F.col("start") + F.col("base")).alias("start"),
        (F.col("last") + F.col("base")).alias("last"), (F.col("leaves") + F.col("base")).alias("leaves"))
    jumps = space.persist(links.select("path", "start", "leaves"), "jumps-0")
    reached = space.persist(jumps.select("path").distinct().withColumn("start", F.lit(0).cast("long")), "reached-0")
    step = 0
    while not jumps.isEmpty():
        step += 1
        further = reached.join(jumps, ["path", "start"]).select("path", F.col("leaves").alias("start"))
        reached = space.persist(reached.union(further).distinct(), f"reached-{step}")
        onward = jumps.select("path", F.col("start").alias("leaves"), F.col("leaves").alias("end"))
        jumps = space.persist(jumps.join(onward, ["path", "leaves"]).select(
            "path", "start", F.col("end").alias("leaves")), f"jumps-{step}")

    # one row per part of a file, so the list is as long as the data have splits
    entries = links.join(reached, ["path", "start"]).select("path", "part", "start", "last")
    known = parts.join(entries, ["path", "part"], "left").select(
        "path", "part", "base", "start",
        F.last("last", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("open"))
    plan = {(r.path, r.part): (r.base, r.start, r.open) for r in known.collect()}
    shared = spark.sparkContext.broadcast(plan)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = base = entry = record = awaited = None
        rows: list[tuple[str, int, int, str, bool]] = []
        held = 0
        for here, start, stop, texts, i in _segments(batches):
            if here != part:
                part = here
                base, entry, record = shared.value[here]
                awaited = entry
            start, text = start + base, texts[i].as_py()
            whole = False
            if start == awaited:
                record, awaited = start, _successor(start, text.encode())
                whole = awaited == stop + base
            if record is not None and start >= 0:
                rows.append((part[0], record, start, text, whole))
                held += len(text)
            if held > 1 << 22:
                yield _as_batch(rows)
                rows, held = [], 0
        if rows:
            yield _as_batch(rows)

    pieces = raw.mapInArrow(follow, "path string, record long, start long, value string, whole boolean")
    joined = (pieces.where("NOT whole").groupBy("path", "record")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))),
                                            lambda p: p["value"]), MAGIC).alias("value")))
    text = pieces.where("whole").select("value").union(joined.select("value"))
    split = F.instr("value", BREAK)
    block = F.expr(f"substring(value, instr(value, '{BREAK}') + {len(BREAK)})")
    records = text.select(F.substring("value", F.lit(1), split - 1).alias("header"), block.alias("block"))
    length = header_field("Content-Length").cast("long")
    return records.select(
        "header", F.expr(f"substring(block, instr(block, '{BREAK}') + {len(BREAK)}, "
                         f"char_length(block) - instr(block, '{BREAK}') - {2 * len(BREAK) - 1})").alias("payload"),
        (F.octet_length("block") == length + len(BREAK)).alias("intact"))


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                      names=["path", "record", "start", "value", "whole"])


def header_field(name: str) -> Column:
    """The value of one line of ``header``; null if it has no such line."""
    found = F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)
