"""Write and read web archives (WARC), and find where a replica differs from its original.

The audit hashes every record, then the records of each range of offsets, then ever wider
ranges up to one root for each archive. Where two roots agree the archives do. Where they
differ, only the ranges below that differ are looked at, down to the records. Those that were only
moved are told from damaged ones by their hashes.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Ends a record; also what separates a record's header from its content.
BREAK = "\r\n\r\n"

#: The first line of every record.
VERSION = "WARC/1.0\r\n"

#: Bytes of records that are handed on together.
BATCH_BYTES = 4 << 20

RANGE_BYTES = 1 << 16
FANOUT = 16


def resource_record(record_id: Column, uri: Column, date: Column, content: Column) -> Column:
    """A page as the text of one WARC record; null content counts as empty."""
    content = F.coalesce(content, F.lit(""))
    one_line = lambda value: F.regexp_replace(F.coalesce(value, F.lit("")), r"[\r\n]", " ")
    return F.concat(
        F.lit(VERSION + "WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), one_line(record_id.cast("string")),
        F.lit(">\r\nWARC-Date: "), F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), one_line(uri), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(content).cast("string"), F.lit(BREAK), content)


def write_archives(records: DataFrame, path: str) -> None:
    """Write columns archive, place and record (text) as one compressed file for each archive.

    Records are ordered by place. An archive's rows must lie in one partition, as they do when
    each task numbers the archives that it fills.
    """
    (records.sortWithinPartitions("archive", "place").select("archive", "record")
     .write.partitionBy("archive").option("lineSep", BREAK).option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives below ``path``: archive, offset, uri and content, the record's bytes.

    Offsets count uncompressed bytes. Archives may be of any size, as Spark unpacks them piece by
    piece; a task holds a few megabytes of records, or one longer record. A record whose stated
    length is wrong ends where the next one begins, and to tell, what follows it is held up to the
    stated length.
    """
    files = spark.read.option("pathGlobFilter", "part-*.gz").option("lineSep", BREAK + VERSION).text(path)
    pieces = files.select("_metadata.file_path", F.col("value").cast("binary"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        found, size = [], 0
        for file, lines in groupby(rows, itemgetter(0)):
            archive = re.search("archive=([^/]*)/", file)
            for offset, record in whole_records(between_breaks(line for _, line in lines)):
                found.append((archive[1] if archive else "", offset, _uri(record), record))
                size += len(record)
                if size >= BATCH_BYTES:
                    yield to_batch(found)
                    found, size = [], 0
        if found:
            yield to_batch(found)

    def to_batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*found), (pa.string(), pa.int64(), pa.string(), pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in columns], ["archive", "offset", "uri", "content"])

    return pieces.mapInArrow(join, "archive string, offset long, uri string, content binary")


def between_breaks(lines: Iterable[bytes]) -> Iterator[bytes]:
    """What lies between the places where records may begin, from an archive split at ``BREAK + VERSION``."""
    held, version = None, b""
    for line in lines:
        if held is not None:
            yield held
        held, version = version + line, VERSION.encode()
    if held is not None:
        yield held.removesuffix(BREAK.encode())


def whole_records(pieces: Iterator[bytes]) -> Iterator[tuple[int, bytes]]:
    """Where each record begins, and its bytes; a record that quotes others is put together again."""
    offset, ahead, mark = 0, deque(islice(pieces, 1)), BREAK.encode()
    while ahead:
        stated, size, taken = _stated_size(ahead[0]), len(ahead[0]), 1
        while size < stated:
            if taken == len(ahead):
                ahead.extend(islice(pieces, 1))
            if taken == len(ahead):
                break
            size += len(mark) + len(ahead[taken])
            taken += 1
        record = mark.join(ahead.popleft() for _ in range(taken if size == stated else 1))
        yield offset, record
        offset += len(record) + len(mark)
        if not ahead:
            ahead.extend(islice(pieces, 1))


def _stated_size(record: bytes) -> int:
    """A record's size by its header; 0 if that doesn't say."""
    header = record.find(BREAK.encode())
    stated = re.search(rb"\r\nContent-Length: *(\d+)", record[:header]) if header >= 0 else None
    return header + len(BREAK) + int(stated[1]) if stated else 0


def _uri(record: bytes) -> str | None:
    found = re.search(rb"\r\nWARC-Target-URI: *([^\r\n]*)", record)
    return found[1].decode("utf-8", "replace") if found else None


def hash_records(records: DataFrame) -> DataFrame:
    """The leaves of the hash trees: archive, offset, uri and hash of each record."""
    return stored(records.select("archive", "offset", "uri", F.sha2("content", 256).alias("hash")), "records")


def hash_ranges(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Hashes of ever wider ranges of offsets, the narrowest first; the last has one for each archive."""
    levels, below = [], leaves.select("archive", F.col("offset").alias("range"), "hash")
    for width in [RANGE_BYTES] + [FANOUT] * height:
        below = stored(below.groupBy("archive", F.floor(F.col("range") / width).alias("range")).agg(
            F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct("range", "hash")))), 256).alias("hash")), "ranges")
        levels.append(below)
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two collections of archives differ, each a table of records as ``read_archives`` returns it.

    ``finding`` is ``changed``, ``missing`` (from the replica) or ``added``, one row for each damaged
    record, with its archive, offset, uri and both hashes. Records that are whole but begin elsewhere,
    because one before them was lost or changed its length, are no damage: all those of an archive that
    lie ``shift`` bytes further on make one row ``moved``, with their number in ``records`` and the
    first one's offset. Offsets are the original's, or the replica's for added records. Changed records
    are recognised by their uri; of several alike, the first belongs to the first. Equal replicas,
    empty ones included, give no rows.
    """
    leaves = [hash_records(original), hash_records(replica)]
    last = leaves[0].select("offset").union(leaves[1].select("offset")).agg(F.max("offset")).first()[0] or 0
    height = 0
    while RANGE_BYTES * FANOUT ** height <= last:
        height += 1
    trees = [hash_ranges(side, height) for side in leaves]
    suspects = None
    for level in range(height, -1, -1):
        sides = [tree[level] for tree in trees]
        suspects = stored(_differing(sides, suspects, "range", FANOUT).select("archive", "range"), "suspects")
    differing = stored(_differing(leaves, suspects, "offset", RANGE_BYTES).select(
        "archive", "offset", *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("uri", "hash"))), "differing")
    expected, found = (differing.where(f"{side}_hash IS NOT NULL").select(
        "archive", F.col("offset").alias(f"{side}_offset"), F.coalesce(f"{side}_uri", F.lit("")).alias("uri"),
        F.col(f"{side}_hash").alias("hash")) for side in "ab")

    same = stored(_paired(expected, found, "hash", "uri"), "moved")
    shift = F.col("b_offset") - F.col("a_offset")
    moved = same.where(shift.isNotNull()).groupBy("archive", shift.alias("shift")).agg(
        F.min("a_offset").alias("offset"), F.min_by("a_uri", "a_offset").alias("uri"), F.count("*").alias("records"))
    expected, found = (same.where(f"{other}_offset IS NULL").select(
        "archive", f"{side}_offset", F.col(f"{side}_uri").alias("uri"), F.col("hash").alias(f"{side}_hash"))
        for side, other in ("ab", "ba"))
    damage = _paired(expected, found, "uri", "hash")
    return damage.select(
        "archive", F.coalesce("a_offset", "b_offset").alias("offset"), "uri",
        F.when(F.col("b_offset").isNull(), "missing").when(F.col("a_offset").isNull(), "added").otherwise("changed")
        .alias("finding"), F.lit(1).cast("long").alias("records"), shift.alias("shift"),
        F.col("a_hash").alias("expected"), F.col("b_hash").alias("found"),
    ).unionByName(moved.withColumn("finding", F.lit("moved")), allowMissingColumns=True)


def _paired(expected: DataFrame, found: DataFrame, key: str, other: str) -> DataFrame:
    """Both sides' records, those of an archive with the same ``key`` paired in order of their offsets."""
    sides = []
    for name, side in (("a", expected), ("b", found)):
        order = Window.partitionBy("archive", key).orderBy(f"{name}_offset")
        side = side.withColumn("copy", F.row_number().over(order))
        sides.append(side.withColumnRenamed(other, f"{name}_{other}") if other in side.columns else side)
    return sides[0].join(sides[1], ["archive", key, "copy"], "full")


def _differing(sides: list[DataFrame], parents: DataFrame | None, place: str, width: int) -> DataFrame:
    """Nodes below ``parents`` whose hashes differ or that only one side has."""
    if parents is not None:
        parents = parents.withColumnRenamed("range", "parent")
        sides = [s.withColumn("parent", F.floor(F.col(place) / width)).join(parents, ["archive", "parent"], "left_semi")
                 for s in sides]
    a, b = sides
    return a.alias("a").join(b.alias("b"), ["archive", place], "full").where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
