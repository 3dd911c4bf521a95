"""Documents and their lengths in flat files of token ids that have no index.

Files are read in blocks, as Spark splits them. In each block numpy searches for the bytes of the
end-of-document id at every byte position, because a block doesn't know its own offset. A prefix
scan over one short row for each block, with its size, its edges and the number and last place of
its matches, then places the blocks, looks at ids that span two blocks and joins documents across
blocks. With these offsets every block lists its documents on its own, so that the blocks of one
large file are spread over all tasks.

Empty files hold no documents. Two end ids in a row enclose a document of length 0. Ids after the
last end id form a document that is marked as not ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edrscope.llm.staging import staged

_BLOCKS = "file string, block long, file_size long, size long, head binary, tail binary, found array<bigint>"
_MARK = 3  # bytes of a byte order mark, which Spark's text reader leaves out at the start of a file


def _search(batches: Iterator[pa.RecordBatch], end: bytes) -> Iterator[pa.RecordBatch]:
    """One row of ``_BLOCKS`` for each block; rows (file, block, file_size, line) come in file order."""
    rest, names = len(end) - 1, [field.split()[0] for field in _BLOCKS.split(", ")]
    key, size, head, tail, found = None, 0, b"", b"", []

    def row() -> pa.RecordBatch:
        places = pa.array([np.concatenate(found)], pa.list_(pa.int64()))
        columns = [pa.array([v]) for v in (*key, size, head, tail)]
        return pa.RecordBatch.from_arrays([*columns, places], names)

    for batch in batches:
        files, blocks, sizes, lines = batch.columns
        block = blocks.to_numpy()
        file = files.dictionary_encode().indices.to_numpy()
        first = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (file[1:] != file[:-1])]) if len(block) else []
        for a, b in zip(first, [*first[1:], len(block)], strict=True):
            now = (files[a].as_py(), blocks[a].as_py(), sizes[a].as_py())
            if now != key:
                if key:
                    yield row()
                key, size, head, tail, found = now, 0, b"", b"", []
            data = tail + b"\n".join([*lines[a:b].to_pylist(), b""])
            codes = np.frombuffer(data, np.uint8)
            match = np.ones(max(0, len(codes) - rest), bool)
            for i, byte in enumerate(end):
                match &= codes[i : i + len(match)] == byte
            found.append(np.flatnonzero(match) + (size - len(tail)))
            size += len(data) - len(tail)
            head = (head + data[len(tail) :])[:rest]
            tail = data[max(0, len(data) - rest) :]
    if key:
        yield row()


def _spanning(before: Column, head: Column, end: bytes) -> Column:
    """Offsets, below 0, of end ids that begin in the block before."""
    joined = F.concat(before, head)
    starts = F.sequence(F.lit(1), F.length(before))
    hits = F.filter(starts, lambda i: F.substring(joined, i, F.lit(len(end))) == F.lit(end))
    return F.when(F.length(before) > 0, F.transform(hits, lambda i: (i - 1 - F.length(before)).cast("long")))


def count_tokens(spark: SparkSession, path: str, end_token: int, width: int = 2) -> DataFrame:
    """``(file, document, start, n_tokens, ended)`` for each document of the files in ``path``.

    Files hold little-endian unsigned ids of ``width`` bytes; ``document`` counts from 0 in each
    file, ``start`` is the place of its first id, ``n_tokens`` leaves the end id out.
    """
    end = end_token.to_bytes(width, "little")
    lines = spark.read.option("lineSep", "\n").text(path)
    meta = [F.col(f"_metadata.{c}") for c in ("file_path", "file_block_start", "file_size")]
    blocks = staged(lines.select(*meta, F.col("value").cast("binary")).mapInArrow(lambda b: _search(b, end), _BLOCKS))
    offsets = _offsets(blocks, end, width)
    aligned = F.filter("found", lambda i: (F.col("at") + i) % width == 0)
    ends = F.concat("spanning", F.transform(aligned, lambda i: F.floor((F.col("at") + i) / width)))
    ids = F.floor(F.col("file_size") / width)
    placed = blocks.select("file", "block", "file_size", "found").join(offsets, ["file", "block"])
    return (
        placed.select("file", "documents", "open", ends.alias("ends"), F.when(F.col("unended"), F.array(ids)).alias("rest"))
        .select("*", F.posexplode(F.concat("ends", F.coalesce("rest", F.array().cast("array<bigint>")))).alias("i", "stop"))
        .select(
            "file",
            (F.col("documents") + F.col("i")).alias("document"),
            F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1) + 1).alias("start"),
            "stop",
            (F.col("i") < F.size("ends")).alias("ended"),
        )
        .select("file", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"), "ended")
    )


def _offsets(blocks: DataFrame, end: bytes, width: int) -> DataFrame:
    """For each (file, block): ``at``, its first byte; ``spanning``, end ids that begin before it;
    ``documents``, those ended before it; ``open``, the first id of the document it begins in; and
    ``unended``, whether a document without an end id is the file's last.
    """
    in_file = Window.partitionBy("file").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    read = F.sum("size").over(Window.partitionBy("file"))  # a last line without an end counts one byte too many

    def matches(phase: int) -> Column:
        """Number and last place of the matches that are aligned if the block begins that far before an id."""
        found = F.filter("found", lambda i: i % width == phase)
        return F.struct(F.size(found).alias("n"), F.array_max(found).alias("last"))

    edges = blocks.select("file", "block", "file_size", "size", "head", "tail", F.array(*map(matches, range(width))).alias("phases"))
    placed = edges.select(
        "*",
        (F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.when(read < F.col("file_size"), _MARK).otherwise(0)).alias("at"),
        F.coalesce(F.lag("tail").over(in_file), F.lit(b"")).alias("before"),
        F.lead("block").over(in_file).isNull().alias("last"),
    )
    before = F.filter(_spanning(F.col("before"), F.col("head"), end), lambda i: (F.col("at") + i) % width == 0)
    spanning = F.coalesce(F.transform(before, lambda i: F.floor((F.col("at") + i) / width)), F.array().cast("array<bigint>"))
    own = F.get("phases", F.pmod(-F.col("at"), F.lit(width)).cast("int"))
    last_end = F.coalesce(F.floor((F.col("at") + F.col("own.last")) / width), F.array_max("spanning"))
    counted = placed.select("file", "block", "file_size", "last", "at", spanning.alias("spanning"), own.alias("own")).withColumn("last_end", last_end)
    unended = F.col("last") & (F.coalesce(F.col("last_end") + 1, "open") < F.floor(F.col("file_size") / width))
    return counted.select(
        "*",
        F.coalesce(F.sum(F.size("spanning") + F.col("own.n")).over(earlier), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last_end").over(earlier), F.lit(-1)) + 1).alias("open"),
    ).select("file", "block", "at", "spanning", "documents", "open", unended.alias("unended"))
