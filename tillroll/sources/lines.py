"""Raw register lines and their numbering.

Lines arrive either as text files under a folder or as a lines table with one
row per line (``source``, ``byte_offset``, ``value``).  Both are normalised to
the same shape: ``source``, an ordering ``_block`` and ``_pos`` within the
source, and ``value``.

Line numbers are positions within a file.  A plain ``row_number()`` over
``partitionBy(source)`` would push a whole file through one task, and a single
file may hold a large share of all lines.  :func:`number_lines` instead ranks
lines inside bounded blocks of a file and adds the number of lines in the
file's earlier blocks, so no task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Byte span of one numbering block of a lines table.  Each block is ranked by
# one task, so this bounds the memory a task needs regardless of file size.
BLOCK_BYTES = 64 * 1024 * 1024


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A lines table stored as Parquet: source, byte_offset, value."""
    return spark.read.parquet(path)


def with_line_blocks(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``_block`` and ``_pos`` to a lines table, from its byte offsets."""
    return lines.withColumn("_block", F.floor(F.col("byte_offset") / F.lit(block_bytes)).cast("long")).withColumn(
        "_pos", F.col("byte_offset")
    )


def folder_path(root: str) -> str:
    """The path part of a folder URI, without scheme, authority or trailing slash."""
    path = root
    if "://" in path:
        path = path.split("://", 1)[1]
        path = "/" + path.split("/", 1)[1] if "/" in path else "/"
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def read_text_lines(
    spark: SparkSession, path: str, root: str | None = None, file_glob: str | None = None
) -> DataFrame:
    """Every line of every file under ``path`` (a folder or a glob).

    ``file_glob`` keeps only files whose name matches it (e.g. ``2013??.csv``).

    ``source`` is the file's path relative to ``root`` (default: ``path``
    itself when it is a folder).  ``_block`` is the start of the file split a
    line was read from and ``_pos`` increases with the line's position inside
    that split, so (``_block``, ``_pos``) is the file's line order.  Hidden
    files (names starting with '.' or '_') are skipped, as Spark always does.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    raw = reader.text(path)
    return raw.select(
        relative_source(F.col("_metadata.file_path"), root if root is not None else path).alias("source"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value"),
    )


def file_sources(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """``source`` of every file under ``path`` that isn't empty, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(relative_source(F.col("_metadata.file_path"), root if root is not None else path).alias("source"))


def decoded_path(file_path: Column) -> Column:
    """A file path from ``_metadata.file_path``, which is URI-encoded (a space
    is %20, a percent sign %25), back as the file system names it; '+' is
    protected first because URL decoding would turn it into a space."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def relative_source(file_path: Column, root: str) -> Column:
    """A file's path relative to the folder ``root``; the full path when the
    file is not under it."""
    path = decoded_path(file_path)
    base = folder_path(root) + "/"
    inner = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")  # without scheme and bucket
    at = F.instr(inner, base)
    return F.when(at > 0, F.substring(inner, at + F.lit(len(base)), F.lit(1 << 30))).otherwise(path)


def number_lines(lines: DataFrame) -> DataFrame:
    """Adds ``line_no``: the 1-based position of each line in its file.

    Input needs ``source``, ``_block`` and ``_pos`` (see :func:`with_line_blocks`
    and :func:`read_text_lines`).  Every line counts, empty ones included.
    Block sizes come from a narrow read of (source, _block) with partial
    aggregation, so only the ranking moves whole lines through a shuffle.
    """
    block_sizes = lines.groupBy("source", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_starts = block_sizes.select(
        "source", "_block", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_start")
    )
    in_block = Window.partitionBy("source", "_block").orderBy("_pos")
    ranked = lines.withColumn("_rank", F.row_number().over(in_block))
    return ranked.join(block_starts, ["source", "_block"]).withColumn(
        "line_no", (F.col("_start") + F.col("_rank")).cast("long")
    ).drop("_start", "_rank")
