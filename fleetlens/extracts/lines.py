"""Read text files into a DataFrame of numbered lines, without requiring one task to read a whole file."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    length,
    monotonically_increasing_id,
    octet_length,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import checkpoint

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_BLOCK = ("file_id", "file_block_start")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_id` (the file path), `line_no` and `line_text` for every line of the files under `path`."""
    return number_lines(scan_lines(spark.read, path))


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines under `path` with their file and block metadata, in batch or streaming mode."""
    file_id = col("_metadata.file_path").alias("file_id")
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        "value", file_id, "_metadata.file_size", "_metadata.file_block_start"
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of `scan_lines` and strip each line's trailing carriage return.

    Each task numbers the lines in its own block, then each block is offset by the number of preceding lines. The
    checkpoint keeps block boundaries and IDs stable, since a second scan might split the files differently.
    """
    lines = checkpoint(raw_lines.withColumn("serial", monotonically_increasing_id()))
    numbered = (
        Lookup(_blocks(lines), _BLOCK)
        .join(lines)
        .withColumn("line_no", col("serial") + col("shift"))
    )

    value = col("value")
    bom = when(col("had_mark") & (col("line_no") == 1), BYTE_ORDER_MARK).otherwise("")
    text = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return numbered.select("file_id", "line_no", concat(bom, text).alias("line_text"))


def _blocks(lines: DataFrame) -> DataFrame:
    """Return each block's offset from `serial` to line number (`shift`) and its file's BOM flag (`had_mark`).

    The reader strips the byte-order mark (BOM), but line 1 must still match repeated headers later in the file. A BOM
    is detected when the file size exceeds the total line size by three bytes, or two if there is no final newline.
    """
    block_stats = lines.groupBy(*_BLOCK, "file_size").agg(
        count("*").alias("lines"),
        F.max("serial").alias("last_serial"),
        F.sum(octet_length("value") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file_id")
    last_line_no = F.sum("lines").over(file_window.orderBy("file_block_start"))
    extra_bytes = col("file_size") - F.sum("bytes").over(file_window)
    return block_stats.select(
        *_BLOCK,
        (last_line_no - col("last_serial")).alias("shift"),
        extra_bytes.isin(2, 3).alias("had_mark")
    )
