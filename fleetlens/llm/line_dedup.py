"""Exact and fuzzy line deduplication using a deletion-neighbourhood join in Spark SQL.

A variant of a line has one gap marker per allowed edit, each replacing zero or one characters. Two lines are within
that edit distance if and only if they share a variant, including its gaps. All lines with the same variant are
therefore near-duplicates of each other, and each only needs to be joined to the earliest one.

A line has about twice as many variants as characters, and almost none of them match, so candidates are pruned before
the variants are generated. Two variants can only be equal if they agree on the half without the last gap, and on
everything outside that gap's block. Neither filter causes false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    inline,
    least,
    left,
    levenshtein,
    lit,
    nullif,
    overlay,
    posexplode,
    right,
    sequence,
    shiftright,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fleetlens.llm.documents import DOC_KEY, distinct_texts, with_doc_key, unwrap_row
from fleetlens.llm.expressions import let
from fleetlens.llm.storage import Materialiser, materialise, staging
from fleetlens.operators.joins import Lookup

# Identifies a line by its position in the corpus; sorts from earliest to latest.
_LINE_KEY = [*DOC_KEY, "line_no"]

# Lines never contain a line feed, so it is safe to use as the gap marker.
_GAP = "\n"


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line of `text` that is within `max_edits` of an earlier line in any document.

    An edit inserts, deletes or substitutes one character. Lines are split on line feeds and compared against the
    original input, so a line is removed even if the line it matches was also removed. Adds `n_lines` (the input line
    count) and `removed_lines` (zero-based line numbers). Each edit after the first multiplies the cost by twice the
    line length, so higher values are only practical for short lines.

    Blank lines and null texts are preserved, and no row is dropped, even if all its lines are removed. Long lines are
    not truncated. Duplicate rows are not deduplicated against each other. Null ids sort last, and ties on id are broken
    by text hash. Output columns overwrite input columns of the same name, and empty input produces empty output.
    """
    if max_edits < 0:
        raise ValueError("max_edits can't be negative")
    with staging(docs.sparkSession) as stage:
        unique_lines = stage(
            _first_occurrences(_explode_lines(with_doc_key(docs)), max_edits)
        )
        if max_edits:
            candidates = stage(_find_candidate_lines(docs, unique_lines, stage))
            near_duplicates = stage(
                _find_near_duplicate_lines(
                    candidates,
                    _generate_variants(candidates, max_edits, stage),
                    max_edits,
                )
            )
            unique_lines = unique_lines.join(near_duplicates, _LINE_KEY, "left_anti")
        retained_lines = materialise(
            unique_lines.groupBy(*DOC_KEY).agg(collect_list("line_no").alias("kept"))
        )
    return _rebuild_text(
        with_doc_key(docs).drop("text").join(retained_lines, DOC_KEY, "left")
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(~_is_blank(col("line")))


def _first_occurrences(lines: DataFrame, max_edits: int) -> DataFrame:
    """Deduplicate lines by 128-bit hash, returning each line's first position and its blocking keys (`halves`)."""
    hashed = lines.select(
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low"),
        struct(*_LINE_KEY).alias("place"),
        flatten(
            transform(_variant_templates(col("line"), max_edits), _half_keys)
        ).alias("halves"),
    )
    deduped = hashed.groupBy("high", "low").agg(
        F.min("place").alias("place"), first("halves").alias("halves")
    )
    return deduped.select("place.*", "halves")


def _variant_templates(line: Column, max_edits: int) -> Column:
    """Build the variants of `line` without their last gap, as structs of `text`, its `size` and the final `length`.

    `length` equals `size` if the last gap replaces a character, and `size` + 1 if it is inserted.
    """

    def expand_gaps(text: Column) -> Column:
        def add_gap_at(position: Column) -> Column:
            return array(
                *(overlay(text, lit(_GAP), position, n_deleted) for n_deleted in (0, 1))
            )

        return flatten(transform(sequence(lit(1), F.length(text) + 1), add_gap_at))

    def to_templates(text: Column) -> Column:
        def make_template(size: Column, length: Column) -> Column:
            return struct(
                text.alias("text"), size.alias("size"), length.alias("length")
            )

        return let(
            F.length(text),
            lambda size: array(
                make_template(size, size), make_template(size, size + 1)
            ),
        )

    texts = array(line)
    for _ in range(max_edits - 1):
        texts = array_distinct(flatten(transform(texts, expand_gaps)))
    return flatten(transform(texts, to_templates))


def _half_keys(frame: Column) -> Column:
    """Return a blocking key for each half of the variant template `frame`. The last gap leaves one half intact."""
    text = frame["text"]
    size = frame["size"]
    length = frame["length"]
    middle = shiftright(length, 1)
    return array(
        xxhash64(length, left(text, middle)),
        xxhash64(-length, substr(text, size - (length - middle) + 1)),
    )


def _filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose `key` occurs more than once. Keys can be skewed, e.g. when many lines share boilerplate."""
    duplicate_keys = df.groupBy("key").count().filter(col("count") > 1)
    return Lookup(duplicate_keys, ["key"]).join(df, "left_semi", counted_in="count")


def _find_candidate_lines(
    docs: DataFrame, unique_lines: DataFrame, stage: Materialiser
) -> DataFrame:
    """Return the line key and `line` text of each unique line that shares a blocking key with another."""
    half_keys = unique_lines.select(*_LINE_KEY, explode("halves").alias("key"))
    candidates = stage(
        _filter_duplicate_keys(half_keys)
        .groupBy(*DOC_KEY)
        .agg(collect_set("line_no").alias("wanted"))
    )
    selected_lines = let(
        split("text", "\n"),
        lambda lines: transform("wanted", lambda i: struct(i, lines[i])),
    )
    return (
        distinct_texts(docs)
        .join(candidates, DOC_KEY)
        .select(*DOC_KEY, inline(selected_lines).alias("line_no", "line"))
    )


def _generate_variants(
    lines: DataFrame, max_edits: int, stage: Materialiser
) -> DataFrame:
    """Generate the variants that could match another line, with their hash `key` and `margins` around the last gap.

    Gap positions are grouped into blocks, and the text outside each block is hashed once. With a block width of
    sqrt(length), this is far cheaper for long lines than rehashing the whole line at every position.
    """
    text, size, length, start, width, gap = map(
        col, ("text", "size", "length", "start", "width", "gap")
    )
    templates = lines.select(
        *_LINE_KEY, inline(_variant_templates(col("line"), max_edits))
    )
    block_size = ceil(sqrt(length)).cast("int")
    spans = templates.withColumn(
        "start", explode(sequence(lit(0), length - 1, block_size))
    )
    spans = spans.withColumn("width", least(block_size, length - start))
    n_block_chars = width - (length - size)
    blocks = spans.select(
        *_LINE_KEY,
        "length",
        "start",
        "width",
        xxhash64(
            length, left(text, start), substr(text, start + n_block_chars + 1)
        ).alias("key"),
        substr(text, start + 1, n_block_chars).alias("text"),
    )
    gaps = _filter_duplicate_keys(stage(blocks)).withColumn(
        "gap", explode(sequence(lit(0), width - 1))
    )
    return gaps.select(
        struct(*_LINE_KEY).alias("place"),
        xxhash64("key", left(text, gap), right(text, width - gap - 1)).alias("key"),
        struct(
            (start + gap).alias("before"), (length - start - gap - 1).alias("after")
        ).alias("margins"),
    )


def _find_near_duplicate_lines(
    lines: DataFrame, variants: DataFrame, max_edits: int
) -> DataFrame:
    """Return the keys of lines that share a variant with an earlier line, verified by edit distance.

    Lines that share a variant differ only at its gaps, so the alphabet size bounds each window partition.
    """
    matches = variants.withColumn(
        "earlier", F.min("place").over(Window.partitionBy("key"))
    ).filter("earlier != place")
    pairs = matches.groupBy("earlier", col("place").alias("later")).agg(
        F.min("margins").alias("margins")
    )
    for side in ("earlier", "later"):
        pairs = pairs.join(
            lines.select(
                struct(*_LINE_KEY).alias(side), col("line").alias(f"{side}_line")
            ),
            side,
        )
    distance = _edit_distance(col("earlier_line"), col("later_line"), col("margins"))
    return pairs.filter(distance <= max_edits).select("later.*")


def _edit_distance(a: Column, b: Column, margins: Column) -> Column:
    """Compute the Levenshtein distance. It takes quadratic time, so matching `margins` are trimmed first."""
    prefix_len = when(
        left(a, margins["before"]) == left(b, margins["before"]), margins["before"]
    ).otherwise(0)
    suffix_len = when(
        right(a, margins["after"]) == right(b, margins["after"]), margins["after"]
    ).otherwise(0)
    return levenshtein(
        *(
            substr(line, prefix_len + 1, F.length(line) - prefix_len - suffix_len)
            for line in (a, b)
        )
    )


def _rebuild_text(df: DataFrame) -> DataFrame:
    """Rebuild the text of each `row` from its `kept` lines and blank lines."""
    lines = col("lines")
    df = df.withColumn("lines", split(nullif("row.text", lit("")), "\n"))
    non_blank = array_compact(
        transform(lines, lambda line, i: when(~_is_blank(line), i))
    )
    empty = array().cast("array<int>")
    df = df.withColumn(
        "removed_lines",
        array_except(coalesce(non_blank, empty), coalesce("kept", empty)),
    )
    retained = array_except(sequence(lit(0), array_size(lines) - 1), "removed_lines")
    text = coalesce(
        array_join(transform(retained, lambda i: lines[i]), "\n"), "row.text"
    )
    df = df.withColumn("row", col("row").withField("text", text))
    return unwrap_row(
        df, n_lines=zeroifnull(array_size(lines)), removed_lines=col("removed_lines")
    )
