"""Split CSV files of any size at record boundaries, even when quoted fields contain line breaks.

Tasks compute statistics for line-aligned chunks in parallel. Only those statistics are shuffled; they determine the
offsets at which records begin, so each split can then be read directly from the source file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    explode,
    get,
    last,
    lead,
    lit,
    max_by,
    octet_length,
    sequence,
    when,
    zeroifnull,
)

from civicframe.functions import delimited
from civicframe.operators.columns import columns_except
from civicframe.sources.byte_ranges import read_ranges


def compute_file_splits(
    files_df: DataFrame, chunk_bytes: int, n_tasks: int
) -> DataFrame:
    """Return one row per file split, with ``start``, ``end``, the preceding record count and the file's ``encoding``.

    A split extends past its ``chunk_end`` only to complete its last record.
    """
    chunks_df = files_df.withColumn(
        "start", explode(sequence(lit(0), col("n_bytes") - 1, lit(chunk_bytes)))
    )
    content_df = read_ranges(
        chunks_df.repartition(n_tasks),
        col("start"),
        col("start") + chunk_bytes,
        whole_lines=True,
    )
    chunk_states_df = _with_chunk_start_state(
        _measure_chunks(content_df.filter(octet_length("content") > 0).drop("start"))
    )
    start = col("offset") + when(
        col("starts_inside") == 1, col("n_open_bytes")
    ).otherwise(0)
    end = coalesce(
        lead("start").over(Window.partitionBy("location").orderBy("offset")), "n_bytes"
    ).alias("end")
    splits_df = chunk_states_df.withColumn("start", start).filter(
        col("start").isNotNull()
    )
    return splits_df.select(
        *files_df.columns, "encoding", "n_earlier", "start", end, "chunk_end"
    )


def _measure_chunks(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's statistics for both start states, outside and inside quotes, as its state is not yet known.

    A file's first chunk always starts outside quotes, but whether to strip its byte order mark (BOM) is not yet known,
    so it is measured with and without the BOM instead.
    """
    raw_text = decode("content", delimited.LATIN_1)
    text_without_bom = decode(
        delimited.decode_text(col("content"), lit(delimited.UTF_8)), delimited.LATIN_1
    )
    text_variants = [
        raw_text,
        when(col("offset") == 0, text_without_bom).otherwise(
            concat(lit('"'), raw_text)
        ),
    ]
    return chunks_df.select(
        *columns_except(chunks_df, "content"),
        (col("offset") + octet_length("content")).alias("chunk_end"),
        delimited.detect_encoding(col("content")).alias("encoding"),
        array(*[delimited.count_records(text) for text in text_variants]).alias(
            "n_records"
        ),
        array(
            *[delimited.ends_in_quotes(text).cast("int") for text in text_variants]
        ).alias("ends_inside"),
        (delimited.first_record_length(text_variants[1]) - 1).alias("n_open_bytes"),
    )


def _with_chunk_start_state(chunk_stats_df: DataFrame) -> DataFrame:
    """Add ``starts_inside`` (whether a chunk starts inside quotes) and ``n_earlier`` (records that begin before it)."""
    file_window = Window.partitionBy("location")
    preceding_window = file_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_chunk_variant = (col("encoding") == delimited.UTF_8).cast("int")
    first_chunk_overrides = {
        name: when(
            col("offset") == 0, array_repeat(get(name, first_chunk_variant), 2)
        ).otherwise(col(name))
        for name in ("n_records", "ends_inside")
    }
    # A chunk preserves the quote state, toggles it, or resets it (ends in the same state regardless of how it starts).
    # A chunk's start state is therefore the state after the last reset, inverted once for each toggle since then.
    end_state_from_outside = get("ends_inside", 0)
    end_state_from_inside = get("ends_inside", 1)
    n_toggles = count_if(end_state_from_outside > end_state_from_inside).over(
        preceding_window
    )
    reset_state = when(
        end_state_from_outside == end_state_from_inside,
        end_state_from_outside + col("n_flips"),
    )
    last_reset_state = last(reset_state, ignorenulls=True).over(preceding_window)
    starts_in_quotes = col("starts_inside")
    return (
        chunk_stats_df.withColumn(
            "encoding",
            max_by("encoding", col("encoding") != delimited.UTF_8).over(file_window),
        )
        .withColumns(first_chunk_overrides)
        .withColumn("n_flips", n_toggles)
        .withColumn(
            "starts_inside",
            ((zeroifnull(last_reset_state) + col("n_flips")) % 2).cast("int"),
        )
        .withColumn(
            "n_earlier",
            zeroifnull(
                F.sum(get("n_records", starts_in_quotes) - starts_in_quotes).over(
                    preceding_window
                )
            ),
        )
    )
