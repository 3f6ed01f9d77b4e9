"""Running tonnage totals over a stream of declarations and their corrections."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    floor,
    format_string,
    lit,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from civicframe.operators.latest import latest_per_key
from civicframe.operators.lookup import join_dimension
from civicframe.plans.communes.directory import (
    filter_named_communes,
    deduplicate_communes,
)
from civicframe.plans.waste.cleaning import is_countable
from civicframe.plans.waste.declarations import VERSION_KEY, get_current_records
from civicframe.sources.stored import CompactedLog, LogPart
from civicframe.sources.tables import read_table
from civicframe.streaming.inbox import replay
from civicframe.workspace import new_folder_path, temporary_copy

_GROUP_KEY = ["cut_comuna", "anio", "tipo_tratamiento"]
_ENTRY_TYPE = (
    "struct<cut_comuna: bigint, anio: int, tipo_tratamiento: string, toneladas: double>"
)
_ID_RANGES = 32


def _sum_adjustments(adjustments: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_records", "digits")]
    return (
        adjustments.groupBy(*_GROUP_KEY, "exponent")
        .agg(*sums)
        .filter("n_records != 0 OR digits != 0")
    )


_VERSIONS = LogPart(
    f"record_id bigint, received_at timestamp_ntz, added {_ENTRY_TYPE}",
    lambda versions: latest_per_key(versions, ["record_id"], ["received_at"]),
    sorted_by="record_id",
)
_ADJUSTMENTS = LogPart(
    "cut_comuna bigint, anio int, tipo_tratamiento string, exponent int, n_records bigint, digits decimal(38, 16)",
    _sum_adjustments,
    sorted_by="cut_comuna",
)


class WasteTotalStream:
    """Maintains totals per commune, year and treatment class, using the latest version of each record.

    Each micro-batch commits its new record versions together with the resulting additions and retractions.
    Amounts are stored in scientific notation, and their significands are summed as decimals per exponent. This is
    exact at any magnitude, so retractions leave no rounding error and totals do not depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CompactedLog(
            spark, path, versions=_VERSIONS, adjustments=_ADJUSTMENTS
        )
        self._checkpoint = f"{path}/checkpoint"

    def writer(self, declarations: DataFrame) -> DataStreamWriter:
        """Build the stream writer for raw declarations. Replaying a committed batch after a restart changes nothing."""
        return declarations.writeStream.foreachBatch(self._apply).option(
            "checkpointLocation", self._checkpoint
        )

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        entry = when(is_countable(), struct(*_GROUP_KEY, "toneladas"))
        incoming = get_current_records(batch_df).select(
            *VERSION_KEY, entry.alias("added")
        )
        existing = self._log.read("versions", build_id_range_filter(batch_df)).toDF(
            "record_id", "counted_at", "withdrawn"
        )
        is_newer = col("counted_at").isNull() | (col("received_at") > col("counted_at"))
        with temporary_copy(
            incoming.join(existing, "record_id", "left").filter(is_newer)
        ) as changes:
            self._log.append(
                versions=changes,
                adjustments=_sum_adjustments(_build_adjustments(changes)),
            )

    def read(self, communes: DataFrame) -> DataFrame:
        """Return the current totals for the communes that have a name in ``communes``."""
        subtotals = sort_array(
            collect_list(concat_ws("e", "digits", "exponent").cast("double"))
        )
        tonnes = aggregate(subtotals, lit(0.0), lambda acc, x: acc + x)
        groups = self._log.read("adjustments").groupBy(*_GROUP_KEY)
        totals = groups.agg(
            F.sum("n_records").alias("n_records"), tonnes.alias("toneladas")
        )
        names = filter_named_communes(deduplicate_communes(communes)).select(
            "cut_comuna", "comuna"
        )
        return join_dimension(totals, names, "cut_comuna", how="inner").select(
            *_GROUP_KEY, "comuna", "n_records", "toneladas"
        )


def build_id_range_filter(batch_df: DataFrame) -> Column:
    """Build a predicate covering the batch's record ids with a few narrow ranges, for data skipping on sorted files."""
    bounds = F.min("record_id"), F.max("record_id")
    min_id, max_id = batch_df.agg(*bounds).first()
    bucket_width = ((max_id or 0) - (min_id or 0)) // _ID_RANGES + 1
    ranges = (
        batch_df.groupBy(floor(col("record_id") / bucket_width)).agg(*bounds).collect()
    )
    return reduce(
        or_,
        [col("record_id").between(low, high) for _, low, high in ranges],
        lit(False),
    )


def _build_adjustments(changes: DataFrame) -> DataFrame:
    entries_by_sign = create_map(lit(1), "added", lit(-1), "withdrawn")
    signed = changes.select(explode(entries_by_sign).alias("sign", "entry")).filter(
        col("entry").isNotNull()
    )
    # 17 significant digits are enough to round-trip any double.
    notation_parts = split(format_string("%.16e", "entry.toneladas"), "e")
    return signed.select(
        *[f"entry.{name}" for name in _GROUP_KEY],
        notation_parts[1].cast("int").alias("exponent"),
        col("sign").alias("n_records"),
        (col("sign") * notation_parts[0].cast("decimal(17, 16)")).alias("digits"),
    )


def stream_waste_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored declarations and corrections as a stream and return the final tonnage totals."""
    job = WasteTotalStream(spark, new_folder_path(spark))
    replay(spark, data_dir, "waste_records", job.writer)
    return job.read(read_table(spark, data_dir, "communes"))
