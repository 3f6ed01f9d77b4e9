"""Versioned waste declarations. A correction reuses a ``record_id`` with a later ``received_at``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    dense_rank,
    floor,
    lead,
    lit,
    struct,
    when,
)

from civicframe.functions.numbers import comma_number, whole_number, year_number
from civicframe.functions.text import field_value
from civicframe.operators.latest import latest_per_key
from civicframe.operators.loads import split_into_batches
from civicframe.operators.lookup import join_dimension
from civicframe.plans.communes.directory import filter_named_communes
from civicframe.plans.waste.cleaning import RAW_FIELDS, clean_records
from civicframe.sources.formats import replace_parquet
from civicframe.sources.stored import VersionedTable
from civicframe.sources.tables import read_table, read_tables
from civicframe.workspace import materialize, resolve_output_path

VERSION_KEY = ["record_id", "received_at"]
_IDS_PER_RANGE = 2**24
_IDS_PER_BLOCK = 2**10
# Matches a dot that cannot be a thousands separator but is still stripped when the amount is parsed.
_DECIMAL_POINT = r"\.(?!\d{3}(?!\d))\d"


def clean_versions(declarations: DataFrame) -> DataFrame:
    """Parse and classify every row, keeping the columns stored in the declarations table."""
    return clean_records(
        declarations.select(*VERSION_KEY, "id_establecimiento", "residuo", *RAW_FIELDS)
    )


def get_current_records(declarations: DataFrame) -> DataFrame:
    """Return the latest version of each record, parsed and classified."""
    return latest_per_key(clean_versions(declarations), ["record_id"], ["received_at"])


def merged_versions(
    stored: DataFrame, load: DataFrame, max_block_rows: int = 250_000
) -> DataFrame:
    """Merge and deduplicate the versions in both tables, setting ``n_versions`` on each record's latest version.

    Only records in ``load`` are recounted. Rows are shuffled once, in blocks of adjacent ids. Skewed blocks larger than
    ``max_block_rows`` are merged with joins instead, which shuffle more but spread a record's versions across tasks.
    """
    stored, load = (
        df.withColumn("block", floor(col("record_id") / _IDS_PER_BLOCK))
        for df in (stored, load)
    )
    sizes = stored.select("block").union(load.select("block")).groupBy("block").count()
    skewed = materialize(
        sizes.filter(col("count") > max_block_rows).select(
            "block", lit(True).alias("is_crowded")
        )
    )
    if skewed.isEmpty():
        return _merge_in_blocks(stored, load).drop("block")
    flagged_dfs = [
        join_dimension(df, skewed, "block", null_safe=True) for df in (stored, load)
    ]
    merged_regular = _merge_in_blocks(
        *[df.filter(col("is_crowded").isNull()) for df in flagged_dfs]
    )
    merged_skewed = _merge_with_joins(*[df.filter("is_crowded") for df in flagged_dfs])
    return merged_regular.unionByName(merged_skewed).drop("block", "is_crowded")


def _merge_in_blocks(stored: DataFrame, load: DataFrame) -> DataFrame:
    record_window = Window.partitionBy("block", "record_id").orderBy("received_at")
    version = struct("received_at")
    window_cols = {
        "following": lead(version).over(record_window),
        "place": dense_rank().over(record_window),
        "is_loaded": F.max("is_loaded").over(
            record_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    }
    is_latest = (
        col("following").isNull()
        & col("record_id").isNotNull()
        & col("received_at").isNotNull()
    )
    n_versions = when(col("is_loaded"), col("place")).otherwise(col("n_versions"))
    return (
        stored.unionByName(
            load.withColumn("is_loaded", lit(True)), allowMissingColumns=True
        )
        .repartition("block")
        .withColumns(window_cols)
        .filter(~version.eqNullSafe(col("following")))
        .withColumn("n_versions", when(is_latest, n_versions))
        .drop(*window_cols)
    )


def _merge_with_joins(stored: DataFrame, load: DataFrame) -> DataFrame:
    incoming_ids = load.select("record_id", lit(True).alias("is_loaded")).distinct()
    flagged = join_dimension(stored, incoming_ids, "record_id", null_safe=True)
    unchanged = flagged.filter(col("is_loaded").isNull()).drop("is_loaded")
    versions = (
        flagged.filter("is_loaded")
        .drop("is_loaded", "n_versions")
        .unionByName(load)
        .dropDuplicates(VERSION_KEY)
    )
    latest = (
        versions.groupBy("record_id")
        .agg(F.max("received_at"), count("*"))
        .toDF(*VERSION_KEY, "n_versions")
    )
    return unchanged.unionByName(versions.join(latest, VERSION_KEY, "left"))


class DeclarationTable:
    """A stored table of declarations with idempotent, order-independent merges.

    Every version is retained so that duplicates can be detected; only the latest has a non-null ``n_versions``.
    The table is partitioned by id range, so a batch of recent declarations rewrites only a few partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "record_id bigint, received_at timestamp_ntz, n_versions bigint, anio int, cut_comuna bigint, "
            "id_establecimiento bigint, residuo string, tratamiento string, toneladas double, tipo_tratamiento string"
        )
        id_range = floor(col("record_id") / _IDS_PER_RANGE)
        self._table = VersionedTable(
            spark, path, schema, partition=id_range, gather=True
        )

    def merge(self, declarations: DataFrame) -> None:
        """Merge raw declarations. A late-arriving older version is counted but never becomes the current version."""
        self._table.merge(clean_versions(declarations), merged_versions)

    def read(self) -> DataFrame:
        """Return each record's latest version, with ``n_versions``."""
        return self._table.read().filter(col("n_versions").isNotNull())


def with_quarantine_reasons(declarations: DataFrame, communes: DataFrame) -> DataFrame:
    """Add ``reasons``, listing why cleaning would drop, nullify or misparse the row. It is empty for valid rows.

    Rows are joined against the codes missing from the commune table. As long as there are few of those, no rows are
    shuffled, regardless of the size of the commune table.
    """
    code = whole_number(col("id_comuna"))
    declared_codes = (
        declarations.select("id_comuna").distinct().select(code.alias("cut_comuna"))
    )
    known_codes = (
        filter_named_communes(communes)
        .select("cut_comuna", lit(True).alias("is_listed"))
        .distinct()
    )
    # An anti join would be pushed below the distinct, and so would shuffle every row's code.
    unmatched = declared_codes.join(known_codes, "cut_comuna", "left").filter(
        col("is_listed").isNull()
    )
    unknown_codes = unmatched.select(
        "cut_comuna", lit(True).alias("is_unknown")
    ).distinct()
    flagged = join_dimension(
        declarations.withColumn("cut_comuna", code),
        unknown_codes,
        "cut_comuna",
        hashed=True,
    )
    checks = {
        "year": year_number(col("anio")).isNull(),
        "code": col("cut_comuna").isNull(),
        "commune": col("is_unknown"),
        "amount": col("toneladas").isNull(),
        "negative": col("toneladas") < 0,
        "decimal_point": col("cantidad_toneladas").rlike(_DECIMAL_POINT),
        "treatment": field_value(col("tratamiento_nivel_3")).isNull(),
    }
    reasons = array_compact(
        array(*[when(failed, reason) for reason, failed in checks.items()])
    )
    return flagged.withColumn(
        "toneladas", comma_number(col("cantidad_toneladas"))
    ).select(*declarations.columns, reasons.alias("reasons"))


def quarantine_invalid_rows(
    declarations: DataFrame, communes: DataFrame, path: str
) -> DataFrame:
    """Write the raw rows to ``outcome=accepted`` and ``outcome=quarantined`` in one pass; return the latter."""
    outcome = when(array_size("reasons") > 0, "quarantined").otherwise("accepted")
    validated = with_quarantine_reasons(declarations, communes).withColumn(
        "outcome", outcome
    )
    return (
        replace_parquet(validated, path, ["outcome"])
        .filter(col("outcome") == "quarantined")
        .drop("outcome")
    )


def waste_records_current(
    spark: SparkSession, data_dir: str, n_loads: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Merge all declarations into a stored table in batches, and return each record's latest version."""
    table = DeclarationTable(
        spark, resolve_output_path(spark, output_dir, "waste/declarations")
    )
    for batch in split_into_batches(
        read_table(spark, data_dir, "waste_records"), "received_at", n_loads
    ):
        table.merge(batch)
    return table.read()


def waste_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the declarations that cleaning would silently drop, nullify or misparse, recording the reasons."""
    declarations, communes = read_tables(spark, data_dir, "waste_records", "communes")
    quarantined = quarantine_invalid_rows(
        declarations, communes, resolve_output_path(spark, output_dir, "waste/checked")
    )
    return quarantined.select(*VERSION_KEY, "reasons")
