"""Map the year, commune, amount and treatment columns of waste files whose headers have been renamed.

Each column of each file is scored against every required field, using both its name and all of its values. Values
have the higher weight, so a column can be matched even if its name is meaningless or misleading. The name
distinguishes columns with similar values and is the only signal for files without data records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from civicframe.functions.numbers import comma_number, whole_number
from civicframe.functions.text import field_value, fold
from civicframe.operators.lookup import join_dimension
from civicframe.plans.waste.files import REQUIRED_COLUMNS, select_data_files
from civicframe.plans.waste.treatments import RECOVERY_RULE
from civicframe.sources.csv_files import select_fields, split_into_records
from civicframe.sources.raw_files import open_files
from civicframe.sources.tables import read_files, read_table
from civicframe.workspace import materialize

_YEAR, _COMMUNE, _AMOUNT, _TREATMENT = REQUIRED_COLUMNS
# Regex hints for each field, matched against normalized header names.
_NAME_HINTS = {
    _YEAR: r"(?<![a-z])(ano|anio|agno|year|periodo|ejercicio)",
    _COMMUNE: r"(?<![a-z])(cut|comun|commune|municip)",
    _AMOUNT: r"(?<![a-z])(cantidad|ton|peso|amount|weight)",
    _TREATMENT: r"(?<![a-z])(trat|destino|manejo|treatment)",
}
_PLAUSIBLE_YEARS = (1980, 2100)
_MIN_RECOVERY_SHARE = 0.1
_NAME_WEIGHT = 0.3
# An exact name match meets the threshold regardless of values, but can still lose to a higher-scoring candidate.
_MIN_SCORE = _NAME_WEIGHT


def propose_mapping(data_files: DataFrame, communes: DataFrame) -> DataFrame:
    """Propose a column mapping, with one row per required ``field`` for each file that has a header.

    ``column_no`` and ``column_name`` identify the proposed column, or are null if no candidate qualifies. Each column
    is mapped at most once. ``name_score``, ``value_score`` and their weighted average ``score`` range from 0 to 1.
    ``status`` is ``same`` if the column name equals the field name, ``renamed`` if it differs, and ``absent`` if no
    column is proposed.
    """
    value_counts = materialize(_count_cell_values(data_files))
    headers = value_counts.filter("is_header").select(
        "file_name", "column_no", col("text").alias("column_name")
    )
    columns = headers.withColumn("folded", fold(col("column_name"))).join(
        _score_column_values(value_counts.filter(~col("is_header")), headers, communes),
        ["file_name", "column_no"],
        "left",
    )
    candidates = columns.select(
        "file_name",
        explode(array(*map(_build_candidate, REQUIRED_COLUMNS))).alias("candidate"),
    )
    # The size of the collected list is bounded by the number of header columns.
    ranked_candidates = sort_array(
        collect_list(when(col("candidate.score") >= _MIN_SCORE, col("candidate"))),
        False,
    )
    assigned = candidates.groupBy("file_name").agg(
        _assign_greedily(ranked_candidates).alias("assigned")
    )

    proposal = get(
        F.filter("assigned", lambda candidate: candidate["field"] == col("field")), 0
    )
    column_name = col("proposal.column_name")
    status = (
        when(col("proposal").isNull(), "absent")
        .when(column_name == col("field"), "same")
        .otherwise("renamed")
    )
    return (
        assigned.withColumn("field", explode(lit(list(REQUIRED_COLUMNS))))
        .withColumn("proposal", proposal)
        .select(
            "file_name",
            "field",
            status.alias("status"),
            *[
                f"proposal.{name}"
                for name in (
                    "column_no",
                    "column_name",
                    "name_score",
                    "value_score",
                    "score",
                )
            ],
        )
    )


def read_mapped_records(data_files: DataFrame, mapping: DataFrame) -> DataFrame:
    """Read all data records as strings, selecting each field according to the per-file column ``mapping``.

    ``mapping`` is the result of :func:`propose_mapping`, or a corrected copy of it.
    """
    column_numbers = [
        F.max(when(col("field") == field, col("column_no")))
        for field in REQUIRED_COLUMNS
    ]
    positions = materialize(
        mapping.groupBy("file_name").agg(array(*column_numbers).alias("positions"))
    )
    records = split_into_records(
        join_dimension(open_files(data_files), positions, "file_name")
    )
    return select_fields(records, ["file_name"], list(REQUIRED_COLUMNS.values()))


def _count_cell_values(data_files: DataFrame) -> DataFrame:
    """Count occurrences (``n``) of each ``text`` value per file and column, counting header cells separately."""
    records = split_into_records(open_files(data_files))
    cells = records.select(
        "file_name", (col("record_no") == 0).alias("is_header"), posexplode("fields")
    )
    column_no = (col("pos") + 1).alias("column_no")
    text = field_value(col("col")).alias("text")
    return cells.groupBy("file_name", "is_header", column_no, text).agg(
        count("*").alias("n")
    )


def _find_known_treatments(value_counts: DataFrame, headers: DataFrame) -> DataFrame:
    """Return distinct labels from columns with the standard treatment header or frequent recovery rule matches."""
    column_key = ["file_name", "column_no"]
    name_matches = headers.filter(col("column_name") == _TREATMENT).select(*column_key)
    match_rates = value_counts.groupBy(*column_key).agg(
        _weighted_share(RECOVERY_RULE.matches(col("text"))).alias("share")
    )
    rule_matches = match_rates.filter(col("share") >= _MIN_RECOVERY_SHARE).select(
        *column_key
    )
    labels = value_counts.filter(col("text").rlike(r"\A\p{L}{3}")).join(
        name_matches.union(rule_matches), column_key, "left_semi"
    )
    return labels.select("text", lit(True).alias("is_treatment")).distinct()


def _weighted_share(condition: Column) -> Column:
    return F.sum(col("n") * condition.cast("int")) / F.sum("n")


def _score_column_values(
    value_counts: DataFrame, headers: DataFrame, communes: DataFrame
) -> DataFrame:
    """Compute the fraction of each column's non-null values that are plausible for each field."""
    values = value_counts.dropna(subset="text").withColumn(
        "cut_comuna", whole_number(col("text"))
    )
    commune_codes = communes.select("cut_comuna", lit(True).alias("is_code")).distinct()
    flagged = join_dimension(
        join_dimension(values, commune_codes, "cut_comuna"),
        _find_known_treatments(values, headers),
        "text",
    ).fillna(False)

    text = col("text")
    int_value = col("cut_comuna")
    is_year = coalesce(int_value.between(*_PLAUSIBLE_YEARS), lit(False))
    field_predicates = {
        _YEAR: is_year,
        _COMMUNE: col("is_code"),
        # Exclude large integers (identifiers) and text that merely contains a number (labels).
        _AMOUNT: coalesce(
            F.abs(int_value) < 1000,
            comma_number(text).isNotNull() & ~text.rlike(r"\p{L}{6}"),
        ),
        _TREATMENT: col("is_treatment") | RECOVERY_RULE.matches(text),
    }
    match_rates = [
        _weighted_share(predicate).alias(field)
        for field, predicate in field_predicates.items()
    ]
    return flagged.groupBy("file_name", "column_no").agg(*match_rates)


def _build_candidate(field: str) -> Column:
    """Build a candidate struct for ``field`` that sorts by score, with ties won by the leftmost column."""
    name_score = when(col("column_name") == field, 1.0).when(
        col("folded").rlike(_NAME_HINTS[field]), 0.7
    )
    name_score = name_score.otherwise(0.0)
    value_score = col(field)
    score = coalesce(
        _NAME_WEIGHT * name_score + (1 - _NAME_WEIGHT) * value_score, name_score
    )
    return struct(
        score.alias("score"),
        (-col("column_no")).alias("earliness"),
        lit(field).alias("field"),
        "column_no",
        "column_name",
        name_score.alias("name_score"),
        value_score.alias("value_score"),
    )


def _assign_greedily(ranked_candidates: Column) -> Column:
    """Assign candidates in rank order, skipping any whose field or column is already assigned."""

    def assign_candidate(acc: Column, candidate: Column) -> Column:
        is_field_assigned, is_column_assigned = (
            array_contains(acc[key], candidate[key]) for key in ("field", "column_no")
        )
        return when(is_field_assigned | is_column_assigned, acc).otherwise(
            concat(acc, array(candidate))
        )

    return aggregate(
        ranked_candidates, F.slice(ranked_candidates, 1, 0), assign_candidate
    )


def waste_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each waste file's year, commune, amount and treatment columns from their names and values."""
    data_files = select_data_files(read_files(spark, data_dir, "waste_files"))
    return propose_mapping(data_files, read_table(spark, data_dir, "communes"))


def waste_mapped_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all waste files into one table of strings, using the proposed mapping to resolve renamed headers."""
    data_files = select_data_files(read_files(spark, data_dir, "waste_files"))
    return read_mapped_records(
        data_files, propose_mapping(data_files, read_table(spark, data_dir, "communes"))
    )
