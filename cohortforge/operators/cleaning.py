"""Convert raw registry text to typed values, and report which values are changed or lost.

Cleaning is row-wise and applies only to the columns present in the DataFrame, so select the required columns first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.clinical import (
    BINARY_COLUMNS,
    CATEGORICAL_COLUMNS,
    CLINICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    NO_FINDING,
    ONSET_COLUMNS,
    REGISTRY_FIELDS,
)
from cohortforge.functions import text
from cohortforge.functions.constants import typed_literal
from cohortforge.operators.frames import (
    ColumnTransform,
    transform_columns,
    with_sql_columns,
    aggregate_per_variable,
    aggregate_to_rows,
)

FREE_TEXT_COLUMNS = tuple(name for name in CATEGORICAL_COLUMNS if name != "tici")

_NUMBER_STEPS = (text.parse_decimal, text.finite)

# SQL values for these columns when intravenous thrombolysis (IVT) was not given.
_NO_IVT_VALUES = {
    "onset_to_ivt_min": "NULL",
    "ivt_different_hospital": f"'{NO_FINDING}'",
}


@dataclass(frozen=True)
class Vocabulary:
    """Mappings for raw text: whole-value ``translations`` for all columns, and lower-case yes/no spellings."""

    translations: Mapping[str, str] = field(default_factory=dict)
    yes_no: Mapping[str, bool | None] = field(default_factory=text.YES_NO.copy)

    def parse_yes_no(self, column: Column) -> Column:
        """Parse a yes/no column to 1, 0 or null."""
        return text.parse_yes_no(column, self.yes_no)


def text_steps(vocabulary: Vocabulary) -> tuple[ColumnTransform, ...]:
    """Return the text normalisation steps in order: trim, translate, and replace missing-value markers with null."""
    return (
        text.trim_spaces,
        text.make_translator(vocabulary.translations),
        text.blank_missing_marker,
    )


def normalise_text(
    raw_df: DataFrame,
    vocabulary: Vocabulary,
    columns: Sequence[str] = (*ONSET_COLUMNS, *CLINICAL_COLUMNS),
) -> DataFrame:
    """Apply only the text normalisation steps, leaving the columns as strings."""
    return transform_columns(raw_df, (columns, text_steps(vocabulary)))


def clean(raw_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Normalise text, parse continuous, binary and TICI columns, and clear IVT details where IVT was not given."""
    return _clear_ivt_details(transform_columns(raw_df, *_conversion_steps(vocabulary)))


def _conversion_steps(
    vocabulary: Vocabulary,
) -> list[tuple[Sequence[str], Sequence[ColumnTransform]]]:
    """Return the steps per column group. Typed columns skip the missing-marker step, as markers parse to null."""
    trim, translate, nullify_markers = text_steps(vocabulary)
    return [
        (CONTINUOUS_COLUMNS, (trim, translate, *_NUMBER_STEPS)),
        (BINARY_COLUMNS, (trim, translate, vocabulary.parse_yes_no)),
        (("tici",), (trim, translate, text.tici_grade)),
        ((*ONSET_COLUMNS, *FREE_TEXT_COLUMNS), (trim, translate, nullify_markers)),
    ]


def _clear_ivt_details(typed_df: DataFrame) -> DataFrame:
    if "ivt_given" not in typed_df.columns:
        return typed_df
    ivt_cols = [name for name in _NO_IVT_VALUES if name in typed_df.columns]
    return with_sql_columns(
        typed_df,
        {
            name: f"IF(ivt_given = 0, {_NO_IVT_VALUES[name]}, {name})"
            for name in ivt_cols
        },
    )


def cleaning_summary(raw_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count missing values after cleaning and unparseable numbers per column, in a single scan.

    The ``onset_to_ivt_min`` row also reports the fraction of IVT cases with a recorded time.
    """
    continuous_cols = [name for name in CONTINUOUS_COLUMNS if name in raw_df.columns]
    other_conversions = [
        (columns, steps)
        for columns, steps in _conversion_steps(vocabulary)
        if columns != CONTINUOUS_COLUMNS
    ]
    normalised_df = transform_columns(
        raw_df, (continuous_cols, text_steps(vocabulary)), *other_conversions
    )
    presence_df = with_sql_columns(
        normalised_df,
        {f"{name}_entered": f"{name} IS NOT NULL" for name in continuous_cols},
    )
    typed_df = transform_columns(presence_df, (continuous_cols, _NUMBER_STEPS))
    flagged_df = with_sql_columns(
        typed_df,
        {
            f"{name}_lost": f"{name}_entered AND {name} IS NULL"
            for name in continuous_cols
        },
    )
    return _summarise(_clear_ivt_details(flagged_df))


def stored_cleaning_summary(
    raw_df: DataFrame, vocabulary: Vocabulary, cleaned_df: DataFrame
) -> DataFrame:
    """Compute ``cleaning_summary`` from an already stored ``cleaned_df``, re-parsing only the continuous columns."""
    coerced_counts_df = cleaning_summary(
        raw_df.select(*CONTINUOUS_COLUMNS), vocabulary
    ).select("variable", "n_coerced")
    summary_df = _summarise(cleaned_df)
    return (
        summary_df.drop("n_coerced")
        .join(coerced_counts_df, "variable", "left")
        .select(*summary_df.columns)
    )


def _summarise(cleaned_df: DataFrame) -> DataFrame:
    def build_aggregates(name: str) -> dict[str, str]:
        report_ivt_rate = (
            name == "onset_to_ivt_min" and "ivt_given" in cleaned_df.columns
        )
        return {
            "row_count": "count(*)",
            "n_missing": f"count(*) - count({name})",
            "missing_fraction": f"try_divide(count(*) - count({name}), count(*))",
            "n_coerced": (
                f"count_if({name}_lost)"
                if f"{name}_lost" in cleaned_df.columns
                else "bigint(NULL)"
            ),
            "ivt_time_rate": (
                f"avg(IF(ivt_given = 1, int({name} IS NOT NULL), NULL))"
                if report_ivt_rate
                else "double(NULL)"
            ),
        }

    fields = [name for name in REGISTRY_FIELDS if name in cleaned_df.columns]
    return aggregate_to_rows(
        cleaned_df, "variable", {name: build_aggregates(name) for name in fields}
    )


def count_spellings(
    raw_df: DataFrame, vocabulary: Vocabulary, variables: Sequence[str]
) -> DataFrame:
    """Return each distinct raw value of ``variables`` with its row count and normalised text.

    Values are aggregated first, so each distinct spelling is normalised only once.
    """
    counts_df = aggregate_per_variable(
        raw_df, variables, "string", ["value"], F.count("*").alias("n_rows")
    ).filter("value IS NOT NULL")
    spellings_df = counts_df.select(
        "variable",
        F.col("value").alias("raw_text"),
        F.col("value").alias("cleaned_text"),
        text.trim_spaces(F.col("value"))
        .isin(list(vocabulary.translations))
        .alias("translated"),
        "n_rows",
    )
    return normalise_text(spellings_df, vocabulary, ["cleaned_text"])


def find_unparseable_values(raw_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the non-missing values that fail to parse, with their row and centre counts."""
    continuous_cols, binary_cols = (
        [name for name in columns if name in raw_df.columns]
        for columns in (CONTINUOUS_COLUMNS, BINARY_COLUMNS)
    )
    unpivoted_df = raw_df.select(
        "centre_id",
        F.posexplode(F.array(*continuous_cols, *binary_cols)).alias("position", "cell"),
    )
    cell = F.col("cell")
    for step in text_steps(vocabulary):
        unpivoted_df = unpivoted_df.withColumn("cell", step(cell))
    numeric_value = text.finite(text.parse_decimal(cell))
    parsed_value = F.when(
        F.col("position") < len(continuous_cols), numeric_value
    ).otherwise(vocabulary.parse_yes_no(cell))
    # Use explode, which emits no row for null, because predicate pushdown would duplicate the steps in a filter.
    unparseable_df = unpivoted_df.withColumn(
        "lost_text",
        F.explode(F.when(cell.isNotNull() & parsed_value.isNull(), F.array(cell))),
    )
    variable = typed_literal([*continuous_cols, *binary_cols], "array<string>")[
        F.col("position")
    ].alias("variable")
    return unparseable_df.groupBy(variable, "lost_text").agg(
        F.count("*").alias("n_rows"), F.count_distinct("centre_id").alias("n_centres")
    )
