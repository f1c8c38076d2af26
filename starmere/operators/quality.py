"""Null counts, validation rules and the row-loss quality gate."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.columns import any_of, quoted_col, concat_matching_names


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate that marks a row as invalid. A null result is not a violation."""

    name: str
    broken_when: str

    def is_broken(self) -> Column:
        return F.expr(self.broken_when).eqNullSafe(True)


SCHEMA_VIOLATION = Rule("schema_violation", "id IS NULL OR score IS NULL")

# Rules applied to every load: a review must have an id and a score.
REQUIRED_RULES = (SCHEMA_VIOLATION,)

# Rules for a lake that also rejects implausible values.
STRICT_RULES = (
    SCHEMA_VIOLATION,
    Rule("score_range", "score < 1 OR score > 5"),
    Rule(
        "vote_counts",
        "helpfulness_numerator < 0 OR helpfulness_denominator < 0"
        " OR helpfulness_numerator > helpfulness_denominator",
    ),
    Rule("review_time", "review_time IS NULL OR review_time <= 0"),
)


class RowLossError(RuntimeError):
    """Raised when the row-loss gate aborts a load, before anything is published."""


@dataclass(frozen=True)
class RowLossGate:
    """Fails a load whose fraction of valid rows is below `min_valid_share`. An empty load passes."""

    min_valid_share: float = 0.5

    # Monitoring matches on this exact wording. The placeholders are the raw and valid row counts.
    FAILURE_MESSAGE = "FAIL: Too many rows lost. Raw: %d, Valid: %d"

    def passes(
        self, raw_count: Column | int, valid_count: Column | int
    ) -> Column | bool:
        return valid_count >= raw_count * self.min_valid_share

    def enforce(self, raw_count: int, valid_count: int) -> None:
        if not self.passes(raw_count, valid_count):
            raise RowLossError(self.FAILURE_MESSAGE % (raw_count, valid_count))


DEFAULT_GATE = RowLossGate()


def is_valid(rules: Sequence[Rule] = REQUIRED_RULES) -> Column:
    """Return a predicate for rows that pass all rules. It is never null, so it and its negation cover every row."""
    return ~any_of(rule.is_broken() for rule in rules)


def get_rejected_rows(
    df: DataFrame, rules: Sequence[Rule] = REQUIRED_RULES
) -> DataFrame:
    """Return each invalid row once, with its first violation in `rule` and all violations in `failed_rules`."""
    violations = {rule.name: rule.is_broken() for rule in rules}
    failed_rule_names = [
        F.when(condition, name) for name, condition in violations.items()
    ]
    first_failed_rule = F.coalesce(*failed_rule_names, F.lit(None).cast("string"))
    return df.filter(~is_valid(rules)).withColumns(
        {"rule": first_failed_rule, "failed_rules": concat_matching_names(violations)}
    )


def build_gate_report(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    rules: Sequence[Rule] = REQUIRED_RULES,
    gate: RowLossGate = DEFAULT_GATE,
) -> DataFrame:
    """Return the gate's pass/fail result and row counts for each `group_cols` group, or for the whole table."""
    raw_count = F.col("raw_rows")
    valid_count = F.col("valid_rows")
    passed = gate.passes(raw_count, valid_count)
    return (
        df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_valid(rules)).alias("valid_rows"),
        )
        .select(
            *group_cols,
            raw_count,
            (raw_count - valid_count).alias("quarantined_rows"),
            valid_count,
            F.try_divide(raw_count - valid_count, raw_count).alias("loss_ratio"),
            passed.alias("passed"),
            F.when(
                ~passed, F.format_string(gate.FAILURE_MESSAGE, raw_count, valid_count)
            ).alias("failure_message"),
        )
    )


def count_nulls_per_column(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that produces an array of (column_name, null_count) structs."""
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(quoted_col(name).isNull()).alias("null_count"),
            )
            for name in columns
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column, with its `null_count` and the table's `row_count`, computed in a single pass."""
    totals = df.agg(
        count_nulls_per_column(df.columns).alias("nulls"),
        F.count("*").alias("row_count"),
    )
    return totals.select(F.inline("nulls"), "row_count")


def count_duplicates(key: Column) -> Column:
    """Return an aggregate expression for the row count minus the distinct `key` count, treating null as one value."""
    return (
        F.count("*")
        - F.count_distinct(key)
        - F.least(F.count_if(key.isNull()), F.lit(1))
    )
