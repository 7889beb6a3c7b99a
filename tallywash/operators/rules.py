"""Validation rules: filter valid rows, report rejection reasons and count violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.functions.columns import all_of

# Maps each rejection reason to the condition that a valid row must satisfy.
# A condition that evaluates to null counts as a violation.
Rules = Mapping[str, Column]


def rules_from_sql(condition: str | None) -> Rules:
    """Build the 'unmet_requirement' rule from a user-supplied SQL condition, if one is given."""
    return {"unmet_requirement": F.expr(condition)} if condition else {}


def is_violated(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def reasons(rules: Rules) -> Column:
    """Return a row's comma-separated rejection reasons, or an empty string if it is valid."""
    return F.concat_ws(
        ",", *(F.when(is_violated(rule), reason) for reason, rule in rules.items())
    )


def filter_valid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Predicates on source columns are pushed down to the scan."""
    return df.filter(all_of(rules.values()))


def rejected(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, with a `reasons` column."""
    return df.filter(is_violated(all_of(rules.values()))).withColumn(
        "reasons", reasons(rules)
    )


def violation_counts(rules: Rules, among: Column | None = None) -> list[Column]:
    """Build counts of violations per rule, invalid rows (`invalid_removed`) and valid rows (`final_rows`)."""
    in_scope = F.lit(True) if among is None else among
    is_valid = all_of(rules.values())
    return [
        *(
            F.count_if(in_scope & is_violated(rule)).alias(reason)
            for reason, rule in rules.items()
        ),
        F.count_if(in_scope & is_violated(is_valid)).alias("invalid_removed"),
        F.count_if(in_scope & is_valid).alias("final_rows"),
    ]
