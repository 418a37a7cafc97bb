"""P-values for the t, F and chi-square distributions. The result is null if any argument is null.

They are evaluated once per statistical test, on aggregated rows, using the Apache Commons Math bundled with Spark.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, log1p, reflect, when

from shelfcast.functions.numbers import snap_to_zero

MIN_P_VALUE = 1e-300

# Above this many rows per group, the beta function's argument rounds towards 1 and Bartlett's chi-square
# approximation is more accurate.
_ASYMPTOTIC_ROWS_PER_GROUP = 1e7


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *double_args
    ).cast("double")
    return when(sum(double_args).isNotNull(), snap_to_zero(result, MIN_P_VALUE))


def f_p_value(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Compute P(F >= statistic) using the regularised incomplete beta function."""
    ss_ratio = dof_between * statistic / dof_within
    exact = _call_special_function(
        "Beta", "regularizedBeta", 1 / (1 + ss_ratio), dof_within / 2, dof_between / 2
    )
    asymptotic = chi_square_p_value(
        (dof_within + dof_between / 2 - 1) * log1p(ss_ratio), dof_between
    )
    return when(
        dof_within > _ASYMPTOTIC_ROWS_PER_GROUP * dof_between, asymptotic
    ).otherwise(exact)


def t_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the two-tailed p-value for Student's t distribution."""
    return f_p_value(statistic * statistic, lit(1), dof)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Compute P(chi-square >= statistic) using the regularised upper incomplete gamma function."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
