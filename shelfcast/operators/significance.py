"""Student's t-test, one-way analysis of variance and Pearson's chi-square test, with effect sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, struct, try_divide, when

from shelfcast.functions.distributions import chi_square_p_value, f_p_value, t_p_value
from shelfcast.functions.numbers import has_multiple_values, zero_if_null
from shelfcast.operators.quantiles import compute_value_counts, remove_outliers
from shelfcast.operators.skew import skew_aware_join
from shelfcast.sources.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05

# Exclusive upper bounds on the absolute Cohen's d for small and medium effect sizes.
SMALL_EFFECT, MEDIUM_EFFECT = 0.2, 0.5


def trimmed_t_test(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Run an equal-variance t-test of ``group`` 'a' against 'b' after removing each group's outliers.

    Returns a single row, or one per combination of ``keys``. Rows with a null group are ignored. ``t_stat`` and
    the columns after it are null if either group has fewer than two values left or both have zero variance.
    """
    group_cols = [*keys, "group"]
    counts_df = compute_value_counts(
        df.filter(col("group").isNotNull()), group_cols, value_col, weight
    )
    count = col("weight")
    deviation = col(value_col) - col("median")
    sum_squares = F.sum(count * deviation * deviation) - F.sum(
        count * deviation
    ) ** 2 / F.sum(count)
    moments_df = (
        remove_outliers(counts_df, group_cols, value_col, "weight")
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("n"),
            (F.sum(count * col(value_col)) / F.sum(count)).alias("mean"),
            when(has_multiple_values(value_col), sum_squares)
            .otherwise(0.0)
            .alias("squares"),
        )
    )
    pivoted_df = moments_df.groupBy(*keys).agg(
        *[
            zero_if_null(F.max(when(col("group") == label, col("n")))).alias(
                f"n_{label}"
            )
            for label in "ab"
        ],
        *[
            F.max(when(col("group") == label, col("mean"))).alias(f"mean_{label}")
            for label in "ab"
        ],
        F.sum("squares").alias("squares"),
    )

    n_a = col("n_a")
    n_b = col("n_b")
    abs_d = F.abs("cohens_d")
    effect = (
        when(abs_d < SMALL_EFFECT, "small")
        .when(abs_d < MEDIUM_EFFECT, "medium")
        .when(abs_d.isNotNull(), "large")
    )
    return (
        pivoted_df.withColumn(
            "dof", when((n_a >= 2) & (n_b >= 2) & (col("squares") > 0), n_a + n_b - 2)
        )
        .withColumn(
            "cohens_d",
            (col("mean_a") - col("mean_b")) / sqrt(col("squares") / col("dof")),
        )
        .withColumn("t_stat", col("cohens_d") * sqrt(n_a * try_divide(n_b, n_a + n_b)))
        .withColumn("p_value", t_p_value(col("t_stat"), col("dof")))
        .withColumns({"reject": col("p_value") < SIGNIFICANCE_LEVEL, "effect": effect})
        .select(
            *keys,
            "n_a",
            "n_b",
            "mean_a",
            "mean_b",
            "t_stat",
            "dof",
            "p_value",
            "reject",
            "cohens_d",
            "effect",
        )
    )


def one_way_anova(partials_df: DataFrame, group_col: str) -> DataFrame:
    """Return ``n`` and ``mean`` per group, with the F-test for equal means repeated on every row.

    ``partials_df`` holds partial aggregates of the groups, with the columns ``n``, ``mean``, ``variance``
    (population variance), ``lowest`` and ``highest``.
    """
    partials_df = materialize(partials_df)
    n = col("n")
    mean = col("mean")
    pooled_mean = F.sum(n * mean) / F.sum(n)
    sum_squares = F.sum(n * (col("variance") + (mean - col("group_mean")) ** 2))
    group_stats_df = materialize(
        skew_aware_join(
            partials_df,
            partials_df.groupBy(group_col).agg(pooled_mean.alias("group_mean")),
            [group_col],
        )
        .groupBy(group_col)
        .agg(
            F.sum(n).alias("n"),
            pooled_mean.alias("mean"),
            when(F.min("lowest") < F.max("highest"), sum_squares)
            .otherwise(0.0)
            .alias("squares"),
        )
    )

    dof_between = F.count("*") - 1
    dof_within = F.sum(n) - F.count("*")
    mean_squares = try_divide(F.sum("between"), dof_between), try_divide(
        F.sum("squares"), dof_within
    )
    f_test_df = group_stats_df.withColumn(
        "between", n * (mean - group_stats_df.agg(pooled_mean).scalar()) ** 2
    ).agg(
        struct(
            dof_between.alias("dof_between"),
            dof_within.alias("dof_within"),
            try_divide(*mean_squares).alias("f_stat"),
        )
    )
    return (
        group_stats_df.withColumn("test", f_test_df.scalar())
        .select(group_col, "n", "mean", "test.*")
        .withColumn(
            "p_value", f_p_value(col("f_stat"), col("dof_between"), col("dof_within"))
        )
        .withColumn("reject", col("p_value") < SIGNIFICANCE_LEVEL)
    )


def chi_square_test(crosstab_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Run a chi-square test of independence on a contingency table with the counts in ``count_cols``.

    The table may have any number of non-empty rows. Empty columns are excluded, and Yates' correction is applied
    to a 2 x 2 table. With fewer than two rows or columns, every output except the total ``n`` is null.
    """
    crosstab_df = materialize(crosstab_df)
    num_rows, *column_sums = crosstab_df.agg(
        F.count("*"), *[F.sum(column) for column in count_cols]
    ).first()
    column_totals = {
        column: total for column, total in zip(count_cols, column_sums) if total
    }
    n = sum(column_totals.values())
    min_dim = min(num_rows, len(column_totals))
    dof = (num_rows - 1) * (len(column_totals) - 1) if min_dim >= 2 else None

    row_total = sum(col(column) for column in count_cols)
    chi2 = lit(0.0 if dof else None).cast("double")
    for column, total in column_totals.items():
        expected = row_total * float(total) / n
        deviation = greatest(
            F.abs(col(column) - expected) - (0.5 if dof == 1 else 0.0), lit(0.0)
        )
        chi2 += deviation * deviation / expected
    return (
        crosstab_df.agg(
            lit(n).cast("long").alias("n"),
            lit(dof).cast("long").alias("dof"),
            F.sum(chi2).alias("chi2"),
        )
        .withColumn("p_value", chi_square_p_value(col("chi2"), col("dof")))
        .withColumn("reject", col("p_value") < SIGNIFICANCE_LEVEL)
        .withColumn("cramers_v", sqrt(try_divide("chi2", lit(n * (min_dim - 1)))))
    )
