"""Seven hypothesis tests for sales drivers, run on the training rows of the merged table.

Each test takes rows weighted by ``copies``. As a standalone job it runs on the sales records, weighted by their
holiday duplicate count and joined only to the tables it needs. In the report it runs on the saved feature table.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shelfcast.functions.dates import is_weekend
from shelfcast.functions.numbers import zero_if_null
from shelfcast.operators.significance import (
    chi_square_test,
    one_way_anova,
    trimmed_t_test,
)
from shelfcast.plans.exploration.rankings import state_performance
from shelfcast.plans.exploration.sales_levels import (
    QUARTILE_COLUMNS,
    build_promotion_crosstab,
)
from shelfcast.plans.exploration.tallies import to_partial_aggregates, weight_by_copies
from shelfcast.plans.features.holidays import with_copy_count, with_holiday_distance
from shelfcast.plans.features.oil import with_oil_price
from shelfcast.plans.features.table import MISSING_CATEGORY, FeatureTable
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import resolve_output_location
from shelfcast.sources.tables import Tables

# Inclusive ``days_to_holiday`` range of the pre-holiday group, and the threshold above which a day is in the control group.
PRE_HOLIDAY_DAYS = (1, 3)
FAR_FROM_HOLIDAY_DAYS = 10

# Thresholds in standard deviations: an absolute oil price change is a shock above the first and stable up to the second.
SHOCK_DEVIATIONS, STABLE_DEVIATIONS = 2, 1


def _assign_groups(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    return rows.withColumn("group", when(a, "a").when(b, "b"))


def _assign_promotion_groups(rows: DataFrame) -> DataFrame:
    return _assign_groups(rows, col("onpromotion") == 1, col("onpromotion") == 0)


def run_promotion_t_test(rows: DataFrame) -> DataFrame:
    return trimmed_t_test(_assign_promotion_groups(rows), "sales", weight="copies")


def run_weekend_t_test(rows: DataFrame) -> DataFrame:
    return trimmed_t_test(
        _assign_groups(rows, is_weekend("date"), ~is_weekend("date")),
        "sales",
        weight="copies",
    )


def run_pre_holiday_t_test(rows: DataFrame) -> DataFrame:
    days_to_holiday = col("days_to_holiday")
    groups = _assign_groups(
        rows,
        days_to_holiday.between(*PRE_HOLIDAY_DAYS),
        days_to_holiday > FAR_FROM_HOLIDAY_DAYS,
    )
    return trimmed_t_test(groups, "sales", weight="copies")


def run_oil_shock_t_test(rows: DataFrame) -> DataFrame:
    """Compare shock and stable days. The standard deviation is computed over rows, so dates with more rows weigh more."""
    change = col("oil_pct_change")
    weight = col("weight")
    weighted_changes = (
        rows.filter(change.isNotNull())
        .groupBy(change)
        .agg(F.sum("copies").alias("weight"))
    )
    # There is at most one change per date, so the data fits in a single partition.
    mean = F.sum(change * weight).over(Window.partitionBy()) / F.sum(weight).over(
        Window.partitionBy()
    )
    variance = try_divide(
        F.sum(weight * (change - col("mean")) ** 2), F.sum(weight) - 1
    )
    stddev = lit(
        weighted_changes.withColumn("mean", mean).agg(sqrt(variance)).first()[0]
    ).cast("double")
    abs_change = F.abs("oil_pct_change")
    groups = _assign_groups(
        rows,
        abs_change > SHOCK_DEVIATIONS * stddev,
        abs_change <= STABLE_DEVIATIONS * stddev,
    )
    return trimmed_t_test(groups, "sales", weight="copies")


def run_store_type_anova(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of sales by store type, pre-aggregating per store before joining the store types."""
    partial_stats = (
        rows.dropna(subset="sales")
        .groupBy("store_nbr", "copies")
        .agg(
            (count("*") * col("copies")).alias("n"),
            avg("sales").alias("mean"),
            var_pop("sales").alias("variance"),
            F.min("sales").alias("lowest"),
            F.max("sales").alias("highest"),
        )
        .join(stores.select("store_nbr", "store_type"), "store_nbr", "left")
        .fillna({"store_type": MISSING_CATEGORY})
    )
    return one_way_anova(partial_stats, "store_type").withColumnsRenamed(
        {"n": "n_rows", "mean": "mean_sales"}
    )


def run_promotion_level_chi_square(rows: DataFrame) -> DataFrame:
    return chi_square_test(build_promotion_crosstab(rows), QUARTILE_COLUMNS)


def run_state_performance_chi_square(rows: DataFrame, stores: DataFrame) -> DataFrame:
    states = state_performance(weight_by_copies(to_partial_aggregates(rows)), stores)
    return chi_square_test(
        states.withColumn("n_other", col("n_rows") - col("n_high")),
        ["n_other", "n_high"],
    )


def _load_weighted_sales(tables: Tables) -> DataFrame:
    return with_copy_count(tables.train, tables.holidays)


def ttest_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sales differ between rows with one promoted item (a) and none (b), excluding outliers."""
    return run_promotion_t_test(_load_weighted_sales(Tables(spark, data_dir)))


def ttest_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sales differ between weekends (a) and weekdays (b), excluding outliers."""
    return run_weekend_t_test(_load_weighted_sales(Tables(spark, data_dir)))


def ttest_pre_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sales differ between the three days before a holiday (a) and days far from one (b), excluding outliers."""
    tables = Tables(spark, data_dir)
    return run_pre_holiday_t_test(
        with_holiday_distance(_load_weighted_sales(tables), tables.holidays)
    )


def ttest_oil_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sales differ between oil price shock days (a) and stable days (b), excluding outliers."""
    tables = Tables(spark, data_dir)
    return run_oil_shock_t_test(
        with_oil_price(_load_weighted_sales(tables), tables.oil)
    )


def anova_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean sales differ between store types, returning each type's mean alongside the test result."""
    tables = Tables(spark, data_dir)
    return run_store_type_anova(_load_weighted_sales(tables), tables.stores)


def chi_square_promo_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the number of promoted items is independent of the sales quartile."""
    return run_promotion_level_chi_square(_load_weighted_sales(Tables(spark, data_dir)))


def chi_square_state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a store's state is independent of its high-performer status."""
    tables = Tables(spark, data_dir)
    return run_state_performance_chi_square(_load_weighted_sales(tables), tables.stores)


def promo_effect_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the promotion t-test per product family, counting each sales record once."""
    return trimmed_t_test(
        _assign_promotion_groups(Tables(spark, data_dir).train),
        "sales",
        keys=["family"],
    )


def _summarize_t_test(result: DataFrame) -> DataFrame:
    return result.select(
        col("n_a") + col("n_b"), "t_stat", "dof", "p_value", "cohens_d", "reject"
    )


def _summarize_chi_square(result: DataFrame) -> DataFrame:
    return result.select("n", "chi2", "dof", "p_value", "cramers_v", "reject")


def _summarize_anova(result: DataFrame) -> DataFrame:
    dof = when(isnotnull("f_stat"), col("dof_between"))
    null_effect_size = lit(None).cast("double")
    n = zero_if_null(F.sum("n_rows"))
    return result.agg(
        n,
        F.max("f_stat"),
        F.max(dof),
        F.max("p_value"),
        null_effect_size,
        F.max("reject"),
    )


def hypothesis_test_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the training features once, run all seven tests on them and return one row per test.

    The p-values are not corrected for multiple testing.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_location(spark, output_dir)
    features = FeatureTable.derive(tables.train_split, tables).save(
        folder / "train_features"
    )
    facts, dated_facts = (
        df.withColumn("copies", lit(1))
        for df in (features.facts, features.dated_facts())
    )
    tests = {
        "ttest_promotion": lambda: _summarize_t_test(run_promotion_t_test(facts)),
        "ttest_weekend": lambda: _summarize_t_test(run_weekend_t_test(facts)),
        "ttest_pre_holiday": lambda: _summarize_t_test(
            run_pre_holiday_t_test(dated_facts)
        ),
        "ttest_oil_shock": lambda: _summarize_t_test(run_oil_shock_t_test(dated_facts)),
        "anova_store_type": lambda: _summarize_anova(
            run_store_type_anova(facts, features.stores)
        ),
        "chi_square_promo_quartile": lambda: _summarize_chi_square(
            run_promotion_level_chi_square(facts)
        ),
        "chi_square_state_performance": lambda: _summarize_chi_square(
            run_state_performance_chi_square(facts, features.stores)
        ),
    }
    summaries = [
        summary.select(lit(name), "*")
        for name, summary in zip(tests, run_concurrently(spark, *tests.values()))
    ]
    report = reduce(DataFrame.union, summaries).toDF(
        "test", "n", "statistic", "dof", "p_value", "effect_size", "reject"
    )
    return (folder / "report").write_table(report)
