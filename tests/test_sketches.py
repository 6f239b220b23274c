from pyspark.sql.functions import col

from reelpulse.functions.sketches import percentile_columns
from tests.helpers import assert_same_rows, create_dataframe


def test_percentiles_preserve_precision_and_are_null_for_all_null_groups(spark):
    base_value = -1742167857830522457
    df = create_dataframe(
        spark,
        [("a", base_value + offset) for offset in range(100)] + [("b", None)],
        "key string, value long",
    )
    percentiles_df = df.groupBy("key").agg(*percentile_columns(col("value")))
    assert_same_rows(
        percentiles_df,
        [
            ("a", base_value + 49, base_value + 89, base_value + 98),
            ("b", None, None, None),
        ],
    )
