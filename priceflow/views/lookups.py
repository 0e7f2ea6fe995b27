"""Foreign key lookups. A key may have no match, so lookups use left joins and yield null instead of dropping rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_dimension_name(
    df: DataFrame, dimension_df: DataFrame, dimension: str
) -> DataFrame:
    """Add `<dimension>_name` by joining on `<dimension>_id`, for a source, product or location."""
    return df.join(
        dimension_df.select(f"{dimension}_id", f"{dimension}_name"),
        f"{dimension}_id",
        "left",
    )


def with_input_currency(df: DataFrame, currencies_df: DataFrame) -> DataFrame:
    """Add the `currency_code` for `input_currency_id`."""
    codes_df = currencies_df.select(
        F.col("currency_id").alias("input_currency_id"), "currency_code"
    )
    return df.join(codes_df, "input_currency_id", "left")


def with_input_unit(df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Add the `unit_code` for `input_unit_id`."""
    return df.join(
        units_df.select(F.col("unit_id").alias("input_unit_id"), "unit_code"),
        "input_unit_id",
        "left",
    )


def with_config(
    prices_df: DataFrame, configs_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join config columns onto prices. Each price keeps its own `source_id`, which may differ from its config's."""
    return prices_df.join(
        configs_df.drop("source_id", "last_update"), "product_config_id", how
    )


def get_configured_prices(
    raw_prices_df: DataFrame, configs_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Filter raw prices to the sources in `sources_df` and inner join them to their configs."""
    return with_config(
        raw_prices_df.join(sources_df, "source_id", "left_semi"), configs_df, "inner"
    )
