"""Clean scraped data using per-field rules."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.numbers import finite_double, parse_decimal_half_even
from priceflow.functions.text import trim_whitespace
from priceflow.operators.columns import require_columns


@dataclass(frozen=True)
class TextRule:
    """Optionally trim and lowercase a text field, keeping its column name."""

    trim: bool = False
    lowercase: bool = False

    def outputs(self, field: str) -> list[Column]:
        text = trim_whitespace(field) if self.trim else F.col(field)
        return [(F.lower(text) if self.lowercase else text).alias(field)]


@dataclass(frozen=True)
class NumberRule:
    """Replace a field with two columns: the parsed number, and the raw text if parsing fails."""

    number_column: str
    text_column: str
    decimal_places: int = 2

    def outputs(self, field: str) -> list[Column]:
        return [
            parse_decimal_half_even(field, self.decimal_places).alias(
                self.number_column
            ),
            F.when(finite_double(field).isNull(), F.col(field)).alias(self.text_column),
        ]


Rules = Mapping[str, TextRule | NumberRule]

FEED_RULES: Rules = {
    "product": TextRule(trim=True, lowercase=True),
    "product_category": TextRule(trim=True),
    "price_value": NumberRule("price_number", "price_text"),
}


def clean_fields(df: DataFrame, rules: Rules) -> DataFrame:
    """Apply each field's cleaning rule. Fields without a rule pass through, and no rows are dropped."""
    require_columns(df, rules, "The rows to clean")
    return df.select(
        *(
            column
            for field in df.columns
            for column in rules.get(field, TextRule()).outputs(field)
        )
    )
