"""Prompt templates for extracting units from a page's remarks."""

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceflow.functions.text import trim_whitespace

_UNITS_SCHEMA = {
    "type": "object",
    "properties": {
        "weight": {"type": "string", "description": "The unit of measure"},
        "price": {"type": "string", "description": "The currency"},
    },
    "required": ["weight", "price"],
}
ANSWER_SCHEMA = {
    "type": "object",
    "properties": {
        "default": _UNITS_SCHEMA,
        "commodities": {
            "type": "object",
            "description": "By commodity name",
            "additionalProperties": _UNITS_SCHEMA,
        },
    },
    "required": ["default", "commodities"],
}


@dataclass(frozen=True)
class PromptTemplate:
    """A prompt with placeholders for the response schema ({{schema}}) and the remarks ({{input}})."""

    text: str = 'Answer in JSON like {{schema}} Input: "{{input}}"'
    schema: str = '{"default":{"weight":"","price":""},"commodities":{}}'

    def render(self, remarks: Column | str) -> Column:
        """Render the prompt, substituting the schema first so placeholders inside the remarks are not expanded."""
        return F.replace(
            F.lit(self.text.replace("{{schema}}", self.schema)),
            F.lit("{{input}}"),
            trim_whitespace(remarks),
        )


EXTRACTION_PROMPT = PromptTemplate(
    "Below is the footnote of a commodity price list. Report the unit of measure (weight) and the currency "
    "(price) that apply by default, and those of every commodity that it names. Where it gives a commodity "
    "no unit or currency of its own, repeat the default. Reply with nothing but JSON of this schema: {{schema}}"
    '\n\nFootnote: "{{input}}"',
    json.dumps(ANSWER_SCHEMA),
)
