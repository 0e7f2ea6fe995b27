"""Jobs that store units extracted from remarks, using either landed model replies or new inference calls."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.text import is_not_blank, trim_whitespace
from priceflow.jobs.logs import update_log
from priceflow.operators.chunks import MAX_CHUNKS, split_into_chunks
from priceflow.remarks.prompts import EXTRACTION_PROMPT, PromptTemplate
from priceflow.remarks.replies import ENTRY_COLUMNS, flatten_replies, is_valid_reply
from priceflow.sources.scratch import temporary
from priceflow.sources.store import PriceStore
from priceflow.sources.web import RetryPolicy, Transport
from priceflow.tables import LANDED_PAGES, Table

PAGE_UNITS = Table("page_units", "transformed")
REMARK_ANSWERS = Table(
    "remark_answers",
    "transformed",
    "remarks_key string, entry string, commodity string, weight string, price string",
)
REJECTED_ANSWERS = Table("rejected_answers", "audit", upsert_key=("remarks_key",))

MODEL_CONCURRENCY = 8


def store_landed_replies(store: PriceStore) -> DataFrame:
    """Overwrite `PAGE_UNITS` with the flattened replies of landed pages, keeping the raw text of rejected replies."""
    return store.replace(
        PAGE_UNITS, flatten_replies(store.read(LANDED_PAGES), "page_id")
    ).rows


def get_keyed_remarks(pages: DataFrame) -> DataFrame:
    """Return pages with non-blank remarks, adding a hash of the trimmed text as `remarks_key`."""
    return pages.filter(is_not_blank("remarks")).withColumn(
        "remarks_key", F.sha2(trim_whitespace("remarks"), 256)
    )


def _filter_unanswered(store: PriceStore, df: DataFrame) -> DataFrame:
    """Return rows with no stored answer. This runs per chunk, so a sort-merge join avoids repeated broadcasts."""
    return df.join(
        store.read_or_empty(REMARK_ANSWERS).hint("merge"), "remarks_key", "left_anti"
    )


def build_pending_prompts(
    store: PriceStore, template: PromptTemplate = EXTRACTION_PROMPT
) -> DataFrame:
    """Build prompts for remarks with no valid answer yet, deduplicated because sites repeat their remarks daily."""
    prompts = get_keyed_remarks(store.read(LANDED_PAGES)).select(
        "remarks_key", template.render("remarks").alias("prompt")
    )
    return _filter_unanswered(store, prompts.distinct())


def run_model_inference(
    store: PriceStore,
    prompts: DataFrame,
    model: Transport,
    retry: RetryPolicy = RetryPolicy(),
    callers: int = MODEL_CONCURRENCY,
    questions_per_caller: int = 500,
    max_chunks: int = MAX_CHUNKS,
) -> None:
    """Send prompts to the model from `callers` parallel tasks, and store the answers and failures.

    Missing or invalid replies are retried. If every attempt fails, the prompt stays pending for the next run.
    Calls cost money, so answers are saved after each chunk of about `questions_per_caller` prompts per task.
    The chunk size grows if the run would otherwise exceed `max_chunks`.
    """

    def fetch_reply(request: dict) -> str:
        texts = [
            response.text
            for response in retry.attempts(model, request, is_valid_reply)
            if response.text
        ]
        return texts[-1] if texts else ""

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = pa.array(map(fetch_reply, batch.to_pylist()), pa.string())
            yield batch.select(["remarks_key"]).append_column("unit_reply", replies)

    is_rejected = F.col("entry") == "rejected"
    for chunk in split_into_chunks(
        prompts, "remarks_key", callers * questions_per_caller, max_chunks
    ):
        replies = chunk.repartition(callers, "remarks_key").mapInArrow(
            infer_batches, "remarks_key string, unit_reply string"
        )
        with temporary(flatten_replies(replies, "remarks_key")) as entries:
            with store.claim(REMARK_ANSWERS):
                store.append(
                    REMARK_ANSWERS,
                    _filter_unanswered(store, entries.filter(~is_rejected)).drop(
                        "unit_reply"
                    ),
                )
            failures = entries.filter(is_rejected).select("remarks_key", "unit_reply")
            update_log(store, REJECTED_ANSWERS, failures, entries, broadcast=False)


def get_answers_by_page(store: PriceStore) -> DataFrame:
    """Return the stored entries for each page with remarks, or a single `unanswered` entry if it has none."""
    return (
        get_keyed_remarks(store.read(LANDED_PAGES))
        .join(store.read_or_empty(REMARK_ANSWERS), "remarks_key", "left")
        .select("page_id", *ENTRY_COLUMNS)
        .fillna({"entry": "unanswered", "commodity": ""})
    )
