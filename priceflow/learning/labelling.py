"""Text classifiers that predict a product's sector from its name and a page's unit from its remarks."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.functions.text import is_not_blank, name_key
from priceflow.learning.registry import save_model
from priceflow.remarks.replies import with_entries
from priceflow.sources.landing import read_pages_for_parsing
from priceflow.sources.scratch import materialize, new_scratch_path
from priceflow.sources.store import PriceStore
from priceflow.tables import PRODUCT_CONFIGS, PRODUCTS, RAW_PRICES

SECTOR_MODEL = "product_sector"
UNIT_MODEL = "remark_unit"

# Rows whose id is divisible by this value are held out for testing.
TEST_SPLIT_MODULUS = 5

# Maximum number of distinct training examples, which also bounds the number of labels.
MAX_EXAMPLES = 200_000

# Feature hashing keeps every term. Fewer buckets are used if buckets * labels would exceed the weight limit.
_BUCKETS, _MAX_WEIGHTS = 2**14, 2**22

# Tokenizers for the `text` column, written in SQL so that they are saved with the model.
# Names are split into words and character trigrams to tolerate misspellings.
_NAME_TERMS = r"""flatten(transform(
    regexp_extract_all(lower(upper(text)), r'[\p{L}\p{N}]+', 0),
    word -> array_append(transform(sequence(1, length(word)), at -> substr('<' || word || '>', at, 3)), word)
))"""
# Remarks mention many units, so each word gets context from its sentence position and a bigram with the previous word.
_REMARK_TERMS = r"""flatten(transform(
    transform(split(lower(text), r'[.;]\s'), s -> regexp_extract_all(s, r'[\p{L}\p{N}]+|[%/]', 0)),
    (words, nth) -> flatten(transform(
        words, (word, at) -> array(least(nth, 2) || ':' || word, concat_ws(' ', get(words, at - 1), word))
    ))
))"""


def _fit(train_set: DataFrame, labels: list[str], terms_expr: str) -> PipelineModel:
    """Fit a pipeline that classifies `text` as one of `labels`, adding a `predicted` column."""
    num_features = min(_BUCKETS, max(_MAX_WEIGHTS // len(labels), 1))
    stages = [
        SQLTransformer(statement=f"SELECT *, {terms_expr} AS terms FROM __THIS__"),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            binary=True,
            numFeatures=num_features,
        ),
        LogisticRegression(
            labelCol="label_no",
            weightCol="weight",
            family="multinomial",
            regParam=1e-3,
            standardization=False,
            maxIter=15,
        ),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    indexed = StringIndexerModel.from_labels(labels, "label", "label_no").transform(
        train_set
    )
    model = Pipeline(stages=stages).fit(indexed)
    if len(labels) > 2:
        return model
    # A binary model's training summary references the session, which cannot be serialized to tasks. Saving drops it.
    model_path = new_scratch_path(train_set.sparkSession, "model")
    model.save(model_path)
    return PipelineModel.load(model_path)


def train_classifier(
    store: PriceStore,
    name: str,
    examples: DataFrame,
    terms_expr: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train, evaluate and save a classifier on (id, text, label) rows. Return each row's `fold` and `predicted` label.

    Sites repeat their texts daily, so training examples are deduplicated and weighted by frequency. If there are more
    than `max_examples`, those with the lowest hashes are sampled.
    """
    id_column = examples.columns[0]
    fold = F.when(F.isnull("label"), "unlabelled").when(
        F.col(id_column) % TEST_SPLIT_MODULUS == 0, "test"
    )
    examples = materialize(examples.withColumn("fold", fold.otherwise("train")))
    weighted = (
        examples.filter("fold = 'train'")
        .groupBy("text", "label")
        .agg(F.count("*").alias("weight"))
    )
    train_set = materialize(
        weighted.orderBy(F.xxhash64("text", "label")).limit(max_examples)
    )
    label_counts = dict(train_set.groupBy("label").sum("weight").collect())
    if not label_counts:
        return examples.selectExpr(
            id_column, "label", "fold", "string(NULL) AS predicted"
        )

    labels_by_frequency = sorted(
        label_counts, key=lambda label: (-label_counts[label], label)
    )
    model = _fit(train_set, labels_by_frequency, terms_expr)
    predictions = model.transform(examples).select(
        id_column, "label", "fold", "predicted"
    )
    scores = predictions.filter("fold = 'test'").agg(
        F.count("*").alias("test_rows"),
        F.avg((F.col("label") == F.col("predicted")).cast("int")).alias("model_score"),
        F.avg((F.col("label") == labels_by_frequency[0]).cast("int")).alias(
            "baseline_score"
        ),
    )
    save_model(store, name, model, "accuracy", scores)
    return predictions


def build_sector_examples(
    products: DataFrame, configs: DataFrame, raw_prices: DataFrame
) -> DataFrame:
    """Label each product name with the most frequent sector among its prices."""
    labels = (
        raw_prices.groupBy("product_config_id", "product_category")
        .count()
        .filter(is_not_blank("product_category"))
        .join(configs, "product_config_id")
        .groupBy("product_id", name_key("product_category").alias("label"))
        .agg(F.sum("count").alias("votes"))
        .groupBy("product_id")
        .agg(F.min(F.struct(-F.col("votes"), "label")).label.alias("label"))
    )
    return products.select("product_id", F.col("product_name").alias("text")).join(
        labels, "product_id", "left"
    )


def build_unit_examples(pages: DataFrame) -> DataFrame:
    """Label each page's remarks with the default unit from its LLM reply, if the reply is valid."""
    pages_with_remarks = (
        pages.filter(is_not_blank("remarks"))
        .select("page_id", "remarks", "unit_reply")
        .fillna({"unit_reply": ""})
    )
    default_unit = name_key(F.col("entries")[0].weight)
    return with_entries(pages_with_remarks).select(
        "page_id",
        F.col("remarks").alias("text"),
        F.nullif(default_unit, F.lit("")).alias("label"),
    )


def classify_sectors(store: PriceStore) -> DataFrame:
    """Predict every product's sector from its name, including products with no listed sector."""
    examples = build_sector_examples(
        *map(store.read, (PRODUCTS, PRODUCT_CONFIGS, RAW_PRICES))
    )
    return train_classifier(store, SECTOR_MODEL, examples, _NAME_TERMS)


def classify_units(store: PriceStore) -> DataFrame:
    """Predict every page's default unit from its remarks, including pages with no LLM reply."""
    return train_classifier(
        store,
        UNIT_MODEL,
        build_unit_examples(read_pages_for_parsing(store)),
        _REMARK_TERMS,
    )
