"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.llm import mixing, packing, warc
from priceflow.llm.exact_dedup import find_exact_duplicates, lower_ascii
from priceflow.llm.hash_forest import build_forest, nearest_neighbours
from priceflow.llm.language import fit_languages, identify_languages
from priceflow.llm.simhash import find_near_duplicates
from priceflow.llm.substring_dedup import remove_duplicate_substrings
from priceflow.llm.texts import DOC_KEY, to_keyed_texts
from priceflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from priceflow.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from priceflow.sources.scratch import materialize, new_scratch_path

REPEAT_BYTES = 400
SHINGLE_WORDS, SIMHASH_RADIUS = 3, 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPETITION = 2
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
QUERY_EVERY, NEIGHBOURS = 20, 20
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on two thirds of the labels in `data_dir`, holding out the rest for evaluation."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_in_fold(3, 1))
    )


def build_mix_plan(docs: DataFrame, size: Column) -> DataFrame:
    weighted_sources = mixing.with_cyclic_weights(
        mixing.source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.plan_mix(weighted_sources, MIX_SHARE, MAX_REPETITION)


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.tokenize_pieces(
        docs, packing.tokenizer_file(TOKENIZER), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate substrings and return per-document removal statistics."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(4, 2)
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "text"
    )
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    plan = build_mix_plan(sizes, F.col("size"))
    row = F.struct("doc_id", "source", "size").alias("row")
    resampled = mixing.repeat_documents(sizes, plan, copy_column="copy")
    copies = resampled.groupBy(row).agg((F.max("copy") + 1).alias("copies"))
    joined = (
        sizes.select(row)
        .join(copies, "row", "left")
        .join(plan, F.col("row.source").eqNullSafe(F.col("source")))
    )
    return joined.selectExpr(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        "row.size * coalesce(copies, 0) AS taken",
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding by inner product, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(build_forest(embeddings), queries, NEIGHBOURS).drop(
        "scored"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's record metadata."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    content_length = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    is_revisit = F.col("record_type") == "revisit"
    return warc.read_archives(archives).select(
        warc.extract_page_id("record_id").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group (ignoring ASCII case) and the document retained from it."""
    docs = read_table(spark, data_dir, "documents")
    digests = to_keyed_texts(docs).select(
        *DOC_KEY, F.sha2(lower_ascii("body"), 256).alias("text_sha256")
    )
    return (
        find_exact_duplicates(docs)
        .join(digests, DOC_KEY)
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )
