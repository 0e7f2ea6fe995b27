"""Pipeline that turns raw documents into packed training sequences. Part of `priceflow.llm`.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages but the last return
rows from their input and preserve all its columns, regardless of their names. Every stage treats null text as empty
and returns empty output for empty input. Rows with a null id are never treated as duplicates.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from priceflow.llm import queries
from priceflow.llm.exact_dedup import drop_exact_duplicates
from priceflow.llm.mixing import repeat_documents, word_count
from priceflow.llm.packing import assemble_sequences
from priceflow.llm.simhash import drop_near_duplicates
from priceflow.llm.toxicity import drop_toxic
from priceflow.session import build_session
from priceflow.sources import files
from priceflow.sources.scratch import new_scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Duplicate rows get the same result."""
    return drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping one row with the smallest id per group."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.SIMHASH_RADIUS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target word share. Repeated rows keep their id."""
    return repeat_documents(docs, queries.build_mix_plan(docs, word_count("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and return the chunks with their ids and sequence positions."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def _materialize_stage(
    stage: Stage, docs: DataFrame, sf_dir: str, path: str
) -> DataFrame:
    """Write a stage's output to a new directory, clean up its intermediate tables, and read the output back."""
    spark = docs.sparkSession
    with scratch_scope(spark):
        stage(spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized in the shared scratch directory and deleted once the next is fully written,
    so at most two copies of the corpus are stored there at a time.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        docs = _materialize_stage(stage, docs, sf_dir, path)
        if previous_path:
            files.remove(spark, previous_path)
        previous_path = path
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    input_files = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return input_files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint every stage in `work_dir` and reuse completed checkpoints from earlier runs.

    Checkpoints are keyed by an input fingerprint, so changed inputs trigger a full rerun. Changed settings need a new
    `work_dir`. Each attempt writes to its own directory, and nothing in `work_dir` is overwritten or deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    root = f"{work_dir}/{_input_fingerprint(spark, sf_dir)}"
    for name, stage in STAGES:
        if success_markers := files.matching(spark, f"{root}/{name}/*/_SUCCESS"):
            docs = spark.read.parquet(min(success_markers).removesuffix("/_SUCCESS"))
        else:
            docs = _materialize_stage(
                stage, docs, sf_dir, f"{root}/{name}/{uuid.uuid4().hex}"
            )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder to write the sequences to as Parquet"
    )
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result here, and resume from those that are finished",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        data_dir, work_dir = args.data_dir, args.work_dir
        chunks = (
            run_with_checkpoints(spark, data_dir, work_dir)
            if work_dir
            else run(spark, data_dir)
        )
        assemble_sequences(chunks, queries.SEQUENCE_TOKENS).write.parquet(args.output)


if __name__ == "__main__":
    main()
