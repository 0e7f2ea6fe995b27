"""Tests for the corpus pipeline. The insults are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from priceflow.llm import queries
from priceflow.sources import files
from priceflow.sources.scratch import materialize, get_scratch_dir
from tests.llm.corpus import generate_text, with_clashing_columns, write_tables
from tests.llm.test_packing import CHUNK_COLUMNS, assert_valid_packing, encode_text
from tests.support import collect_sorted_rows

EXPECTED_SCHEMAS = {
    queries.repeated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.near_duplicate_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.archived_pages: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
    queries.packed_pieces: ",".join(f"{name}:bigint" for name in CHUNK_COLUMNS),
    queries.exact_duplicate_groups: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    corpus_pipeline.run: ",".join(f"{name}:bigint" for name in CHUNK_COLUMNS)
    + ",ids:binary",
}


def test_empty_input_returns_no_rows_with_expected_schema(spark, pool, tmp_path):
    data_dir = write_tables(tmp_path)

    def get_schema_and_rows(query) -> tuple[str, list]:
        result = query(spark, data_dir)
        return result.schema.simpleString(), result.collect()

    assert list(pool.map(get_schema_and_rows, EXPECTED_SCHEMAS)) == [
        (f"struct<{columns}>", []) for columns in EXPECTED_SCHEMAS.values()
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    toxic_ids = range(0, 120, 4)
    rows = [
        (n, generate_text(n, 60) + " you idiot" * (n in toxic_ids), None, "abc"[n % 3])
        for n in range(120)
    ]
    long_text = generate_text(500, 40_000)
    rows += [
        (200, rows[1][1].upper(), None, "a"),
        rows[2],
        (201, None),
        (202, ""),
        (None, "no id"),
    ]
    rows += [(203, long_text), (204, f"{long_text} more")]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=[(n, int(n in toxic_ids)) for n in range(100)]
    )

    docs, stage_id_counts = (
        with_clashing_columns(queries.read_table(spark, data_dir, "documents")),
        [],
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))
        )
    non_toxic, exact_deduped, near_deduped, mixed = stage_id_counts
    assert Counter(row[0] for row in rows) - non_toxic == Counter(toxic_ids)
    assert non_toxic - exact_deduped == Counter([1, 2, 201])
    assert exact_deduped - near_deduped == Counter([204])
    assert mixed.keys() <= near_deduped.keys() and all(
        mixed[doc_id] == 2 for doc_id in near_deduped if doc_id in range(201)
    )
    assert_valid_packing(
        collect_sorted_rows(pack(spark, docs, data_dir), *CHUNK_COLUMNS),
        collect_sorted_rows(docs, "doc_id", "text"),
        1024,
    )


def make_stub_stage(name: str, calls: list[str], should_fail: bool = False) -> tuple:
    def append_stage_name(spark, docs, sf_dir):
        calls.append(name)
        return materialize(docs).selectExpr(
            "doc_id",
            f"if({should_fail}, raise_error('stop'), text || '{name}') AS text",
        )

    return name, append_stage_name


def test_run_leaves_only_final_output_in_scratch_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(name, []) for name in "abc"]
    )
    existing_paths = set(files.matching(spark, f"{get_scratch_dir(spark)}/*"))
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, write_tables(tmp_path, documents=[(1, "")]))
    ) == [(1, "abc")]
    assert (
        len(set(files.matching(spark, f"{get_scratch_dir(spark)}/*")) - existing_paths)
        == 1
    )
    assert (tmp_path / "documents.parquet").exists()


def test_failed_run_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, documents=[(1, "")])
    work_dir = str(tmp_path / "work")
    calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stub_stage(name, calls, name == "b") for name in "abc"],
    )
    with pytest.raises(Exception, match="stop"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, work_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(name, calls) for name in "abc"]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run_with_checkpoints(spark, data_dir, work_dir)
    ) == [(1, "abc")]
    assert calls == ["a", "b", "b", "c"]

    write_tables(tmp_path, documents=[(2, "other ")])
    assert collect_sorted_rows(
        corpus_pipeline.run_with_checkpoints(spark, data_dir, work_dir)
    ) == [(2, "other abc")]


def test_cli_writes_padded_sequences(spark, tmp_path):
    # The two equal-sized sources are sampled at rates of 2 and 1.
    texts = {"a": generate_text(1, 700), "b": generate_text(2, 700)}
    data_dir = write_tables(
        tmp_path,
        documents=[(ord(source), text, None, source) for source, text in texts.items()],
    )
    corpus_pipeline.main([data_dir, str(tmp_path / "sequences")])
    token_counts, padded_lengths = zip(
        *collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "sequences")), "tokens", "length(ids) / 4"
        )
    )
    assert sum(token_counts) == 2 * len(encode_text(texts["a"])) + len(
        encode_text(texts["b"])
    )
    assert set(padded_lengths) == {1024}
