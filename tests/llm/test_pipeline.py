"""Test the pipeline end to end on a synthetic corpus with a test case for every stage."""

import pytest

import corpus_pipeline
from shoptrail.cli import discover_jobs, main
from shoptrail.llm import jobs
from shoptrail.sources.scratch import materialize
from tests.llm.corpus import (
    corpus_table,
    make_document,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def source(spark, tmp_path) -> str:
    corpus_table(spark, "benchmark", [(1, generate_prose(500, 30))]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, documents, source):
    rows = [
        make_document(
            doc_id,
            generate_prose(doc_id, 600),
            source="web" if doc_id < 150 else "books",
        )
        for doc_id in range(100, 160)
    ]
    rows += [
        make_document(1, generate_prose(1, 600).replace(" ", "$$$ ")),
        make_document(200, generate_prose(100, 600) + " edit"),
    ]
    rows += [
        make_document(2, f"{generate_prose(2, 600)} {generate_prose(500, 30)}"),
        *make_edge_case_documents(),
    ]
    docs, removed = documents(rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input = docs
        docs = materialize(stage(spark, docs, source))
        assert (
            docs.dtypes == stage_input.dtypes and docs.exceptAll(stage_input).isEmpty()
        )
        removed[name] = collect_sorted_rows(
            stage_input.exceptAll(docs).select("doc_id", "source")
        )

    assert [doc_id for doc_id, _ in removed["quality_rules"]] == [1, *range(9000, 9010)]
    assert [doc_id for doc_id, _ in removed["simhash_near_dedup"]] == [200, 9102]
    assert [doc_id for doc_id, _ in removed["benchmark_decontamination"]] == [2]
    # The null source is the smallest, so all of its documents are sampled.
    assert {doc_source for _, doc_source in removed["source_mixing"]} == {
        "web",
        "books",
    }
    manifest = corpus_pipeline.write_token_files(spark, docs, source)
    assert collect_sorted_rows(manifest.select("doc_id")) == collect_sorted_rows(
        docs.select("doc_id")
    )


def test_empty_corpus_produces_empty_manifest(spark, documents, source):
    documents([]).write.parquet(f"{source}/documents.parquet")
    manifest = corpus_pipeline.run(spark, source)
    assert (
        manifest.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and manifest.isEmpty()
    )


def test_cli_forwards_operator_options(spark, documents, source, capsys):
    documents([make_document(7, generate_prose(500, 20))]).write.parquet(
        f"{source}/documents.parquet"
    )
    main(["benchmark_leaks", source, "--threshold", "0.5"], discover_jobs(jobs))
    assert "true" in capsys.readouterr().out
