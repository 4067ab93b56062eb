"""End-to-end pipeline tests and checks common to all corpus queries."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from farelens.llm import queries
from farelens.llm.token_batches import resolve_tokenizer_path
from farelens.sources.workspace import materialize_to_parquet
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_colliding_columns,
)
from tests.support import get_physical_plan

NATIVE_QUERIES = [
    queries.quality_verdicts,
    queries.shared_line_report,
    queries.pseudonymous_documents,
    queries.url_verdicts,
]
SHUFFLE_FREE_QUERIES = [
    queries.sentence_piece_ids,
    queries.secret_report,
    queries.page_texts,
]
OTHER_QUERIES = [
    queries.packing_layout,
    queries.nearest_embeddings,
    queries.near_duplicate_classes,
]


@pytest.fixture(scope="module")
def empty_corpus(data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), corpus_dir / name
        )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # Synthetic low-quality text, PII and near-duplicates that match only after the footer is removed.
    footer = generate_text(48, 0)
    email = "jo.doe7@mail.example.org"
    texts = {
        1: f"{generate_text(99, 1)}\n{footer}",
        2: f"{generate_text(99, 1)} again",
        3: f"{generate_text(99, 3)} {email}\n{footer}",
        4: f"{generate_text(4000, 4)}\n{footer}",
        5: f"{generate_text(200, 5).replace(' ', '### ')}\n{footer}",
        6: None,
    }
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())

    def get_token_ids(doc_id):
        return np.frombuffer(
            b"".join(c.ids for c in chunks if c.doc_id == doc_id), "<u4"
        ).tolist()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    assert {chunk.doc_id for chunk in chunks} == {1, 3, 4}
    assert get_token_ids(1) == [*tokenizer.encode(generate_text(99, 1)).ids, 1]
    assert get_token_ids(4) == [*tokenizer.encode(texts[4]).ids, 1]
    pseudonymized = (
        tokenizer.decode(get_token_ids(3)[:-1]).replace("</w>", "").replace(" ", "")
    )
    assert (
        re.search(r"@\w{4}\.\w{7}\.org$", pseudonymized) and email not in pseudonymized
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    rows = [
        *make_edge_case_rows(5000),
        *((n, f"Mary Doe\n{generate_text(60, 1)}") for n in (10, 11, 12)),
    ]
    docs_df = add_colliding_columns(documents(spark, rows)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    result_df = materialize_to_parquet(
        stage(spark, docs_df.coalesce(2), "unused"), name
    )
    expected_counts = {"quality_rules": 8, "near_duplicates": 9}
    if stage is corpus_pipeline.pack:
        assert result_df.where("piece = 0").count() == len(rows)
    else:
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.count() == expected_counts.get(name, len(rows))
        )
        assert result_df.where("NOT n_chars <=> length(text)").isEmpty()


@pytest.mark.parametrize(
    "query",
    [*NATIVE_QUERIES, *SHUFFLE_FREE_QUERIES, *OTHER_QUERIES, corpus_pipeline.run],
)
def test_empty_input_returns_no_rows_with_efficient_plans(
    spark, empty_corpus, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = query(spark, empty_corpus)
    plans.append(get_physical_plan(result_df))
    operators = " ".join(re.findall(r"^\(\d+\) (.+)", "\n".join(plans), re.MULTILINE))

    assert result_df.collect() == [] and not re.search(
        "Cartesian|NestedLoop", operators
    )
    assert query not in NATIVE_QUERIES or not re.search(
        "Python|Pandas|Arrow", operators
    )
    assert query not in SHUFFLE_FREE_QUERIES or "Exchange" not in operators
