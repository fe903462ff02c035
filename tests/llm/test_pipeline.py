from pyspark.sql.functions import col, length

import corpus_pipeline
from claimstar.llm import jobs
from claimstar.llm.corpus import BENCHMARK, DOCUMENTS
from claimstar.sources.scratch import materialize
from claimstar.sources.tables import create_arrow_dataframe, read_table, table_path
from tests.llm.corpora import (
    encode_with_reference,
    load_reference_tokenizer,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = prose(30, 20)


def write_corpus(spark, folder, rows):
    docs = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    for table, table_rows in ((DOCUMENTS, docs), (BENCHMARK, [(1, BENCHMARK_ITEM)])):
        create_arrow_dataframe(spark, table_rows, table.schema).write.parquet(
            table_path(str(folder), table)
        )
    return str(folder)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    clean = [row for row in dict.fromkeys(make_edge_case_documents()) if row[1]]
    # The email address is synthetic.
    with_pii = (13, f"{prose(80, 13)} someone@example.org")
    low_quality = (10, "%%% ".join(prose(90, 10).split()))
    near_duplicate = (11, f"{clean[1][1]} again")
    contaminated = (12, f"{prose(80, 12)} {BENCHMARK_ITEM}")
    folder = write_corpus(
        spark,
        tmp_path,
        [
            *make_edge_case_documents(),
            low_quality,
            near_duplicate,
            contaminated,
            with_pii,
        ],
    )
    redacted = [*clean, (13, f"{prose(80, 13)} [EMAIL]")]
    expected = [
        [*clean, clean[1], near_duplicate, contaminated, with_pii],
        [*clean, contaminated, with_pii],
        [*clean, with_pii],
        redacted,
    ]

    input_docs = docs = with_conflicting_columns(read_table(spark, folder, DOCUMENTS))
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == input_docs.dtypes
        assert_same_rows(docs.select("doc_id", "text").collect(), rows)
    assert docs.where(col("n_chars") != length("text")).isEmpty()

    tokenizer = load_reference_tokenizer(jobs.TRAINING_TOKENIZER)
    encoded = (
        corpus_pipeline.tokenize(spark, docs, folder).select("doc_id", "ids").collect()
    )
    assert_same_rows(
        encoded,
        [(doc_id, encode_with_reference(tokenizer, text)) for doc_id, text in redacted],
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_pipeline_retains_most_sample_documents(spark, small_tables):
    rows = corpus_pipeline.run(spark, small_tables).collect()
    assert 0.5 < len(rows) / read_table(spark, small_tables, DOCUMENTS).count() < 0.9
    assert all(
        row.n_tokens == len(row.ids) == len(row.decoded.split(" ")) for row in rows
    )
