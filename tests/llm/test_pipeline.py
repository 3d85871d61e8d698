from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import samples
from tillmark.llm.queries import read_table
from tillmark.sources.scratch import stage


def outputs(spark, docs, data_dir: str) -> list[list]:
    """Run the pipeline stages in order and collect the output rows of each."""
    input_dtypes, results = docs.dtypes, []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(stage_fn(spark, docs, data_dir))
        results.append(docs.collect())
    return results


@pytest.fixture(scope="module")
def clean_texts(spark, small_data) -> list[str]:
    labelled = read_table(spark, small_data, "documents").join(
        read_table(spark, small_data, "labels"), "doc_id"
    )
    texts = [
        row.text for row in labelled.filter("quality = 1 AND n_chars > 1500").collect()
    ]
    return [
        " ".join(reversed(text.replace("token", "").split()))
        for text in sorted(set(texts))
    ]


def test_each_stage_handles_injected_documents_among_edge_cases(
    spark, small_data, corpus, clean_texts
):
    benchmark_text = read_table(spark, small_data, "benchmark").first().text
    # The spam text and the credential are synthetic test data.
    injected = {
        1000: clean_texts[0],
        1001: "BUY!! NOW!! CHEAP!! " * 80,
        1002: clean_texts[0].replace(" ", "\n", 3),
        1003: f"{clean_texts[10]} {benchmark_text}",
        1004: f"{clean_texts[20]} password: hunter2hunter2",
    }
    rows = [
        *corpus,
        *injected.items(),
        *((i and -abs(i), text) for i, text in samples.edge_case_rows()),
    ]
    docs = samples.documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results = outputs(spark, docs, small_data)
    retained_ids = [
        sorted({row.doc_id for row in result} & set(injected)) for result in results
    ]
    assert retained_ids == [
        [1000, 1002, 1003, 1004],
        [1000, 1003, 1004],
        *[[1000, 1004]] * 3,
    ]

    texts = {row.doc_id: row.text for row in results[3]}
    assert texts[1000] == injected[1000] and texts[1004].endswith(
        " password: <redacted>"
    )
    assert all(
        row.n_chars == len(row.text) for row in results[3] if row.text is not None
    )
    first_chunk_counts = Counter(
        chunk.doc_id for chunk in results[4] if chunk.start == 0
    )
    assert first_chunk_counts == Counter(row.doc_id for row in results[3])


def test_empty_input_returns_no_rows(spark, small_data):
    assert outputs(spark, samples.documents(spark, []), small_data) == [[]] * 5


def test_end_to_end_run_packs_most_documents(spark, small_data, corpus):
    chunks = corpus_pipeline.run(spark, small_data).collect()
    assert 0.7 < len({chunk.doc_id for chunk in chunks}) / len(corpus) < 0.9
    assert all(len(chunk.token_ids) == 4 * chunk.length for chunk in chunks)
