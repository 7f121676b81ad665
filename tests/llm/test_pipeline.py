from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, sorted_rows

CLEAN = range(400)
JUNK = range(400, 460)
COPIES = range(460, 480)
LEAKS = range(480, 490)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with low-quality, duplicate and contaminated documents at known
    IDs, and return its directory. Every second document is labelled."""
    rng = Random(1)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 25)
    languages = rng.choices(["en", "de", "fr", "es"], [7, 1, 1, 1], k=len(CLEAN))
    rows = [
        (doc_id, generate_text(rng, rng.randint(60, 200), lang), lang)
        for doc_id, lang in zip(CLEAN, languages)
    ]
    rows += [
        (doc_id, generate_text(rng, 80).replace(" ", "$$$ "), "en") for doc_id in JUNK
    ]
    rows += [
        (doc_id, text.replace(" ", "\n", 1), lang)
        for doc_id, (_, text, lang) in zip(COPIES, rows)
    ]
    rows += [
        (
            doc_id,
            f"{generate_text(rng, 60)} {benchmark_text} {generate_text(rng, 40)}",
            "en",
        )
        for doc_id in LEAKS
    ]
    labels = [(doc_id, int(doc_id not in JUNK), 0) for doc_id, _, _ in rows[::2]]
    tables = {
        "documents": documents(spark, [(*row, "web", len(row[1])) for row in rows]),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, dropped_ids = collect_by_id(docs), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        after = collect_by_id(docs)
        assert docs.columns == DOCUMENT_SCHEMA.names and all(
            before[doc_id] == after[doc_id] for doc_id in after
        )
        dropped_ids.append(before.keys() - after.keys())
        before = after
    assert dropped_ids[:3] == [set(JUNK), set(COPIES), set(LEAKS)]
    token_counts = [(row["lang"], len(row["text"].split())) for row in before.values()]
    english_tokens = sum(count for lang, count in token_counts if lang == "en")
    assert english_tokens / sum(count for _, count in token_counts) == pytest.approx(
        0.5, abs=0.08
    )

    output_rows = sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "start", "n_tokens"
    )
    assert [doc_id for doc_id, _, _ in output_rows] == sorted(before)
    assert all(
        row[1] + row[2] == next_row[1]
        for row, next_row in zip(output_rows, output_rows[1:])
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rng = Random(2)
    duplicate_row = (1003, generate_text(rng, 90), "en", "web", 5)
    rows = [
        (None, "no id"),
        (1001, None),
        duplicate_row,
        duplicate_row,
        (1004, generate_text(rng, 150_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "keep component_id contaminated copies row count"
    )
    result = stage(spark, docs, folder)
    if stage is corpus_pipeline.write_token_ids:
        assert sorted_rows(result, "doc_id") == [
            (None,),
            (1001,),
            (1003,),
            (1003,),
            (1004,),
        ]
    else:
        assert result.columns == docs.columns
        assert sorted_rows(result, "doc_id") == [(1001,), (1003,), (1004,)]
    assert collect_rows(stage(spark, documents(spark, []), folder)) == []
