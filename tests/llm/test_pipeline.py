"""Test the corpus pipeline stage by stage on a synthetic corpus with one case per stage."""

from functools import partial
from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.texts import documents, labels, make_edge_case_rows, generate_text, table
from tierfill.llm.steps import run_stages, materialize_to_scratch


def write_corpus(spark, data_dir, doc_rows, label_rows, benchmark_rows):
    documents(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, label_rows, "toxic").write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = table(spark, benchmark_rows, item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(8)
    texts = {i: generate_text(rng, 80) for i in range(200)}
    # Use a made-up word as the toxic term.
    texts |= {i: texts[i] + " grumblefart" for i in range(40)}
    texts |= {i: texts[i] + "\nHome | About" for i in range(40, 60)}
    texts[60] = texts[59].removesuffix("\nHome | About")
    benchmark_text = " ".join(texts[70].split()[20:50])
    rows = [
        (i, text, "site", "en") for i, text in texts.items()
    ] + make_edge_case_rows()
    label_rows = [(i, int(i < 40)) for i in texts]
    data_dir = write_corpus(spark, tmp_path, rows, label_rows, [(1, benchmark_text)])

    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize_to_scratch(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(dropped_df)]
        )
    assert dropped_ids_by_stage == [
        list(range(40)),
        [],
        [None, 60, 9002, 9003, 9005],
        [70],
    ]
    assert docs_df.filter("text LIKE '%About%' OR n_chars <> length(text)").isEmpty()
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_keeps_one_intact_copy_when_duplicates_are_ten_percent_of_source(spark):
    rng = Random(9)
    article = "\n".join(generate_text(rng, 20) for _ in range(4))
    texts = [article] * 20 + [generate_text(rng, 60) for _ in range(180)]
    docs_df = documents(
        spark,
        [(doc_id, f"{text}\nHome | Help", "site") for doc_id, text in enumerate(texts)],
    )
    stages = (
        partial(stage, spark, sf_dir="") for _, stage in corpus_pipeline.STAGES[1:3]
    )
    assert collect_sorted_rows(run_stages(docs_df, stages), "text") == sorted(
        zip(set(texts))
    )


def test_missing_vocabulary_raises_before_any_stage_runs(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "no-such-folder")


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
