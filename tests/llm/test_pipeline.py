"""End-to-end pipeline tests on the sample corpus with injected synthetic documents."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from guildhall.storage.scratch import materialize


def write_input_folder(tmp_path, sample_dir, docs):
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(sample_dir / "benchmark.parquet"), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.001"
    sample_docs = pq.read_table(sample_dir / "documents.parquet")
    english_texts = [
        row["text"] for row in sample_docs.to_pylist() if row["lang"] == "en"
    ]
    words = [word for word in " ".join(english_texts).split() if word.isalpha()][::-3]
    unique_texts = [
        " ".join(words[start : start + 200]) for start in range(0, 2000, 200)
    ]
    footer = " ".join(words[2000:2020])
    benchmark_text = pq.read_table(sample_dir / "benchmark.parquet")["text"][0].as_py()
    injected_texts = {
        1000: "Совсем другой язык, которого нет среди изученных. " * 9,
        1001: None,
        1002: unique_texts[0],
        1003: unique_texts[0] + " and the end",
        1004: f"{unique_texts[1]} {benchmark_text} {unique_texts[2]}",
        **{1005 + i: f"{unique_texts[3 + i]}\n{footer}" for i in range(5)},
    }
    injected_docs = pa.Table.from_pylist(
        [{"doc_id": n, "text": text} for n, text in injected_texts.items()],
        sample_docs.schema,
    )
    input_dir = write_input_folder(
        tmp_path, sample_dir, pa.concat_tables([sample_docs, injected_docs])
    )

    docs_df = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    dropped_ids = [
        sorted(injected_texts.keys() - texts.keys()) for texts in stage_outputs
    ]
    assert dropped_ids == [
        [1000, 1001],
        [1000, 1001],
        [1000, 1001, 1003],
        [1000, 1001, 1003, 1004],
    ]
    assert [stage_outputs[-1][doc_id] for doc_id in range(1005, 1010)] == [
        *unique_texts[3:7],
        injected_texts[1009],
    ]
    assert len(stage_outputs[0]) >= len(sample_docs) + 6 and len(
        stage_outputs[-1]
    ) > 0.75 * len(sample_docs)

    _, pack = corpus_pipeline.STAGES[-1]
    assert {
        chunk.doc_id for chunk in pack(spark, docs_df, input_dir).collect()
    } == stage_outputs[-1].keys()


def test_empty_corpus_produces_no_chunks(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.001"
    input_dir = write_input_folder(
        tmp_path, sample_dir, pq.read_table(sample_dir / "documents.parquet")[:0]
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
