"""End-to-end tests for the corpus pipeline. The toxic terms used here are made-up words."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from strainline.llm.corpus import load
from tests.llm.building import make_edge_case_rows, generate_text, make_documents_table

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def write_corpus(directory, rows: list[tuple], labels: list[dict]) -> str:
    pq.write_table(make_documents_table(rows), directory / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), directory / "labels.parquet"
    )
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, generate_text(n, 80), "aa", ("web", "news")[n % 2]) for n in range(100)
    ]
    toxic = [
        (n, f"{generate_text(n, 80)} zonk grubnik zonk", "aa", "web")
        for n in range(100, 130)
    ]
    duplicates = [
        (200, clean[0][1], "aa", "web"),
        (201, clean[1][1].upper(), "aa", "web"),
    ]
    labels = [{"doc_id": n, "toxic": int(n >= 100)} for n in range(20, 125)]
    warehouse = write_corpus(
        tmp_path, [*clean, *toxic, *duplicates, *make_edge_case_rows()], labels
    )

    docs = load(spark, warehouse, "documents")
    ids_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, warehouse).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = pq.read_table(tmp_path / name)["doc_id"].to_pylist()

    assert set(ids_by_stage["toxicity"]) == {
        row[0] for row in clean + duplicates + make_edge_case_rows()
    }
    assert set(ids_by_stage["toxicity"]) - set(ids_by_stage["exact_dedup"]) == {0, 9001}
    assert set(ids_by_stage["exact_dedup"]) - set(
        ids_by_stage["simhash_near_dedup"]
    ) == {201, 9003}
    assert ids_by_stage["simhash_near_dedup"].count(9006) == 1
    assert set(ids_by_stage["mix_sources"]) <= set(ids_by_stage["simhash_near_dedup"])
    assert ids_by_stage["mix_sources"].count(1) in (2, 3)
    assert sorted(ids_by_stage["bpe"], key=str) == sorted(
        ids_by_stage["mix_sources"], key=str
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert (
        encoded_df.columns == ["doc_id", "token_ids", "decoded", "n_tokens"]
        and encoded_df.isEmpty()
    )
