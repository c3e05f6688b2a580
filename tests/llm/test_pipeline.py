import shutil
from pathlib import Path

import pytest

import corpus_pipeline
from foldspar.llm.tasks import stored
from foldspar.runtime import scratch_path
from tests.helpers import read_frame
from tests.llm.test_sanitisation import reference_sanitised_texts
from tests.llm.texts import edge_case_documents, generate_text


def test_each_stage_processes_previous_stage_output(spark, medium_dir, documents):
    labelled_docs = read_frame(medium_dir, "documents").merge(
        read_frame(medium_dir, "labels")
    )
    benchmark_item = read_frame(medium_dir, "benchmark").text[0]
    injected_rows = [
        (100, " ".join(labelled_docs[labelled_docs.toxic == 1].text)),
        (101, f"{generate_text(101)} {benchmark_item} {generate_text(102)}"),
        # The email address is synthetic.
        (102, f"{generate_text(103)} ann@example.org"),
    ]
    docs = documents(edge_case_documents() + injected_rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    dropped_ids, schema = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs, medium_dir))
        assert output_df.dtypes == schema
        dropped_ids.append(
            sorted(
                n
                for (n,) in docs[["doc_id"]].exceptAll(output_df[["doc_id"]]).collect()
            )
        )
        unmasked_df, docs = docs, output_df
    assert dropped_ids == [[100], [2, 3, 4, 10], [101], []]
    ids, texts = zip(*unmasked_df.select("doc_id", "text").collect())
    masked_text = dict(zip(ids, reference_sanitised_texts(texts)))[102]
    assert masked_text.endswith(" [EMAIL]")
    assert docs.filter("doc_id = 102").select("text", "n_chars").first() == (
        masked_text,
        len(masked_text),
    )
    packed_df = corpus_pipeline.pack(spark, docs, medium_dir)
    assert packed_df.filter("piece = 0").count() == docs.count()


def test_drops_all_toxic_documents_with_imbalanced_labels(spark, tmp_path):
    # The toxic terms are synthetic. Each appears in eight documents.
    text_expr = "concat(id, if(id < 1600, concat(' z', md5(string(id % 200))), ' fine')) AS text"
    docs = spark.range(0, 160_000, 1, 4).selectExpr("id AS doc_id", text_expr)
    labels = docs.selectExpr("doc_id", "int(doc_id < 1600) AS toxic")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    result = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert result.selectExpr("min(doc_id)", "count(*)").first() == (1600, 158_400)


@pytest.mark.parametrize("rows", [0, 200])
def test_pipeline_end_to_end(spark, small_dir, tmp_path, rows):
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scratch_dir = Path(scratch_path(spark)).parent
    tables_before = set(scratch_dir.glob("*/"))
    packed_doc_count = (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count()
    )
    assert 0.7 * rows <= packed_doc_count <= 0.95 * rows
    assert len(set(scratch_dir.glob("*/")) - tables_before) == len(
        corpus_pipeline.STAGES
    )
