from importlib.resources import files

from foldspar.llm.jobs import quality_verdicts
from foldspar.llm.line_frequency import QualityLimits, apply_quality_rules
from tests.helpers import assert_matches_sql, assert_same_rows, physical_plan
from tests.llm.texts import edge_case_documents, generate_text

QUALITY_VERDICTS_SQL = (
    files("foldspar.llm") / "sql" / "quality_verdicts.sql"
).read_text(encoding="utf-8")
DDL = "doc_id bigint, text string, source string"


def test_sample_documents_match_reference_sql_without_udfs(spark, medium_dir):
    result = quality_verdicts(spark, medium_dir)
    assert_matches_sql(result, medium_dir, QUALITY_VERDICTS_SQL)
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_case_texts_match_reference_sql(spark, table, tmp_path, large_plans):
    extra_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "#1 <b>\n\n \n#1 <b>\n#1 <b> \r\n--\n--",
    ]
    texts = [text for _, text in edge_case_documents()] + [*extra_texts, "x\n" * 90] * 8
    rows = [(n, text, [None, "a"][n % 2]) for n, text in enumerate(texts)]
    table(DDL, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        quality_verdicts(spark, str(tmp_path)), str(tmp_path), QUALITY_VERDICTS_SQL
    )


def test_boilerplate_is_counted_per_host_and_distinct_document(table):
    footer = generate_text(99, 70)
    rows = [
        (n, f"Page {n} of 30\n{generate_text(n, 100)}\n\n{footer}", "big")
        for n in range(4)
    ]
    rows += [(4, f"PAGE 7, of 1!\n{generate_text(4, 10)}\n{footer}", "big")]
    rows += [(5, f"{generate_text(5)}\n{footer}", "other")] * 5
    result = apply_quality_rules(table(DDL, rows)).select(
        "doc_id", "clean_text", "kept"
    )
    expected = [(n, f"{generate_text(n, 100)}\n", True) for n in range(4)] + [
        (4, generate_text(4, 10), False)
    ]
    assert_same_rows(result, expected + [(5, rows[-1][1], True)] * 5)


def test_max_line_documents_applies_regardless_of_max_line_share(table):
    rows = [
        (n, f"{generate_text(n)}\nmenu" if n < 3 else generate_text(n), "a")
        for n in range(10)
    ]
    limits = QualityLimits(max_line_documents=2, max_line_share=1.0)
    result = apply_quality_rules(table(DDL, rows), limits=limits).where(
        "n_removed_lines = 1"
    )
    assert sorted(row.doc_id for row in result.collect()) == [0, 1, 2]


def test_edge_case_ids_and_column_name_collisions(documents):
    docs = documents(edge_case_documents())
    result = apply_quality_rules(docs, host="host", carry=docs.columns)
    assert len(result.columns) == len(set(result.columns))
    expected = [
        (i, text, "x", len((text or "").split()) >= 50)
        for i, text in edge_case_documents()
    ]
    assert_same_rows(result.select("doc_id", "text", "row", "kept"), expected)


def test_empty_input(table):
    assert apply_quality_rules(table(DDL, [])).collect() == []
