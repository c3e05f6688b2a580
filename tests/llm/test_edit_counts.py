import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from foldspar.llm.edit_counts import apply_edits, index_tokens
from foldspar.llm.jobs import token_index
from foldspar.llm.tasks import stored
from tests.helpers import assert_same_rows
from tests.llm.texts import edge_case_documents, generate_text

EDITS_DDL = "doc_id bigint, step int, start int, end int, replacement string"


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_incremental_counts_match_full_encoding_after_random_edits(
    documents, table, tokenizer_path, vocabulary
):
    path = str(Path(tokenizer_path).with_name(vocabulary))
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(1)
    fragments = [
        "",
        "",
        " ",
        "  ",
        "\n\n",
        " ",
        "́",
        "'s",
        "x",
        "😀.",
        "42",
        generate_text(0, 40),
    ]
    texts = {n: generate_text(n, n) for n in range(120)}
    index = index_tokens(documents(texts.items()), path, leaf_chars=8)
    for _ in range(2):
        edits = []
        for doc_id in texts:
            for step in range(rng.randint(0, 25)):
                start = rng.randint(0, len(texts[doc_id]))
                end = start + rng.choice([0, 0, 1, 2, 9, 200])
                replacement = rng.choice(fragments)
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
                edits.append((doc_id, step, start, end, replacement))
        index = stored(apply_edits(index, table(EDITS_DDL, edits), path, leaf_chars=8))
        token_counts = map(
            len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
        )
        expected = zip(texts, texts.values(), token_counts)
        assert_same_rows(index.select("doc_id", "text", "n_tokens"), expected)


def test_reencodes_only_edited_leaves(documents, table, tokenizer_path):
    index = index_tokens(
        documents([(1, generate_text(1, 30_000)), (2, generate_text(2))]),
        tokenizer_path,
    )
    result = apply_edits(
        index, table(EDITS_DDL, [(1, 0, 70_000, 70_003, "new")]), tokenizer_path
    )
    encoded_chars = dict(result.select("doc_id", "encoded_chars").collect())
    assert 0 < encoded_chars[1] < 600 and encoded_chars[2] == 0


def test_edge_case_documents_and_edits(
    documents, table, tokenizer_path, encode, large_plans
):
    edits = [
        (1, 0, 5, 9, "was null"),
        (-11, None, -4, None, "zero "),
        (-11, 1, 99, 0, " three"),
        (-11, 1, 99, 0, " three"),
        (-11, 2, None, 3, "ignored"),
        (4, 0, 0, 10**6, None),
        (None, 0, 0, 5, "ignored"),
        (999, 0, 0, 5, "ignored"),
    ]
    edited_texts = {1: "was null", -11: "zero one two three", 4: ""}
    texts = [
        (doc_id, edited_texts.get(doc_id, text))
        for doc_id, text in edge_case_documents()
    ]
    index = index_tokens(documents(edge_case_documents()), tokenizer_path)
    result = apply_edits(index, table(EDITS_DDL, edits), tokenizer_path)
    expected = [(doc_id, text, len(encode(text))) for doc_id, text in texts]
    assert_same_rows(result.select("doc_id", "text", "n_tokens"), expected)


def test_empty_inputs(documents, table, tokenizer_path):
    index = index_tokens(documents([]), tokenizer_path)
    assert apply_edits(index, table(EDITS_DDL, []), tokenizer_path).collect() == []


def test_job_resumes_from_saved_index(spark, table, documents, encode, tmp_path):
    documents([(1, generate_text(1, 2000))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    index_path = str(tmp_path / "index")
    edits_path = str(tmp_path / "edits")
    token_index(spark, str(tmp_path)).write.parquet(index_path)
    ddl = "doc_id bigint, step int, start int, end int, replacement string"
    table(ddl, [(1, 0, 0, 0, "New words. ")]).write.parquet(edits_path)
    result = token_index(spark, "unread", edits_path, previous=index_path).first()
    assert result.n_tokens == len(encode("New words. " + generate_text(1, 2000)))
    assert result.encoded_chars < len(result.text) / 10
