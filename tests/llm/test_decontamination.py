import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldspar.llm.decontamination import (
    MatchRules,
    common_subsequence_length,
    find_contamination,
)
from foldspar.llm.jobs import contaminated_documents
from foldspar.llm.latent import (
    SvdSettings,
    count_passage_frequencies,
    split_passages,
    fit_latent_space,
)
from foldspar.llm.words import Words
from tests.helpers import assert_same_rows, read_frame, frame_to_rows
from tests.llm.texts import edge_case_documents, generate_text, sample_documents

ITEMS_DDL = "item_id bigint, text string"


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row = row.copy()
        for n, candidate in enumerate(right):
            row[n + 1] = (
                prev_row[n] + 1 if word == candidate else max(row[n], prev_row[n + 1])
            )
    return row[-1]


def find_contaminated_pairs(docs, benchmark, **options):
    rows = find_contamination(docs, benchmark, **options).collect()
    assert all(row.contaminated == bool(row.matches) for row in rows)
    return {(row.doc_id, match.item_id) for row in rows for match in row.matches}


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_reference(left, right):
    assert common_subsequence_length(left, right) == reference_lcs_length(left, right)


def test_randomised_svd_approximates_exact_svd(documents):
    texts = [
        generate_text(n % 7, 20) + " " + generate_text(100 + n, 10) for n in range(200)
    ]
    words = Words.of(pa.array(texts))
    (passages,) = split_passages(words.hashes(), words.bounds, 32)
    corpus = documents(list(enumerate(texts))).select("text")
    svd_settings = SvdSettings(rank=7, power_iterations=2)
    space = fit_latent_space(
        corpus, count_passage_frequencies(corpus), passages.terms, svd_settings
    )

    matrix = np.zeros((len(texts), space.weights.width))
    weights = space.weights
    for row, terms in zip(matrix, passages.terms):
        np.add.at(row, weights.columns[terms], weights.idf[terms])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_svd = np.linalg.svd(np.vstack([matrix, matrix]), full_matrices=False)
    assert np.allclose(space.singular_values, exact_svd.S[:7], rtol=1e-3)
    norms = np.linalg.norm(space.project(passages.terms), axis=1)
    assert np.allclose(
        norms, np.linalg.norm(matrix @ exact_svd.Vh[:7].T, axis=1), atol=0.01
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    text_expr = "if(id < 20, concat('rare', id), concat('usual', id % 5)) AS text"
    corpus = spark.range(0, 200_020, 1, 2).selectExpr(text_expr)
    words = Words.of(pa.array(["asked"]))
    (query,) = split_passages(words.hashes(), words.bounds, 32)
    space = fit_latent_space(corpus, count_passage_frequencies(corpus), query.terms)
    assert np.allclose(
        space.singular_values**2, [200_020] + [40_000] * 5 + [1] * 20, rtol=0.02
    )


def test_detects_contamination_in_sample_documents(spark, medium_dir):
    def normalise(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        (n, normalise(text))
        for n, text in frame_to_rows(read_frame(medium_dir, "benchmark"))
    ]
    texts = [(doc_id, normalise(text)) for doc_id, text in sample_documents(medium_dir)]
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for _, item in items)
    }
    result = contaminated_documents(spark, medium_dir).filter("contaminated").collect()
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in result}
    for row in result:
        item_words = dict(items)[int(row.item_ids.split(",")[0])].split()
        assert reference_lcs_length(
            item_words, dict(texts)[row.doc_id].split()
        ) > 0.9 * len(item_words)


def test_paraphrase_recall_on_large_benchmark(documents, table):
    rng = random.Random(1)
    items = [generate_text(-n, rng.randint(15, 150)) for n in range(1, 1001)]

    def paraphrase(item):
        return " ".join(
            word if n % 6 else "other" for n, word in enumerate(item.split(), 1)
        )

    rows = [
        (
            n,
            f"{generate_text(2000 + n, n)} {paraphrase(items[n])} {generate_text(3000 + n)}",
        )
        for n in range(200)
    ]
    rows += [(n, generate_text(4000 + n, 400)) for n in range(200, 600)]
    pairs = find_contaminated_pairs(documents(rows), table(ITEMS_DDL, enumerate(items)))
    assert pairs <= {(n, n) for n in range(200)}
    assert len(pairs) >= 0.95 * 200


def test_detects_items_with_rarest_words_replaced(medium_dir, documents, table):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    rows = sample_documents(medium_dir)
    expected = set()
    items = frame_to_rows(read_frame(medium_dir, "benchmark"))
    word_counts = Counter(word for _, text in rows for word in tokenize(text))
    for item_id, text in items:
        words = tokenize(text)
        indices_by_freq = sorted(
            range(len(words) - 3), key=lambda n: word_counts[words[n]]
        )
        # Synthetic paraphrases. The last variant also corrupts the answer.
        variants = [
            indices_by_freq[: int(fraction * len(words))]
            for fraction in (1 / 3, 0.4, 0.5)
        ]
        for replaced_indices in [
            *variants,
            [*indices_by_freq[: len(words) // 4 - 1], len(words) - 2],
        ]:
            paraphrase = [
                "other" if n in replaced_indices else word
                for n, word in enumerate(words)
            ]
            min_overlap = 0.5 if paraphrase[-3:] == words[-3:] else 0.75
            assert reference_lcs_length(words, paraphrase) >= min_overlap * len(words)
            doc_id = -1 - len(expected)
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            generate_text(doc_id, len(expected)),
                            *paraphrase,
                            generate_text(0),
                        ]
                    ),
                )
            )
            expected.add((doc_id, item_id))
    pairs = find_contaminated_pairs(documents(rows), table(ITEMS_DDL, items))
    assert {pair for pair in pairs if pair[0] < 0} == expected


def test_min_cosine_threshold_does_not_affect_matches(documents, table):
    rng = random.Random(2)
    items = [
        generate_text(n, size)
        for n, size in enumerate([1, 2, 5, 12, 20, 40, 64, 70, 150], 1)
    ]

    def perturb(item):
        # Add synthetic noise by randomly truncating the item and replacing words.
        words = item.split()
        replace_prob = rng.uniform(0, 0.6)
        excerpt = words[rng.choice([0, len(words) // 3]) : rng.choice([None, -2])]
        return " ".join(
            "other" if rng.random() < replace_prob else word for word in excerpt
        )

    texts = [
        f"{generate_text(n, n % 50)} {perturb(items[n % 9])} {generate_text(n, n % 7)}"
        for n in range(400)
    ]
    docs = documents(enumerate(texts))
    benchmark = table(ITEMS_DDL, enumerate(items))
    unfiltered_pairs = find_contaminated_pairs(
        docs, benchmark, rules=MatchRules(min_cosine=-np.inf)
    )
    assert {item_id for _, item_id in unfiltered_pairs} == set(range(9))
    assert (
        find_contaminated_pairs(docs, benchmark, rules=MatchRules(min_cosine=np.inf))
        == unfiltered_pairs
    )


def test_detects_partial_copies(documents, table):
    short_item = generate_text(1, 59).split()
    long_item = generate_text(2, 400).split()
    # The word substitutions are synthetic.
    edited = [word if n % 8 else "other" for n, word in enumerate(long_item[100:210])]
    copies = [
        short_item[:44],
        short_item[20:33],
        long_item[:290],
        edited,
        short_item[20:32],
        long_item[:60][::-1],
    ]
    rows = [
        (n, " ".join([generate_text(10 + n), *words, generate_text(20 + n)]))
        for n, words in enumerate(copies)
    ]
    rows += [(n, generate_text(n)) for n in range(100, 200)]
    benchmark = table(ITEMS_DDL, [(1, " ".join(short_item)), (2, " ".join(long_item))])
    assert find_contaminated_pairs(documents(rows), benchmark) == {
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    }


def test_loose_paraphrase_matches_only_when_answer_is_present(documents, table):
    question = "Which river flows through the old town of Quibbleton before it reaches the sea?"
    paraphrase = "Name the river that flows through Quibbleton shortly before it reaches open water."
    reversed_question = " ".join(reversed(question.split()))
    texts = [
        f"{paraphrase} It is the Wend.",
        paraphrase,
        question.upper(),
        f"{reversed_question} The Wend.",
    ]
    rows = [
        (n, f"{generate_text(n)} {text} {generate_text(9 + n)}")
        for n, text in enumerate(texts)
    ]
    rows += [(n, generate_text(n)) for n in range(20, 120)]
    benchmark = table(f"{ITEMS_DDL}, answer string", [(7, question, "the Wend")])
    assert find_contaminated_pairs(documents(rows), benchmark) == {(0, 7), (2, 7)}


def test_edge_case_documents_with_chunked_benchmark(documents, table, large_plans):
    long_doc_excerpt = " ".join(generate_text(7, 30_000).split()[29_000:29_030])
    items = [
        (1, generate_text(4, 30)),
        (1, generate_text(4, 30)),
        (None, generate_text(5)),
        (3, long_doc_excerpt),
    ]
    items += [(4, None), (5, " ... ")]
    docs = documents(edge_case_documents())
    result = find_contamination(
        docs, table(ITEMS_DDL, items), carry=docs.columns, part_bytes=400
    )
    item_ids_by_text = {
        generate_text(4): [1],
        generate_text(5): [None],
        generate_text(7, 30_000): [3],
    }
    expected = [
        (doc_id, text, item_ids_by_text.get(text, []))
        for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(result.select("doc_id", "text", "matches.item_id"), expected)


def test_empty_inputs(documents, table):
    assert (
        find_contamination(
            documents([]), table(ITEMS_DDL, [(1, generate_text(1))])
        ).collect()
        == []
    )
    assert (
        find_contaminated_pairs(
            documents([(1, generate_text(1))]), table(ITEMS_DDL, [])
        )
        == set()
    )
