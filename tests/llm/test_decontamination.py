import math
import random
import re
from collections import Counter

import pytest

from formcheck.llm.decontamination import (
    as_completion_items,
    benchmark_contamination,
    find_leaks,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def normalize_text(text):
    return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "


def split_question(words):
    """Yield each chunk of a question with the minimum normalized score needed to retrieve it."""
    n_long_chunks = math.ceil(len(words) / 48)
    for n in range(n_long_chunks):
        yield words[
            len(words) * n // n_long_chunks : len(words) * (n + 1) // n_long_chunks
        ], 0.5
    for start in range(0, len(words) - 6 if len(words) >= 13 else 0, 7):
        yield words[start : start + 7], 1


def brute_force_bm25(rows, items):
    """Return the best score per document and retrieved item (144-word passages, stride 96)."""
    chunks = [
        (item_id, Counter(words), min_score)
        for item_id, question, _ in items
        for words, min_score in split_question(question.split())
    ]
    doc_freq = Counter(term for _, term_counts, _ in chunks for term in term_counts)
    mean_length = sum(term_counts.total() for _, term_counts, _ in chunks) / len(chunks)
    passages = [
        (doc_id, set(text.split()[n : n + 144]))
        for doc_id, text in rows
        for n in range(0, len(text.split()), 96)
    ]
    best_scores = {}
    for item_id, term_counts, min_score in chunks:
        length_norm = 1.2 * (0.25 + 0.75 * term_counts.total() / mean_length)
        weights = {
            term: math.log((len(chunks) + 1) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in term_counts.items()
        }
        for doc_id, passage in passages:
            score = sum(w for term, w in weights.items() if term in passage) / sum(
                weights.values()
            )
            if score >= min_score:
                best_scores[doc_id, item_id] = max(
                    score, best_scores.get((doc_id, item_id), 0)
                )
    return best_scores


@pytest.mark.parametrize("shard_words", [10**6, 1200])
def test_retrieval_matches_brute_force_bm25(spark, shard_words):
    rng = random.Random(1)

    def make_text(n_words):
        return " ".join(f"w{int(600 ** rng.random())}" for _ in range(n_words))

    items = [(n, make_text(rng.randrange(4, 30)), None) for n in range(70)]
    items += [(n, make_text(n), None) for n in (71, 96, 97, 150)]
    rows = [(n, make_text(rng.randrange(1, 400))) for n in range(80)]
    rows += [
        (-n, f"{make_text(90)} {question[40:200]} {make_text(9)}")
        for n, question, _ in items[-9:]
    ]
    expected = brute_force_bm25(rows, items)
    items_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result = find_leaks(
        make_documents(spark, rows), items_df, min_overlap=0, shard_words=shard_words
    )
    actual = {
        (r.doc_id, leak.item_id): leak.score
        for r in result.collect()
        for leak in r.leaks
    }
    assert 100 < len(expected) < 2000
    assert actual == pytest.approx(expected)


def test_sample_leaks_match_substring_search(spark, sample_dir):
    items = [
        (n, normalize_text(text))
        for n, text in sample_rows(sample_dir, "benchmark", "item_id", "text")
    ]
    texts = [
        (n, normalize_text(text))
        for n, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = {
        doc_id: ",".join(str(n) for n, item in items if item in text)
        for doc_id, text in texts
    }
    result = benchmark_contamination(spark, sample_dir).collect()
    assert {row.doc_id: row.leaked_items for row in result} == expected
    assert (
        sum(row.contaminated for row in result) == sum(map(bool, expected.values())) > 0
    )


def test_hits_are_verified_by_question_and_answer_overlap(spark):
    question = random_text(1, 30)
    answer = random_text(2, 10)
    long_question = random_text(3, 700)
    edited = question.replace(question.split()[12], "other")
    texts = {
        "shouted": f"{random_text(4, 90)} {question.upper()}?\nAnswer: {answer.replace(' ', '!! ')}",
        "edited": f"{edited} {random_text(5, 500)} {answer}",
        "question alone": question,
        "long item": f"{random_text(6, 50)} {long_question}",
        "answer alone": answer,
        "same words in another order": " ".join(sorted(f"{question} {answer}".split())),
    }
    items = spark.createDataFrame(
        [(1, question, answer), (2, long_question, None)], ITEMS_SCHEMA
    )
    result = find_leaks(
        make_documents(spark, list(enumerate(texts.values()))), items
    ).collect()
    assert [[(leak.item_id, *leak[2:]) for leak in row.leaks] for row in result] == [
        [(1, 1.0, 1.0)],
        [(1, 29 / 30, 1.0)],
        [(1, 1.0, 0.0)],
        [(2, 1.0, None)],
        [],
        [],
    ]


@pytest.mark.parametrize("shard_words", [10**6, 40])
def test_detects_items_truncated_at_either_end(spark, shard_words):
    words = random_text(1, 59).split()
    excerpts = [
        (words[:35], [1]),
        (words[-36:], [1]),
        (words[8:40], [1]),
        # These two excerpts cross the boundary between the question and the answer.
        (words[37:50], [1]),
        (words[38:50] + words[::-1], []),
    ]
    texts = [
        " ".join([random_text(2, 80), *excerpt, random_text(3, 80)])
        for excerpt, _ in excerpts
    ]
    benchmark = spark.createDataFrame(
        [(1, " ".join(words))], "item_id long, text string"
    )
    items = as_completion_items(benchmark)
    result = find_leaks(
        make_documents(spark, list(enumerate(texts))), items, shard_words=shard_words
    )
    actual = [[leak.item_id for leak in row.leaks] for row in sorted(result.collect())]
    assert actual == [leaked_ids for _, leaked_ids in excerpts]


def test_handles_questions_without_answers_and_unsegmented_scripts(spark):
    chinese = "下列哪一种动物是哺乳动物，并且生活在海洋里？"
    items = [
        (1, random_text(1, 15), random_text(2, 30)),
        (2, chinese, "鲸鱼"),
        (3, "Why not?", random_text(3, 12)),
    ]
    expected_by_text = {
        f"{random_text(4, 200)} {random_text(1, 15)} {random_text(5, 200)}": [1],
        f"今天的问题{chinese}请大家想一想": [2],
        "海洋里生活着很多种动物": [],
        f"why not {random_text(6, 30)}": [],
        f"why not {random_text(3, 9)}": [3],
    }
    documents = make_documents(spark, list(enumerate(expected_by_text)))
    result = find_leaks(documents, spark.createDataFrame(items, ITEMS_SCHEMA)).collect()
    assert {
        row.text: [leak.item_id for leak in row.leaks] for row in result
    } == expected_by_text


def test_recall_on_partial_and_edited_quotes_in_real_prose(spark, sample_dir):
    rng = random.Random(2)
    base_docs = [
        text.split()[:300] for (text,) in sample_rows(sample_dir, "documents", "text")
    ]
    rows = []
    for item_id, text in sample_rows(sample_dir, "benchmark", "item_id", "text"):
        words = normalize_text(text).split()
        start = rng.randrange(max(1, len(words) - 12))
        edited = list(words)
        for index in rng.sample(range(len(words)), len(words) // 10):
            edited[index] = rng.choice(["", "other", f"{words[index]} more"])
        for kind, quote in (("partial", words[start : start + 13]), ("edited", edited)):
            base_doc = rng.choice(base_docs)
            offset = rng.randrange(200)
            rows.append(
                (
                    item_id,
                    kind,
                    " ".join([*base_doc[:offset], *quote, *base_doc[offset:]]),
                )
            )
    items = as_completion_items(spark.read.parquet(f"{sample_dir}/benchmark.parquet"))
    result = find_leaks(
        spark.createDataFrame(rows, "doc_id long, kind string, text string"), items
    )
    hits = Counter(
        r.kind for r in result.collect() if r.doc_id in [leak[0] for leak in r.leaks]
    )
    assert hits["partial"] == len(rows) / 2
    assert hits["edited"] >= 0.9 * len(rows) / 2


def test_detects_item_with_only_common_words(spark):
    common = "which of these is the one"
    items = [(n, f"{common} {random_text(n, 10)}", None) for n in range(80)] + [
        (80, common, None)
    ]
    rows = [(1, f"{random_text(100, 300)} {common}"), (2, random_text(101, 300))]
    result = find_leaks(
        make_documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    assert [[leak.item_id for leak in row.leaks] for row in result] == [[80], []]


def test_detects_every_item_in_benchmark_dump(spark):
    items = [
        (n, random_text(n, 15), random_text(-n - 10**6, 1 + n % 5)) for n in range(1500)
    ]
    dump = "\n".join(f"{question}? {answer}" for _, question, answer in items)
    rows = [
        (1, f"{random_text(5000, 200_000)} {dump}"),
        (2, items[7][1]),
        (3, random_text(5001, 50)),
    ]
    result = find_leaks(
        make_documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    assert [[(leak.item_id, *leak[2:]) for leak in row.leaks] for row in result] == [
        [(n, 1.0, 1.0) for n in range(1500)],
        [(7, 1.0, 0.0)],
        [],
    ]


@pytest.mark.parametrize("shard_words", [10**6, 10])
def test_edge_case_rows(spark, shard_words):
    item = random_text(1, 20)
    items = [
        (1, item, None),
        (1, item, None),
        (None, None, item),
        (3, None, None),
        (4, "a b", ""),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (None, item),
        (5, f"{random_text(2, 300_000)} {item}"),
    ] * 2
    rows += [(None, "clean"), (5, "a b by mere chance")]
    result = find_leaks(
        with_conflicting_columns(make_documents(spark, rows)),
        with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA)),
        shard_words=shard_words,
    ).collect()
    actual = [
        ((row.doc_id, row.text), tuple(leak.item_id for leak in row.leaks))
        for row in result
    ]
    assert Counter(actual) == Counter(
        zip(rows, [(), (), (4,), (None, 1), (None, 1)] * 2 + [(), ()])
    )
    assert_extra_columns_preserved(result, {"leaks"})


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, random_text(1, 9), "yes")], ITEMS_SCHEMA)
    assert find_leaks(make_documents(spark, []), items).collect() == []
    assert (
        find_leaks(make_documents(spark, [(1, "text")]), items.limit(0)).first().leaks
        == []
    )
