"""Tests for the queries and pipeline on corpus directories, using reference SQL, synthetic cases and held-out labels."""

import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg

import corpus_pipeline
from tests.llm.corpora import (
    assert_matches_sql,
    to_multiset,
    documents,
    generate_labelled_texts,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tidemark.llm import queries, queries_sql, runtime
from tidemark.llm.unigram import UnigramModel, decode_documents
from tidemark.session import iter_concurrent_results
from tidemark.sources.scratch import materialize, scratch_folder

LABELLED_TEXTS = generate_labelled_texts(300)
LABELS = [(doc_id, label) for doc_id, _, label in LABELLED_TEXTS[:200]]
ITEMS = [(doc_id, text[40:300]) for doc_id, text, _ in LABELLED_TEXTS[:12]] + [
    (12, None),
    (13, "ÄRGER, two-words!"),
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rows = [
        (doc_id, text, ["a", "b", "b", None][doc_id % 4])
        for doc_id, text, _ in LABELLED_TEXTS
    ]
    rows += [
        (doc_id + 1000, text + " more", "c") for doc_id, text, _ in LABELLED_TEXTS[:20]
    ] + make_edge_case_documents()
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows, LABELS, ITEMS)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES_SQL),
        (queries.quality_verdicts, queries_sql.BASE_RULE_COUNTS_SQL),
        (queries.source_mix, queries_sql.SOURCE_TARGETS_SQL),
        (queries.exact_copies, queries_sql.EQUAL_TEXT_GROUPS_SQL),
        (queries.near_copies, queries_sql.SHINGLE_LINKS_SQL),
        (queries.benchmark_matches, queries_sql.BM25_RANKING_SQL),
        (queries.deduplicated_passages, queries_sql.REPEATED_WINDOWS_SQL),
    ],
    ids=lambda param: getattr(param, "__name__", ""),
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    assert_matches_sql(query(spark, corpus_dir), sql, corpus_dir)


def test_empty_tables_return_empty_results(spark, tmp_path, tokenizer_dir):
    data_dir = write_corpus(tmp_path, [])
    all_queries = [
        *(
            corpus_pipeline.run,
            queries.language_model_scores,
            queries.deduplicated_lines,
            queries.quality_verdicts,
        ),
        *(
            queries.source_mix,
            queries.quality_scores,
            queries.exact_copies,
            queries.token_file_contents,
        ),
        *(
            queries.near_copies,
            queries.sentence_pieces,
            queries.benchmark_matches,
            queries.deduplicated_passages,
        ),
    ]
    assert not any(
        iter_concurrent_results(
            spark,
            [
                lambda query=query: query(spark, data_dir).collect()
                for query in all_queries
            ],
        )
    )


def test_quality_scores_are_accurate_on_held_out_fold(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_scores = scores.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_scores.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] <= 0.1 and positive_rate_by_label[1] >= 0.97


def test_quality_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tmp_path
):
    def compute_scores(name: str, flipped: bool) -> dict:
        data_dir = tmp_path / name
        data_dir.mkdir()
        labels = [
            (doc_id, label ^ (flipped and zlib.crc32(b"%d" % doc_id) % 3 == 1))
            for doc_id, _, label in LABELLED_TEXTS
        ]
        write_corpus(
            data_dir,
            [
                (doc_id, text, f"{name}{label}")
                for doc_id, text, label in LABELLED_TEXTS
            ],
            labels,
        )
        docs = pq.read_table(data_dir / "documents.parquet")
        pq.write_table(
            docs.drop_columns("lang").append_column("lang", docs["source"]),
            data_dir / "documents.parquet",
        )
        return dict(
            queries.quality_scores(spark, str(data_dir))
            .select("doc_id", "score")
            .collect()
        )

    assert compute_scores("true", flipped=False) == compute_scores(
        "changed", flipped=True
    )


def test_each_pipeline_stage_produces_expected_output(spark, corpus_dir, tokenizer_dir):
    duplicate_text = generate_text(random.Random(9), 300)
    long_text = generate_text(random.Random(10), 200_000)
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text, _ in LABELLED_TEXTS] + [
        (400, None, None),
        (401, "", "a"),
    ]
    rows += [
        (500, duplicate_text, None),
        (500, duplicate_text, None),
        (501, duplicate_text, "a"),
        (None, duplicate_text + " more", "b"),
    ]
    rows += [
        (600, long_text, "b"),
        (601, long_text, "b"),
        (602, f"{long_text} more", "b"),
    ]
    docs, ids_by_stage = documents(spark, rows), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir), name)
        ids_by_stage[name] = sorted(
            (row.doc_id for row in docs.collect()),
            key=lambda doc_id: (doc_id is None, doc_id),
        )

    good_ids = [doc_id for doc_id, _, label in LABELLED_TEXTS if label]
    assert ids_by_stage["quality_rules"] == [
        *good_ids,
        500,
        500,
        501,
        600,
        601,
        602,
        None,
    ]
    assert ids_by_stage["exact_dedup"] == [*good_ids, 500, 600, 602, None]
    assert ids_by_stage["near_dedup"] == [*good_ids, 500, 600]
    mixed_ids = ids_by_stage["source_mix"]
    assert (
        len(set(mixed_ids)) < min(len(mixed_ids), len(good_ids))
        and ids_by_stage["sentencepiece"] == mixed_ids
    )

    texts = {row[0]: row[1] for row in rows}
    model = UnigramModel.from_file(f"{tokenizer_dir}/{queries.PIECE_MODEL}")
    assert all(
        text == texts[doc_id]
        for doc_id, text in decode_documents(docs, model).collect()
    )


def test_cli_cleans_up_intermediate_tables_and_rejects_existing_output(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    scratch_folders, tables_at_last_stage = [], []

    def spy_scratch_folder(*args):
        scratch_folders.append(scratch_folder(*args))
        return scratch_folders[-1]

    def list_scratch_tables():
        return [
            Path(folder.path).name.split("-")[1]
            for folder in scratch_folders
            if folder.contains("_SUCCESS")
        ]

    def spy_last_stage(*args):
        tables_at_last_stage.extend(list_scratch_tables())
        return corpus_pipeline.encode_pieces(*args)

    monkeypatch.setattr(runtime, "scratch_folder", spy_scratch_folder)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*corpus_pipeline.STAGES[:-1], ("sentencepiece", spy_last_stage)],
    )
    rows = [(doc_id, text, "a") for doc_id, text, label in LABELLED_TEXTS[:20] if label]
    argv = [
        "--input",
        write_corpus(tmp_path, rows * 2),
        "--output",
        str(tmp_path / "tokens"),
    ]
    corpus_pipeline.main(argv)
    assert tables_at_last_stage == ["source_mix"] and list_scratch_tables() == []

    with pytest.raises(FileExistsError):
        corpus_pipeline.main(argv)
    assert to_multiset(
        spark.read.parquet(argv[-1]).select("doc_id", "round_trip")
    ) == to_multiset((row[0], True) for row in rows)
