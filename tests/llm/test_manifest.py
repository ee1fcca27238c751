"""Tests for the manifest against reference Merkle trees built level by level."""

import pytest
from pyspark.sql.functions import isnull, lit, lower, pmod, when

from tests.llm import plain_merkle as plain
from tests.llm.corpora import to_multiset, documents, make_edge_case_documents
from tests.stopping import stopped_before_publishing
from tidemark.llm.manifest import Manifest, Scheme
from tidemark.llm.queries import audit_copy

# U+FFFD sorts before the emoji in UTF-8 and after it in UTF-16.
EDGE_CASE_SOURCES = [None, "", "Z", "a", "�", "😀"]


def collect_records(docs) -> list[dict]:
    return docs.toArrow().to_pylist()


def make_docs_by_source(sizes) -> list[tuple]:
    sources = [*EDGE_CASE_SOURCES, *map(str, range(len(sizes)))]
    doc_sources = [source for source, size in zip(sources, sizes) for _ in range(size)]
    return [
        (i * 7919 % 100_003 - 500, f"Text {i}", source)
        for i, source in enumerate(doc_sources)
    ]


@pytest.mark.parametrize(
    "fanout, sizes",
    [
        (2, [*range(1, 38), 65, 129]),
        (3, [1, 3, 4, 9, 10, 27, 28, 81, 82, 100, 250]),
        (16, [1, 16, 17, 256, 257, 4097, 4700]),
        (16, [1]),
    ],
)
def test_proofs_match_reference_across_tree_shapes(
    spark, output, set_conf, fanout, sizes
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = documents(spark, make_docs_by_source(sizes))
    manifest = Manifest.build(docs, output, Scheme(fanout=fanout))
    reference_entries = list(plain.iter_manifest_entries(collect_records(docs), fanout))

    actual = [
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    expected = [
        (row["doc_id"], plain.hash_leaf(row), *roots, tuple(proof))
        for row, *roots, proof in reference_entries
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert Manifest(output).root == reference_entries[0][2]
    assert sorted(row.n_rows for row in manifest.subroots().collect()) == sizes


def test_audit_flags_exactly_the_modified_rows(spark):
    docs = documents(spark, make_docs_by_source([300, 20, 1]))

    # Corrupt the copy in three ways: change the text, change the source, or replace a null with an empty string.
    changes = {"text": lower("text"), "source": lit("moved"), "lang": lit("")}
    bucket = pmod("doc_id", lit(9))
    corrupted_columns = {
        name: when(bucket == i, changes[name]).otherwise(docs[name])
        for i, name in enumerate(changes)
    }
    corrupted_docs = docs.withColumns(corrupted_columns)
    copy_hashes = {
        row["doc_id"]: plain.hash_leaf(row) for row in collect_records(corrupted_docs)
    }

    expected = []
    for row, subroot, root, proof in plain.iter_manifest_entries(collect_records(docs)):
        proof_hash = plain.sha256_hex("".join(map("".join, proof)))
        computed_root = plain.compute_root_from_proof(copy_hashes[row["doc_id"]], proof)
        expected.append(
            (
                row["doc_id"],
                plain.hash_leaf(row),
                subroot,
                root,
                proof_hash,
                computed_root,
                row["doc_id"] % 9 > 2,
            )
        )
    assert to_multiset(audit_copy(docs, corrupted_docs)) == to_multiset(expected)


def test_edge_case_rows_are_recorded_and_unknown_rows_fail_verification(spark, output):
    docs = documents(spark, make_edge_case_documents() + [(1, "flood", "a")] * 600)
    manifest = Manifest.build(docs, output)
    assert manifest.root == next(plain.iter_manifest_entries(collect_records(docs)))[2]

    unknown_docs = documents(
        spark, [(77, "never recorded"), (None, "not under this id")]
    )
    result = manifest.verify(docs.union(unknown_docs)).select(
        "doc_id", isnull("proof"), "verified"
    )
    expected_verified = [(row.doc_id, False, True) for row in docs.collect()]
    assert to_multiset(result) == to_multiset(
        [*expected_verified, (77, True, False), (None, False, False)]
    )


def test_empty_dataset_has_no_root_and_verifies_no_rows(spark, output):
    manifest = Manifest.build(documents(spark, []), output)
    assert manifest.root is None and manifest.proofs().isEmpty()
    assert [
        row.verified for row in manifest.verify(documents(spark, [(1, "a")])).collect()
    ] == [False]


def test_interrupted_build_is_not_published_and_completed_build_is_not_overwritten(
    spark, output
):
    docs = documents(spark, [(1, "a"), (2, "b")])
    with stopped_before_publishing():
        Manifest.build(docs, output)
    with pytest.raises(FileNotFoundError):
        Manifest(output)
    assert Manifest.build(docs, output).proofs().count() == 2
    with pytest.raises(FileExistsError):
        Manifest.build(docs, output)
