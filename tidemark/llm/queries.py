"""Queries that apply the corpus operators to full tables in a directory, each as a function of (spark, data_dir).

``documents`` has the columns doc_id, text, lang, source and n_chars; ``labels`` has doc_id and quality; ``benchmark``
has item_id and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from tidemark.llm.butterfly import sha256_hex, concat_proof_siblings
from tidemark.llm.decision_list import DecisionList
from tidemark.llm.exact_dedup import find_exact_duplicates
from tidemark.llm.factorisation import QualityClassifier
from tidemark.llm.interpolation import score_documents
from tidemark.llm.jaccard import JaccardJoin
from tidemark.llm.lexical_search import LexicalSearch
from tidemark.llm.line_dedup import LineDedup
from tidemark.llm.manifest import Manifest
from tidemark.llm.mixing import assign_cyclic_weights, plan_mix
from tidemark.llm.substring_dedup import SubstringDedup
from tidemark.llm.token_files import TokenFiles
from tidemark.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tidemark.llm.unigram import UnigramModel, encode_documents
from tidemark.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag documents in the held-out fold, one of ``num_folds`` folds. A null id is never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with one of five folds held out.

    Perplexity excludes the document's own counts (leave-one-out), so it is comparable across all folds.
    """
    scored = score_documents(
        read_table(spark, data_dir, "documents"), trains=~held_out(5)
    )
    train_tokens = lit(scored.totals.tokens).cast("bigint").alias("train_tokens")
    perplexity = F.pow(10, -col("deleted_score") / col("n_tokens")).alias("perplexity")
    return scored.scores.select(
        "doc_id",
        held_out(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        perplexity,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are at least 95% similar to an earlier line or within an edit distance of two of one."""
    return LineDedup().apply(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and those learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    predictions = DecisionList.fit(docs, read_table(spark, data_dir, "labels")).judge(
        docs
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return predictions.select("doc_id", *count_cols, "base_failed", "kept", "reason")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MAX_EPOCHS, carry=["doc_id"]
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out the labels of one of three folds."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out(3))
    classifier = QualityClassifier.fit(
        docs, train_labels, metadata=["floor(log2(n_chars))"]
    )
    return classifier.score(docs).select("doc_id", held_out(3), "score", "predicted")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, marking the one with the largest id as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in a scratch folder and return each document's offset and checksum."""
    encoder = TextEncoder.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER), by_word=True
    )
    files = TokenFiles(scratch_folder(spark, "tokens")).write(
        read_table(spark, data_dir, "documents"), encoder, END_ID
    )
    return files.read(as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return JaccardJoin(shingle_words=3, similarity=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = UnigramModel.from_file(resolve_tokenizer_path(PIECE_MODEL))
    return encode_documents(
        read_table(spark, data_dir, "documents"), model, verify=True
    )


def audit_copy(docs: DataFrame, copied_docs: DataFrame) -> DataFrame:
    """Verify each row of ``copied_docs`` against the Merkle manifest of ``docs``, replacing each proof with its digest."""
    results = Manifest.build(
        docs, scratch_folder(docs.sparkSession, "manifest")
    ).verify(copied_docs)
    proof_digest = sha256_hex(concat_proof_siblings("proof")).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 for each benchmark item, as candidates for test set contamination."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return LexicalSearch(top=20).search(docs, items)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 13-gram from an earlier document, and hash the remaining words."""
    deduplicated = SubstringDedup(window=13).apply(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
