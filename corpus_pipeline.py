"""Convert raw documents to token ids: filter, remove exact and near duplicates, mix sources and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory and ``docs`` is the previous
stage's output. All stages but the last return rows of ``docs`` unchanged, including extra columns. Null texts are
treated as empty, null or duplicate ids are allowed, long texts are not truncated, and empty input yields empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decision_list import DecisionList
from tidemark.llm.exact_dedup import drop_exact_duplicates
from tidemark.llm.jaccard import JaccardJoin
from tidemark.llm.mixing import assign_cyclic_weights, plan_mix, repeat_rows
from tidemark.llm.queries import MAX_EPOCHS, PIECE_MODEL, SOURCE_WEIGHTS, read_table
from tidemark.llm.runtime import Workspace
from tidemark.llm.tokenizing import resolve_tokenizer_path
from tidemark.llm.unigram import UnigramModel, encode_documents
from tidemark.session import build_session
from tidemark.sources.folders import Folder
from tidemark.sources.scratch import scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from ``labels``, including null and empty texts."""
    return DecisionList.fit(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, similarity=0.8).keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match source weights of 5, 2, 1, assigned cyclically. Upsampled rows keep their ids."""
    return repeat_rows(
        plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MAX_EPOCHS)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and flag whether they decode back to the original text."""
    return encode_documents(
        docs, UnigramModel.from_file(resolve_tokenizer_path(PIECE_MODEL)), verify=True
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``. The result stays in shared scratch storage until the application ends."""
    return write_tokens(spark, sf_dir, scratch_folder(spark, "pipeline") / "tokens")


def write_tokens(spark: SparkSession, sf_dir: str, output: Folder) -> DataFrame:
    """Run the pipeline on ``documents`` and write the final result to ``output``, which must not exist.

    Each intermediate result is materialized as Parquet in shared scratch storage. It is deleted, along with its
    operator's temporary tables, as soon as no stage needs it.
    """
    if output.contains(""):
        raise FileExistsError(f"{output} exists already")
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with Workspace() as workspace, workspace.holding_results():
        for name, stage in upstream_stages:
            docs = workspace.replace(stage(spark, docs, sf_dir), name)
        tokens = last_stage(spark, docs, sf_dir)
        tokens.write.parquet(output.path, compression="zstd")
    return spark.read.schema(tokens.schema).parquet(output.path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        metavar="FOLDER",
        required=True,
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="a new folder for the token ids",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    write_tokens(spark, args.input, Folder(spark, args.output))


if __name__ == "__main__":
    main()
