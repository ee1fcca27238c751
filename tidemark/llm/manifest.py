"""A Merkle manifest of a dataset: a root hash over all rows and an inclusion proof for each row.

Each row is a leaf. The leaves of one source form a tree, whose root is the source's *subroot*, and the subroots form
the dataset's tree. Given a trusted root, any row can be verified from its proof alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    posexplode,
    struct,
)

from tidemark.llm.butterfly import (
    MerkleTreeBuilder,
    sha256_hex,
    compute_root_from_proof,
)
from tidemark.llm.runtime import Workspace
from tidemark.operators.joins import lookup
from tidemark.operators.prefix_sums import with_prefix_sum
from tidemark.sources.folders import Folder

_SUMMARY_FILE = "manifest.json"


@dataclass(frozen=True)
class Scheme:
    """Defines the columns hashed into each leaf and the tree layout.

    Leaves within a source are sorted by id (nulls last), then by digest. Sources are sorted by their UTF-8 bytes
    (nulls first). Duplicate rows each get their own leaf, and columns not listed here are ignored.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_col: str = "doc_id"
    source_col: str = "source"
    fanout: int = 16

    def leaf(self) -> Column:
        """Hash a row's untruncated values, each encoded as "<byte length>:<text>", or "-" if null."""
        texts = [col(name).cast("string") for name in self.columns]
        fields = [
            concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
        ]
        return sha256_hex(concat(*(coalesce(field, lit("-")) for field in fields)))


class Manifest:
    """A completed manifest stored in ``folder``. Its ``root`` is None for an empty dataset.

    Proofs are not stored individually. Each stored row holds fanout^2 leaves and their shared proof steps.
    """

    def __init__(self, folder: Folder) -> None:
        if not folder.contains(_SUMMARY_FILE):
            raise FileNotFoundError(f"no finished manifest in {folder}")
        summary = folder.read_json(_SUMMARY_FILE)
        self.root: str | None = summary["root"]
        self.scheme = Scheme(**summary["scheme"])
        self._trees = MerkleTreeBuilder(self.scheme.fanout)
        self._parts = folder.spark.read.parquet(f"{folder}/parts")

    @classmethod
    def build(
        cls, df: DataFrame, folder: Folder, scheme: Scheme = Scheme()
    ) -> Manifest:
        """Build a manifest in one scan of ``df``, shuffling only digests. Only an incomplete build can be rerun."""
        if folder.contains(_SUMMARY_FILE):
            raise FileExistsError(f"{folder} already holds a manifest")
        builder = MerkleTreeBuilder(scheme.fanout)
        with Workspace() as workspace:
            # Wrap the source in a struct to make it a null-safe key.
            source = struct(col(scheme.source_col).alias("source")).alias("tree")
            leaves = df.select(
                source, col(scheme.id_col).alias("id"), scheme.leaf().alias("leaf")
            )
            leaves = with_prefix_sum(
                leaves, ["tree"], [asc_nulls_last("id"), "leaf"], store=workspace.store
            )
            subtrees = workspace.store(
                builder.grow(workspace, leaves).withColumnRenamed("root", "subroot"),
                "subtrees",
            )

            subroots = (
                subtrees.filter(col("part") == 0)
                .select("tree", "subroot")
                .toDF("id", "leaf")
            )
            subroots = with_prefix_sum(
                subroots, [], ["id"], store=workspace.store
            ).withColumn("tree", lit(0))
            subroot_proofs = _explode_leaves(
                builder, builder.grow(workspace, subroots)
            ).select("id", "root", "proof")

            parts = lookup(
                subtrees,
                subroot_proofs.withColumnRenamed("id", "tree"),
                ["tree"],
                "inner",
            )
            parts = parts.withColumn("upper", concat("upper", "proof")).drop("proof")
            first_row = (
                (folder / "parts").overwrite_parquet(parts).select("root").first()
            )
        folder.create_json(
            _SUMMARY_FILE,
            {"root": first_row and first_row.root, "scheme": asdict(scheme)},
        )
        return cls(folder)

    def subroots(self) -> DataFrame:
        """Return ``n_rows`` and ``subroot`` per ``source``. Compare these across manifests to find changed sources."""
        return self._parts.filter(col("part") == 0).select(
            "tree.source", col("size").alias("n_rows"), "subroot"
        )

    def proofs(self) -> DataFrame:
        """Return the id, ``leaf``, ``subroot``, ``root`` and ``proof`` of each row in the manifest."""
        return self._entries(_explode_leaves(self._trees, self._parts))

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning one result per input row.

        Each result has the ``proofs`` columns of the entry with the same id, the ``folded_root`` recomputed from the
        input row and that proof, and ``verified``, which is true if that equals the root. Null ids match each other.
        If several entries share the id, the first with the same content is used, falling back to the first overall.
        A row whose id is not in the manifest gets nulls and fails verification.
        """
        entries = self._parts.select(
            "tree", "part", posexplode(arrays_zip("ids", "leaves")).alias("slot", "row")
        )
        entries = entries.select(
            struct(col("row.ids").alias("id")).alias("key"),
            col("row.leaves").alias("given"),
            struct("tree", "part", "slot").alias("entry"),
        )
        by_content = entries.groupBy("key", "given").agg(F.min("entry").alias("same"))
        by_id = entries.groupBy("key").agg(F.min("entry").alias("first"))

        join_key = struct(col(self.scheme.id_col).alias("id")).alias("key")
        input_digests = df.select(join_key, self.scheme.leaf().alias("given"))
        joined = lookup(
            lookup(input_digests, by_content, ["key", "given"]), by_id, ["key"]
        )
        joined = joined.withColumn("entry", coalesce("same", "first")).select(
            "key.id", "given", "entry.*"
        )
        parts = self._parts.drop("ids").withColumn("parents", self._trees.parents())
        with_proofs = _with_proof(self._trees, lookup(joined, parts, ["tree", "part"]))
        recomputed = self._entries(
            with_proofs, compute_root_from_proof("given", "proof").alias("folded_root")
        )
        return recomputed.withColumn(
            "verified", (col("folded_root") == col("root")).eqNullSafe(True)
        )

    def _entries(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        return df.select(
            col("id").alias(self.scheme.id_col),
            "leaf",
            "subroot",
            "root",
            "proof",
            *extra_cols,
        )


def _explode_leaves(builder: MerkleTreeBuilder, parts: DataFrame) -> DataFrame:
    leaves = parts.withColumn("parents", builder.parents()).select(
        "*", posexplode("ids").alias("slot", "id")
    )
    return _with_proof(builder, leaves)


def _with_proof(builder: MerkleTreeBuilder, leaves: DataFrame) -> DataFrame:
    return leaves.withColumns(
        {"leaf": get("leaves", "slot"), "proof": builder.proof(col("slot"))}
    )
