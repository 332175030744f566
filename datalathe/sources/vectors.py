"""A persistent collection of text chunks and their embeddings, with a stored search index."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, size, struct, when

from datalathe.functions.tensors import is_finite_vector
from datalathe.operators.batches import from_matrix, to_matrix
from datalathe.operators.cells import CellIndex, partition_into_cells, assign_to_cells
from datalathe.operators.neighbours import (
    calibrate_n_probes,
    count_comparisons,
    search_index,
)
from datalathe.operators.postings import (
    InvertedIndex,
    build_index,
    nonzero_fraction,
    search_postings,
)
from datalathe.runtime import checkpoint
from datalathe.sources.commits import commit, list_commits
from datalathe.sources.table import Table

# Rebuild the index only after the collection has grown by this factor, to amortize the cost.
REINDEX_GROWTH_FACTOR = 1.25
# Maximum fraction of nonzero values at which an inverted index is worthwhile.
SPARSE_DENSITY_THRESHOLD = 0.35


def _write_inverted_index(vectors: DataFrame, folder: str) -> None:
    for name, df in build_index(vectors)._asdict().items():
        df.write.parquet(f"{folder}/{name}")


def _build_checkpointed_index(vectors: DataFrame) -> InvertedIndex:
    return InvertedIndex(*map(checkpoint, build_index(vectors)))


def _write_ivf_index(vectors: DataFrame, folder: str) -> None:
    members, cell_index = partition_into_cells(vectors)
    columns = [
        range(len(cell_index.sizes)),
        from_matrix(cell_index.centres),
        cell_index.radii,
        cell_index.sizes,
    ]
    cells_df = vectors.sparkSession.createDataFrame(
        pa.table(columns, ["cell", "centre", "radius", "size"])
    )
    cells_df.write.parquet(f"{folder}/map")
    members.orderBy("cell", "neighbor_id").write.parquet(f"{folder}/members")


class VectorCollection:
    """Embedded chunks keyed by document ID and ``chunk_no``; ``load_no`` identifies the load that added each one."""

    def __init__(
        self, spark: SparkSession, path: str, document_id_column: str, dimensions: int
    ):
        self.ids = [document_id_column, "chunk_no"]
        self.dimensions = dimensions
        schema = f"{document_id_column} bigint, chunk_no int, chunk_text string, embedding array<float>, load_no int"
        self.table = Table(spark, path, schema)

    def unseen(self, chunks: DataFrame, documents: DataFrame) -> DataFrame:
        """Return the chunks of ``documents`` whose IDs are not stored yet; only these need to be embedded.

        Stored files outside the documents' ID range are skipped, so the check is cheap for increasing IDs.
        """
        min_id, max_id = documents.agg(F.min(self.ids[0]), F.max(self.ids[0])).first()
        existing = self.table.read().filter(
            col(self.ids[0]).between(lit(min_id), lit(max_id))
        )
        return chunks.join(existing, self.ids, "left_anti")

    def append(self, new_chunks: DataFrame, load_no: int) -> None:
        """Append embedded chunks already filtered by ``unseen``, creating the collection if needed.

        A vector with the wrong dimension fails the whole load, and no rows are committed.
        """
        size_row = self.table.read().select(size("embedding")).first()
        if size_row is not None and size_row[0] != self.dimensions:
            raise ValueError(
                f"The collection holds vectors of {size_row[0]} values, not of {self.dimensions}."
            )
        error = raise_error(
            lit(
                f"The collection takes only vectors of {self.dimensions} finite values."
            )
        )
        validated = when(
            is_finite_vector("embedding", self.dimensions), col("embedding")
        ).otherwise(error)
        load_df = new_chunks.withColumns(
            {"embedding": validated.cast("array<float>"), "load_no": lit(load_no)}
        )
        self.table.append(load_df)

    def add_vectors(self, chunks: DataFrame, load_no: int = 1) -> None:
        """Store already embedded chunks, skipping existing IDs."""
        self.append(self.unseen(chunks, chunks), load_no)

    def read_vectors(self) -> DataFrame:
        """Return all stored chunks."""
        if not self.table.exists():
            raise FileNotFoundError(
                f"There is no vector collection at {self.table.path}; build the index first."
            )
        return self.table.read()

    def members(self) -> DataFrame:
        """Return all stored chunks as ``(neighbor_id, vector)`` rows."""
        return (
            self.read_vectors()
            .select(struct(*self.ids), "embedding")
            .toDF("neighbor_id", "vector")
        )

    def update_index(self) -> None:
        """Rebuild the index if it is missing or too stale: an inverted index for sparse vectors, otherwise IVF."""
        spark = self.table.spark
        vectors = self.members()
        folder = self._index_folder()
        if vectors.count() > REINDEX_GROWTH_FACTOR * (
            spark.read.parquet(f"{folder}/members").count() if folder else 0
        ):
            write = (
                _write_inverted_index
                if nonzero_fraction(vectors) <= SPARSE_DENSITY_THRESHOLD
                else _write_ivf_index
            )
            commit(spark, f"{self.table.path}/index", partial(write, vectors))

    def search(
        self, queries: DataFrame, k: int, recall: float, n_probes: int | None = None
    ) -> DataFrame:
        """Return the ``k`` nearest chunks for each query, in the output format of ``search_postings``.

        ``queries`` must be checkpointed ``(query_id, vector)`` rows. Search is exact for sparse vectors. For dense
        vectors, each query probes ``n_probes`` cells, or by default enough to reach the target ``recall``.
        Chunks added since the index was built are indexed at query time.
        """
        spark = self.table.spark
        vectors = self.members()
        folder = self._index_folder()
        if folder is None:
            return search_postings(queries, _build_checkpointed_index(vectors), k)
        indexed = spark.read.parquet(f"{folder}/members")
        unindexed = (
            vectors.join(indexed, "neighbor_id", "left_anti")
            if vectors.count() > indexed.count()
            else None
        )
        if "cell" not in indexed.columns:
            index = InvertedIndex(spark.read.parquet(f"{folder}/segments"), indexed)
            return search_postings(
                queries,
                (
                    index
                    if unindexed is None
                    else index.union(_build_checkpointed_index(unindexed))
                ),
                k,
            )

        cells = spark.read.parquet(f"{folder}/map").toArrow().sort_by("cell")
        cell_index = CellIndex(
            to_matrix(cells["centre"]),
            cells["radius"].to_numpy(),
            cells["size"].to_numpy(),
        )
        if unindexed is not None:
            unindexed, cell_index = assign_to_cells(unindexed, cell_index)
            indexed = indexed.union(unindexed)
        n_probes = n_probes or calibrate_n_probes(
            queries, indexed, cell_index, k, recall
        )
        hits = search_index(queries, indexed, cell_index, k, cells=n_probes)
        return hits.join(
            count_comparisons(queries, cell_index, k, n_probes), "query_id"
        )

    def _index_folder(self) -> str | None:
        versions = list_commits(self.table.spark, f"{self.table.path}/index")
        return versions[-1].path if versions else None
