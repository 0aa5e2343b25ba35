"""An exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical sets are deduplicated, with the smallest id as their representative.
2. Sets can only be similar if they share an anchor (see ``shingles``) and their sizes fall in the
   same or adjacent bands. Such sets form a *bucket*: an anchor's sets in one band, plus replicas
   of those in the band below, flagged as ``guest``.
3. A bucket is split into blocks of bounded size. A *tile* is one or two blocks compared in one task.
4. Within a tile, each set is hashed into a bitmap. Each bit in which two bitmaps differ implies a
   shingle that the sets don't share, which gives an upper bound on their overlap (Sandes, Teodoro
   and Melo, "Bitmap filter", 2017). Only the pairs that pass are intersected, as sorted arrays.

When computing connected components, pairs that are already connected can be skipped. In a multi-block
bucket, a set is *settled* once it is known to be connected to the bucket's *pivot*, its most typical
set, and *open* until then. Settled sets are never compared with each other. Open sets are compared with
the pivot, then one block of settled sets, then four, and so on, stopping at their first match. Only the
sets still open after that are compared with the whole bucket. The cost of a large cluster of near
duplicates is therefore roughly linear in its size, even if no single text is similar to most of it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from guildhall.llm.arrays import lengths_to_offsets
from guildhall.llm.corpus import nest_unique_rows, read_table, select_texts, without
from guildhall.llm.shards import eager_shuffle_cleanup
from guildhall.llm.shingles import digests, profile_sets, shingle_sets
from guildhall.llm.tasks import rows_to_batch, map_partitions, split_text_batches
from guildhall.operators.components import connected_components
from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.prefilter import sparse_join
from guildhall.storage.scratch import materialize, materialize_with_metrics

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_BUCKET_KEY = ["anchor", "band"]
_BUCKET_MEMBER_COLUMNS = [*_BUCKET_KEY, "doc_id", "n_shingles", "commonness", "guest"]
_EDGE_COLUMNS = ["doc_id", "other_id"]
_SHINGLE_ARRAYS_SCHEMA = pa.schema({"doc_id": pa.int64(), "shingles": pa.binary()})
_EDGES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)

# Bands are slightly wider than necessary, so that rounding never puts similar sizes two bands apart.
_BAND_SLACK = 1.001
# With this few open blocks, comparing them with their whole bucket costs about as much as another round.
_FEW_BLOCKS = 2
_FANOUT_GROWTH = 4


def build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, with two to four bits per shingle of the largest set."""
    sizes = list(map(len, sets))
    address_bits = max(6, max(sizes).bit_length() + 1)
    bits = np.zeros((len(sets), 1 << address_bits), bool)
    bits[
        np.repeat(np.arange(len(sets)), sizes),
        np.concatenate(sets) >> (64 - address_bits),
    ] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def intersection_sizes(query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted ``query`` array with each candidate. All arrays must be non-empty."""
    values = np.concatenate(candidates)
    is_shared = query.take(np.searchsorted(query, values), mode="clip") == values
    return np.add.reduceat(
        is_shared, lengths_to_offsets(list(map(len, candidates)))[:-1], dtype=np.int64
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    See ``shingle_sets`` for how the sets are built. Texts are not truncated. A null or empty text has
    an empty set and matches nothing. Rows with a null id are dropped, and for duplicate ids the row
    with the largest set is used. Empty input produces empty output.

    Attributes:
        block_sets: Upper bound on the average number of sets per block.
        block_shingles: Upper bound on the average number of shingles per block.
    """

    threshold: float = 0.8
    width: int = 5
    block_sets: int = 128
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self._ratio <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the width at least 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all edges between distinct similar sets, and a mapping of documents to representatives.

        Edges have ``doc_id`` < ``other_id``, both representatives, and their ``similarity``.
        The mapping has ``doc_id``, ``n_shingles`` and ``representative``.
        """
        with eager_shuffle_cleanup(docs.sparkSession):
            members, bucket_members, shingle_arrays, _ = self._prepare(docs)
        edges = self._compare(
            _replicate_to_tiles(bucket_members, col("blocks")),
            shingle_arrays,
            every_link=True,
        )
        endpoints = least("doc_id", "other_id"), greatest("doc_id", "other_id")
        canonical_edges = (
            edges.select(*endpoints, "similarity").toDF(*_EDGES_SCHEMA.names).distinct()
        )
        return canonical_edges, members.select("doc_id", "n_shingles", "representative")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        with eager_shuffle_cleanup(docs.sparkSession):
            members, bucket_members, shingle_arrays, max_blocks = self._prepare(docs)
            edges = self._compare(
                _replicate_to_tiles(bucket_members.where("blocks = 1"), lit(1)),
                shingle_arrays,
            ).select(*_EDGE_COLUMNS)
            if max_blocks > 1:
                edges = edges.union(
                    self._span_large_lanes(
                        bucket_members.where("blocks > 1"), shingle_arrays
                    )
                )
            labels = materialize(connected_components(edges.toDF("node", "other")))
            component_ids = labels.groupBy("component").agg(
                F.min("node").alias("component_id")
            )
            labeled_nodes = join_lookups(labels, Lookup(component_ids, ["component"]))
            component_lookup = materialize(
                labeled_nodes.select(
                    col("node").alias("representative"), "component_id"
                )
            )
        members = members.select("doc_id", "n_shingles", "representative")
        component_id = coalesce("component_id", "representative").alias("component_id")
        return join_lookups(
            members, Lookup(component_lookup, ["representative"], "left")
        ).select("doc_id", "n_shingles", component_id)

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, int]:
        """Return the representative mapping, bucket members, their shingle arrays and the maximum blocks per bucket."""
        texts = select_texts(docs).where(isnotnull("doc_id"))
        profiles = materialize(profile_sets(texts, self.width, self._ratio))
        representatives = (
            profiles.where("n_shingles > 0")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(F.min("doc_id").alias("representative"))
        )
        with_representative = join_lookups(
            profiles,
            Lookup(representatives, _DIGEST_COLUMNS, "left"),
            spread=["doc_id"],
        )
        members = materialize(
            with_representative.withColumn(
                "representative", coalesce("representative", "doc_id")
            )
        )

        bucketed = self._seats(members.where("doc_id = representative"))
        bucket_members, metrics = materialize_with_metrics(
            bucketed, blocks=F.max("blocks")
        )
        candidate_keys = materialize(
            bucket_members.select("doc_id", "digest_low").distinct()
        )
        shingle_arrays = map_partitions(
            sparse_join(texts, candidate_keys, ["doc_id"], "inner"),
            self._arrays,
            _SHINGLE_ARRAYS_SCHEMA,
        )
        return (
            members,
            bucket_members,
            materialize(shingle_arrays),
            metrics["blocks"] or 0,
        )

    def _seats(self, profiles: DataFrame) -> DataFrame:
        """Assign each set to the buckets where it may have a match, with the bucket's block count as ``blocks``."""
        size_band = floor(log(_BAND_SLACK / self.threshold, "n_shingles"))
        bucket_members = profiles.select(
            "doc_id", "n_shingles", "digest_low", "commonness", inline("anchors")
        )
        bucket_members = bucket_members.withColumn(
            "band", explode(array(size_band, size_band + 1))
        ).withColumn("guest", col("band") > size_band)
        buckets = (
            bucket_members.groupBy(*_BUCKET_KEY)
            .agg(
                ((count("*") > 1) & ~bool_and("guest")).alias("has_pairs"),
                F.min("n_shingles").alias("smallest"),
                self._blocks(lit(True)).alias("blocks"),
            )
            .where("has_pairs")
        )
        candidates = join_lookups(
            bucket_members, Lookup(materialize(buckets), _BUCKET_KEY), spread=["doc_id"]
        ).where("reach >= smallest")
        return candidates.select(*_BUCKET_MEMBER_COLUMNS, "blocks", "digest_low")

    def _blocks(self, condition: Column) -> Column:
        total_shingles = F.sum(when(condition, col("n_shingles")))
        return ceil(
            greatest(
                count_if(condition) / self.block_sets,
                total_shingles / self.block_shingles,
            )
        )

    def _span_large_lanes(
        self, bucket_members: DataFrame, shingle_arrays: DataFrame
    ) -> DataFrame:
        """Return enough edges to preserve the connected components of the given buckets."""
        bucket_members, max_blocks = self._unfinished(
            bucket_members.withColumns({"settled": lit(False), "pivot": col("doc_id")})
        )
        edges_by_round, open_blocks = [], max_blocks
        for seed, fanout in enumerate(_fanout_schedule(max_blocks)):
            if open_blocks <= _FEW_BLOCKS:
                break
            edges_by_round.append(
                materialize(
                    self._compare(
                        _build_probe_tiles(bucket_members, fanout, seed), shingle_arrays
                    )
                    .select(*_EDGE_COLUMNS)
                    .distinct()
                )
            )
            reached = (
                edges_by_round[-1]
                .toDF("doc_id", "pivot")
                .withColumn("reached", lit(True))
            )
            # Drop settled sets that have now been compared with every open set, as they can add no more edges.
            active_members = bucket_members.where(
                ~col("settled") | (col("blocks") > fanout)
            ).join(reached, ["doc_id", "pivot"], "left")
            updated_members = active_members.withColumn(
                "settled", col("settled") | isnotnull("reached")
            )
            bucket_members, open_blocks = self._unfinished(materialize(updated_members))
        remaining_edges = self._compare(
            _replicate_to_tiles(bucket_members, col("open_blocks"), col("settled")),
            shingle_arrays,
        )
        return union_all([*edges_by_round, remaining_edges.select(*_EDGE_COLUMNS)])

    def _unfinished(self, bucket_members: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of buckets that still have open sets, and the maximum open blocks per bucket.

        Each member gets its bucket's ``open_blocks``, settled ``blocks`` and ``pivot``. A bucket without
        settled sets gets a new pivot.
        """
        is_settled = col("settled")
        new_pivot = max_by("doc_id", "commonness")
        buckets = bucket_members.groupBy(*_BUCKET_KEY).agg(
            self._blocks(~is_settled).alias("open_blocks"),
            greatest(self._blocks(is_settled), lit(1)).alias("blocks"),
            coalesce(F.max(when(is_settled, col("pivot"))), new_pivot).alias("pivot"),
        )
        buckets, metrics = materialize_with_metrics(
            buckets.where("open_blocks > 0"), blocks=F.max("open_blocks")
        )
        bucket_members = join_lookups(
            bucket_members.select(*_BUCKET_MEMBER_COLUMNS, "settled"),
            Lookup(buckets, _BUCKET_KEY),
            spread=["doc_id"],
        )
        return (
            bucket_members.withColumn(
                "settled", is_settled | (col("doc_id") == col("pivot"))
            ),
            metrics["blocks"] or 0,
        )

    def _arrays(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids = set()
        for doc_ids, texts, expected_digests in split_text_batches(batches):
            sets, rows = shingle_sets(texts, self.width), []
            digest_matches = digests(sets)[1] == expected_digests.to_numpy()
            for doc_id, shingles, is_match in zip(
                doc_ids.to_pylist(), sets, digest_matches, strict=True
            ):
                if is_match and doc_id not in seen_ids:
                    seen_ids.add(doc_id)
                    rows.append((doc_id, shingles.tobytes()))
            yield rows_to_batch(rows, _SHINGLE_ARRAYS_SCHEMA)

    def _compare(
        self, tiles: DataFrame, shingle_arrays: DataFrame, every_link: bool = False
    ) -> DataFrame:
        def find_edges(tile: pa.Table) -> pa.Table:
            return pa.table(
                rows_to_batch(list(self._tile_links(tile, every_link)), _EDGES_SCHEMA)
            )

        tiles_with_shingles = tiles.join(shingle_arrays, "doc_id").drop("doc_id")
        return tiles_with_shingles.groupBy(*_BUCKET_KEY, "row", "column").applyInArrow(
            find_edges, from_arrow_schema(_EDGES_SCHEMA)
        )

    def _tile_links(
        self, tile: pa.Table, every_link: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield edges from the sets in a tile's row block to those in its column block, using their ``stands_for`` ids."""
        tile = tile.sort_by([("in_row", "descending"), ("stands_for", "ascending")])
        ids, is_replica, in_row = (
            tile[name].to_numpy() for name in ("stands_for", "guest", "in_row")
        )
        sets = [
            np.frombuffer(shingles, np.int64)
            for shingles in tile["shingles"].to_pylist()
        ]
        sizes = np.array(list(map(len, sets)))
        signatures = build_bitmaps(sets)
        components = ids.copy()
        in_column = in_row if tile["row"][0] == tile["column"][0] else ~in_row
        numerator, denominator = self._ratio.as_integer_ratio()

        def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
            return denominator * overlap >= numerator * (total_size - overlap)

        for i in np.flatnonzero(in_row):
            is_candidate = (
                in_column
                & ~(is_replica & is_replica[i])
                & (components != components[i])
            )
            candidates = i + 1 + np.flatnonzero(is_candidate[i + 1 :])
            total_size = sizes[i] + sizes[candidates]
            hamming_distance = np.bitwise_count(
                signatures[candidates] ^ signatures[i]
            ).sum(axis=1, dtype=np.int64)
            max_overlap = (
                total_size
                - np.maximum(hamming_distance, abs(sizes[candidates] - sizes[i]))
            ) // 2
            if not len(
                candidates := candidates[meets_threshold(max_overlap, total_size)]
            ):
                continue
            overlap, total_size = (
                intersection_sizes(sets[i], [sets[j] for j in candidates]),
                sizes[i] + sizes[candidates],
            )
            is_match = meets_threshold(overlap, total_size)
            for j, similarity in zip(
                candidates[is_match],
                (overlap / (total_size - overlap))[is_match],
                strict=True,
            ):
                if components[j] != components[i]:
                    yield ids[i], ids[j], similarity
                if not every_link:
                    components[components == components[j]] = components[i]


def remove_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with its original columns.

    Each row is evaluated on its own text, even if its id is null or duplicated. A duplicate row is kept at
    most once. Rows with a null id, and additional texts that share an id, rank after all others.
    """
    rows = nest_unique_rows(docs)
    return without(
        rows,
        join.classes(rows.select("doc_id", "row.text")).where("doc_id != component_id"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def _replicate_to_tiles(
    bucket_members: DataFrame, open_blocks: Column, is_settled: Column | None = None
) -> DataFrame:
    """Replicate each bucket member to every tile that includes its block.

    Open blocks are paired with all blocks. Settled members go into additional blocks, which are paired
    only with the open ones, and use their pivot's id in the resulting edges.
    """
    block = pmod(xxhash64("doc_id"), open_blocks)
    num_paired_blocks = open_blocks
    node_id = col("doc_id")
    if is_settled is not None:
        block = when(
            is_settled, open_blocks + pmod(xxhash64("doc_id"), "blocks")
        ).otherwise(block)
        num_paired_blocks = when(is_settled, open_blocks).otherwise(
            open_blocks + col("blocks")
        )
        node_id = when(is_settled, col("pivot")).otherwise(node_id)
    paired = bucket_members.withColumn("block", block).withColumn(
        "other", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    row = least("block", "other").alias("row")
    column = greatest("block", "other").alias("column")
    in_row = expr("block <= other").alias("in_row")
    return paired.select(
        *_BUCKET_KEY,
        row,
        column,
        "doc_id",
        node_id.alias("stands_for"),
        "guest",
        in_row,
    )


def _fanout_schedule(max_blocks: int) -> Iterator[int]:
    """Yield the number of settled blocks each open block probes per round. In the first, only the pivot is settled."""
    yield (fanout := 1)
    while fanout < max_blocks:
        yield fanout
        fanout *= _FANOUT_GROWTH


def _build_probe_tiles(bucket_members: DataFrame, fanout: int, seed: int) -> DataFrame:
    """Build tiles that pair each open block with ``fanout`` settled blocks, or all of them if there are fewer.

    Settled blocks are assigned round-robin, and unassigned ones are not shuffled. Replicas (``guest`` rows)
    are also compared with each other, since any match settles a set.
    """
    is_settled = col("settled")
    doc_hash = xxhash64(lit(seed), "doc_id")
    num_probes = least("blocks", lit(fanout))
    start = when(is_settled, pmod(doc_hash, "blocks")).otherwise(
        pmod(doc_hash, "open_blocks") * num_probes
    )
    end = when(is_settled, col("open_blocks") * num_probes).otherwise(
        start + num_probes
    )
    tile_rows = sequence(start, end - 1, when(is_settled, col("blocks")).otherwise(1))
    return bucket_members.where(start < end).select(
        *_BUCKET_KEY,
        explode(tile_rows).alias("row"),
        lit(-1).alias("column"),
        "doc_id",
        when(is_settled, col("pivot")).otherwise(col("doc_id")).alias("stands_for"),
        lit(False).alias("guest"),
        (~is_settled).alias("in_row"),
    )
