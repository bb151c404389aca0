"""An exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Tiling all documents of similar size would be quadratic, so three lossless steps prune the tiles:

1. Exact duplicates collapse to one representative. Documents with too many unique shingles (found in no other
   document) to reach the threshold are pruned.
2. Prefix filtering: similar sets must share one of their rarest shingles. Each set is assigned to a cluster (cell)
   keyed by its hub, the most central set it shares a prefix shingle with. It is also replicated, with the `guest`
   role, to every larger cell it shares one with.
3. A cell's members and replicas are partitioned into blocks by size band and hash. A tile is a pair of blocks from
   the same or adjacent bands.

When only connected components are needed, members are first compared with their hub. Those that match it need not be
compared with each other, so large near-duplicate clusters take linear time. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    min_by,
    pmod,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from pastward.llm import bitmaps
from pastward.llm.arrays import to_list_array, offsets_from_sizes
from pastward.llm.tasks import (
    Columns,
    broadcast_if_small,
    map_batches,
    map_groups,
    split_text_batches,
    select_text_columns,
)
from pastward.llm.words import split_words
from pastward.operators.components import connected_components
from pastward.operators.grouping import join_lookup
from pastward.session import materialize

# The prefilter samples shingles from the lowest fraction of the hash range: this multiple of (1 - threshold).
_SCREEN_MARGIN = 1.75
_HUB_TILES_PER_BLOCK = 64
# Approximate cap on sets per block, which bounds the pairs per tile even when texts are short.
_SETS_PER_BLOCK = 512
# A set's role in a cell: a member that matches the hub, any other member, or a replica from a smaller cell.
_JOINED = "joined"
_APART = "apart"
_GUEST = "guest"


def _with_digest(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "doc_id", "sha2(string(text), 256) AS digest", "struct(*) AS row"
    )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deterministically keep one `row` per (`doc_id`, `digest`)."""
    return df.groupBy("doc_id", "digest").agg(
        min_by("row", to_json("row")).alias("row")
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `width` words is a single shingle.
    Null or blank texts have no shingles and match nothing. Rows with a null `doc_id` are excluded from the join. Rows
    with the same id count as one document, represented by the text with the fewest shingles. A tile holds two blocks
    of about `block_shingles` shingles, which bounds task memory without affecting the result. Texts are never
    truncated, empty input produces empty output, and other columns are ignored.
    """

    width: int = 5
    threshold: float = 0.8
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id` (its connected component's smallest id)."""
        return self._classes(documents).select("doc_id", "n_shingles", "component_id")

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each `doc_id` with its shingle set's `representative`, and all similar representatives (`a` < `b`)."""
        members, edges = self._join(documents, spanning=False)
        ordered_pairs = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        return members.select("doc_id", "n_shingles", "representative"), ordered_pairs

    def keep_one(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the smallest id in each connected component and preserving all columns.

        Rows with the same id and text are deduplicated. Beyond that, a row with a null id is dropped only if a row
        with a non-null id has identical text.
        """
        duplicates = self._classes(documents).filter(
            "doc_id <> component_id OR repeated"
        )
        duplicates = materialize(
            duplicates.selectExpr("doc_id", "doc_id = component_id AS stays")
        )
        with_id = documents.filter("doc_id IS NOT NULL")
        no_id = documents.filter("doc_id IS NULL")
        result = with_id.join(
            broadcast_if_small(duplicates), "doc_id", "left_anti"
        ).select(documents["*"])
        if not (repeated_ids := duplicates.filter("stays")).isEmpty():
            repeated_rows = _with_digest(with_id).join(
                broadcast_if_small(repeated_ids), "doc_id", "left_semi"
            )
            result = result.union(_deduplicate_rows(repeated_rows).select("row.*"))
        if not no_id.isEmpty():
            digests = _with_digest(with_id).select("digest").distinct()
            result = result.union(
                _deduplicate_rows(_with_digest(no_id))
                .join(digests, "digest", "left_anti")
                .select("row.*")
            )
        return result

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _spare(self) -> str:
        """SQL expression for the maximum number of a set's shingles that can be missing from a similar set."""
        return f"(n_shingles * {self._ratio.denominator - self._ratio.numerator}) DIV {self._ratio.denominator}"

    def _sets(self, documents: DataFrame, fraction: float = 1.0) -> DataFrame:
        """Compute each set's size, fingerprint, and sorted shingles in the lowest `fraction` of the hash range."""
        width = self.width
        max_hash = int(fraction * 2**64) - 2**63 - 1

        def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in split_text_batches(batches):
                hashes, offsets = split_words(batch["text"]).shingles(width)
                sets = [
                    np.sort(arr)
                    for arr in np.split(hashes.view(np.int64), offsets[1:-1])
                ]
                sets = [
                    arr[np.concatenate([[True], arr[1:] != arr[:-1]])[: len(arr)]]
                    for arr in sets
                ]
                samples = [arr[: arr.searchsorted(max_hash, "right")] for arr in sets]
                yield {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(arr) for arr in sets],
                    "fingerprint": [xxhash.xxh3_128_digest(arr) for arr in sets],
                    "shingles": to_list_array(
                        np.concatenate(samples),
                        offsets_from_sizes([len(arr) for arr in samples]),
                    ),
                }

        schema = "doc_id bigint, n_shingles bigint, fingerprint binary, shingles array<bigint>"
        return map_batches(documents, shingle_batches, schema)

    def _classes(self, documents: DataFrame) -> DataFrame:
        members, edges = self._join(documents, spanning=True)
        components = connected_components(edges).selectExpr(
            "node AS representative", "component"
        )
        labelled = join_lookup(
            members, components, ["representative"], "left", sized_by=members
        )
        return labelled.withColumn(
            "component_id", coalesce("component", "representative")
        )

    def _join(
        self, documents: DataFrame, spanning: bool
    ) -> tuple[DataFrame, DataFrame]:
        documents = select_text_columns(documents).filter("doc_id IS NOT NULL")
        samples = materialize(
            self._sets(documents, min(1.0, _SCREEN_MARGIN * (1 - self.threshold)))
        )
        members = materialize(self._members(samples))
        sets = self._whole_sets(documents, materialize(self._screen(samples, members)))
        cells, replicas = self._cells(sets)
        if not spanning:
            assigned = cells.withColumn("role", lit(_APART)).unionByName(replicas)
            return members, self._compare_blocks(sets, assigned, False)

        hub_edges = materialize(self._compare_with_hubs(sets, cells))
        role = when(expr("a IS NOT NULL OR doc_id = hub"), _JOINED).otherwise(_APART)
        assigned = (
            cells.join(hub_edges.selectExpr("b AS doc_id", "a"), "doc_id", "left")
            .withColumn("role", role)
            .drop("a")
        )
        return members, hub_edges.union(
            self._compare_blocks(sets, assigned.unionByName(replicas), True)
        )

    @staticmethod
    def _members(samples: DataFrame) -> DataFrame:
        """Return one row per id with its set's size, fingerprint and `representative`, and a `repeated` id flag."""
        profile = F.min(struct("n_shingles", "fingerprint")).alias("profile")
        profiles = samples.groupBy("doc_id").agg(
            profile, (count("*") > 1).alias("repeated")
        )
        profiles = profiles.select("doc_id", "profile.*", "repeated")
        representatives = profiles.filter("n_shingles > 0").groupBy("fingerprint")
        representatives = representatives.agg(
            expr("if(count(*) > 1, min(doc_id), NULL) AS representative")
        ).dropna()
        members = join_lookup(
            profiles, representatives, ["fingerprint"], "left", sized_by=samples
        )
        return members.withColumn(
            "representative", coalesce("representative", "doc_id")
        )

    def _screen(self, samples: DataFrame, members: DataFrame) -> DataFrame:
        """Prefilter the representatives to those that could have a match.

        All documents are sampled from the same hash range, so a shingle found in only one sample is globally unique.
        Repeated ids always pass, because their counts may span several texts.
        """
        dupes = broadcast_if_small(
            members.filter("doc_id <> representative").select("doc_id")
        )
        postings = samples.join(dupes, "doc_id", "left_anti").select(
            explode("shingles").alias("shingle"), "doc_id"
        )
        owners = postings.groupBy("shingle").agg(
            expr("if(count(*) = 1, min(doc_id), NULL) AS doc_id")
        )
        unique_counts = (
            owners.dropna().groupBy("doc_id").agg(count("*").alias("private"))
        )
        with_counts = members.filter("doc_id = representative AND n_shingles > 0").join(
            unique_counts, "doc_id", "left"
        )
        candidates = with_counts.filter(
            f"repeated OR coalesce(private, 0) <= {self._spare}"
        )
        return candidates.select("doc_id", "fingerprint", "repeated")

    def _whole_sets(self, documents: DataFrame, candidates: DataFrame) -> DataFrame:
        """Materialize one row per candidate with its full shingle set. Only repeated ids need deduplication."""

        def build_sets(ids: DataFrame) -> DataFrame:
            ids = broadcast_if_small(ids)
            sets = self._sets(documents.join(ids, "doc_id", "left_semi"))
            return sets.join(ids, ["doc_id", "fingerprint"], "left_semi").drop(
                "fingerprint"
            )

        sets = build_sets(candidates.filter("NOT repeated"))
        repeated = candidates.filter("repeated")
        return materialize(
            sets
            if repeated.isEmpty()
            else sets.union(build_sets(repeated).dropDuplicates(["doc_id"]))
        )

    def _cells(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the hub and size band of each set that shares a prefix shingle, and its replicas in larger cells."""
        postings = sets.select(explode("shingles").alias("shingle"), "doc_id")
        shared = materialize(postings.groupBy("shingle").count().filter("count > 1"))
        ranked = postings.join(shared, "shingle").groupBy("doc_id")
        ranked = ranked.agg(
            array_sort(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
        # Unique shingles are the rarest, so they count towards the prefix length even though they cannot match.
        ranked = ranked.join(sets.select("doc_id", "n_shingles"), "doc_id")
        ranked = ranked.withColumn(
            "private", col("n_shingles") - size("shared")
        ).filter(f"private <= {self._spare}")
        prefixes = materialize(
            ranked.selectExpr(
                "doc_id",
                "n_shingles",
                "private / n_shingles AS eccentricity",
                f"slice(shared, 1, int({self._spare} + 1 - private)) AS prefix",
            )
        )
        prefix_index = prefixes.select(
            "doc_id", "n_shingles", "eccentricity", explode("prefix").alias("shingle")
        )
        centre = expr(
            "if(count(*) > 1, min(struct(eccentricity, doc_id)), NULL) AS centre"
        )
        centres = materialize(prefix_index.groupBy("shingle").agg(centre).dropna())
        hub = F.min("centre")["doc_id"].alias("hub")
        cells = (
            prefix_index.join(centres, "shingle")
            .groupBy("doc_id", "n_shingles")
            .agg(hub)
        )
        # Similar sets differ in size by no more than this factor, so their bands are equal or adjacent.
        band = floor(log("n_shingles") / math.log(1.001 / self.threshold))
        cells = materialize(cells.withColumn("band", band))

        # Pool replicas in the larger cell so that its blocks are not duplicated for each smaller neighbour.
        sizes = cells.groupBy("hub").agg(
            struct(count("*"), F.min("hub")).alias("standing")
        )
        probes = join_lookup(cells, sizes, ["hub"], sized_by=cells).join(
            prefixes.select("doc_id", "prefix"), "doc_id"
        )
        probes = probes.withColumn("shingle", explode("prefix")).drop("prefix")
        cell_index = materialize(
            probes.selectExpr(
                "shingle", "hub AS host", "standing AS host_standing"
            ).distinct()
        )
        replicas = join_lookup(
            probes, cell_index, ["shingle"], sized_by=prefix_index
        ).filter("standing < host_standing")
        return (
            cells,
            replicas.selectExpr(
                "doc_id", "n_shingles", "host AS hub", "band", f"'{_GUEST}' AS role"
            ).distinct(),
        )

    @staticmethod
    def _blocks(cells: DataFrame, keys: list[str], max_shingles: float) -> DataFrame:
        """Add a `part` column that hash-partitions each `keys` group into blocks of up to about `max_shingles`."""
        n_parts = greatest(
            F.sum("n_shingles") / max_shingles, count("*") / _SETS_PER_BLOCK
        )
        sized = join_lookup(
            cells,
            cells.groupBy(*keys).agg(ceil(n_parts).alias("parts")),
            keys,
            sized_by=cells,
        )
        return sized.withColumn("part", pmod(xxhash64("doc_id"), "parts")).drop("parts")

    def _compare_with_hubs(self, sets: DataFrame, cells: DataFrame) -> DataFrame:
        # Only the hub is replicated across these tiles, so they can be small, spreading a large cell over many tasks.
        blocks = self._blocks(
            cells.filter("doc_id <> hub"),
            ["hub", "band"],
            self.block_shingles / _HUB_TILES_PER_BLOCK,
        )
        members = blocks.selectExpr(
            "doc_id", "struct(hub, band, part) AS tile", "false AS left"
        )
        hubs = (
            members.select("tile")
            .distinct()
            .selectExpr("tile.hub AS doc_id", "tile", "true AS left")
        )
        return self._compare(sets, members.union(hubs), True)

    def _compare_blocks(
        self, sets: DataFrame, assignments: DataFrame, spanning: bool
    ) -> DataFrame:
        members = self._blocks(
            materialize(assignments), ["hub", "band", "role"], self.block_shingles
        )
        members = materialize(
            members.selectExpr("doc_id", "struct(hub, band, role, part) AS block")
        )
        blocks = members.select("block").distinct()
        left = blocks.selectExpr(
            "block AS one",
            "block.hub",
            "explode(array(block.band, block.band + 1)) AS band",
        )
        tiles = left.join(
            blocks.selectExpr("block AS other", "block.hub", "block.band"),
            ["hub", "band"],
        )
        tiles = tiles.filter(
            f"one <= other AND (one.role <> other.role OR one.role = '{_APART}')"
        )
        sides = tiles.selectExpr(
            "struct(one, other) AS tile",
            "stack(2, one, true, other, false) AS (block, left)",
        )
        sides = sides.filter("left OR tile.one <> tile.other")
        return self._compare(
            sets, members.join(materialize(sides), "block").drop("block"), spanning
        )

    def _compare(
        self, sets: DataFrame, assignments: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return the similar pairs (`a`, `b`) in each tile, given `assignments` of `doc_id`, `tile` and `left` flag."""
        threshold = self._ratio

        def compare_tile(tile: pa.Table) -> Columns:
            tile = tile.sort_by([("left", "descending"), ("doc_id", "ascending")])
            ids = tile["doc_id"].to_numpy()
            shingles = tile["shingles"].combine_chunks()
            offsets = offsets_from_sizes(tile["n_shingles"].to_numpy())
            n_left = int(tile["left"].to_numpy().sum())
            matches = bitmaps.find_similar_pairs(
                shingles.flatten().to_numpy(), offsets, n_left, threshold, spanning
            )
            pairs = ids[np.array(list(matches), np.int64).reshape(-1, 2)]
            return {"a": pairs[:, 0], "b": pairs[:, 1]}

        assignments = broadcast_if_small(
            materialize(assignments.withColumn("tile", xxhash64("tile")))
        )
        return map_groups(
            sets.join(assignments, "doc_id"),
            ["tile"],
            compare_tile,
            "a bigint, b bigint",
        )
