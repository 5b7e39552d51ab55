"""Near-duplicate clustering with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each text is represented as a sequence of word shingles labelled with their occurrence number. Each
band samples the few labelled shingles with the smallest hashes and keeps them in text order, so the
band collision rate approximates how often two texts share shingles in the same order. Colliding
texts are aligned, and linked if their edit similarity reaches the threshold. The duplicate classes
are the connected components of the resulting graph.

Shingle document frequencies are computed first. A text with too many shingles unique to it cannot
reach the threshold with any other text. Every remaining text is assigned to one bucket per band.

Bucket sizes are not capped. Members are first aligned with the bucket's most typical text, which
resolves a group of duplicates in linear time. Buckets that still contain multiple classes are
resolved exactly by prefix filtering: two similar texts must share a shingle that is among the
rarest of both, so only those pairs are aligned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
)

from starloom.llm.alignment import within_edit_distance
from starloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    count_prior_occurrences,
    extend,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    run_starts,
)
from starloom.llm.blocks import Blocks
from starloom.llm.rows import select_id_and_text, text_hash, join_decisions
from starloom.llm.texts import Rows, Texts, hash_shingles, iter_text_chunks
from starloom.operators.components import find_component_roots
from starloom.operators.dedup import keep_first
from starloom.operators.joins import Lookup, join_lookups, lookup
from starloom.runtime import pin, pin_columnar

_TILE_MEMBERS = 128

_SKETCH_SCHEMA = """doc_id bigint, text_hash bigint, digest binary, length bigint, shared bigint,
               typicality double, sequence binary, buckets array<bigint>, rarest array<bigint>"""


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters and operations for comparing texts.

    Texts are ASCII-lowercased and split on ASCII whitespace. The similarity of two shingle
    sequences is ``1 - edit_distance / max_length``. With the defaults, a pair at the threshold
    collides in at least one band with probability above 0.9999.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    samples: int = 3

    def allowed_edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for a similar pair, given the longer length."""
        return np.floor(length * (1 - self.threshold) + 1e-9).astype(np.int64)

    def _shingles(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return raw and labelled shingle hashes, and per-text offsets. Short texts are padded."""
        texts = Texts.of(rows["text"]).lowered()
        words = texts.words()
        padding = np.maximum(self.shingle_words - words.counts, 0)
        padded = np.insert(texts.hashes(words), np.repeat(words.bounds[1:], padding), 0)
        hashes, windows = hash_shingles(
            padded, lengths_to_offsets(words.counts + padding), self.shingle_words
        )
        return (
            hashes,
            extend(hashes, count_prior_occurrences(hashes, windows.bounds)),
            windows.bounds,
        )

    def band_keys(self, rows: Rows) -> np.ndarray:
        """Return the LSH bucket key for each text and band."""
        return self._bands(*self._shingles(rows)[1:])

    def count_shingles(
        self, key_mask: np.uint64, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's distinct labelled shingles and their document frequencies within it."""
        keys = np.concatenate(
            [self._shingles(rows)[1] & key_mask for rows in iter_text_chunks([block])]
        )
        keys.sort()
        bounds = run_offsets(run_starts(keys))
        return keys[bounds[:-1]], np.diff(bounds)

    def sketch_block(
        self, key_mask: np.uint64, block: pa.Table, doc_freqs: np.ndarray
    ) -> pa.Table:
        """Compute each row's sequence and buckets; ``digest`` is null if no match is possible."""
        chunks = [(rows, *self._shingles(rows)) for rows in iter_text_chunks([block])]
        key_indices = distinct(
            np.concatenate([labelled & key_mask for _, _, labelled, _ in chunks])
        )[1]
        key_indices = np.split(
            key_indices, np.cumsum([bounds[-1] for *_, bounds in chunks])
        )
        return pa.concat_tables(
            self._sketch(*chunk, doc_freqs[indices])
            for chunk, indices in zip(chunks, key_indices)
        )

    def _sketch(
        self,
        rows: Rows,
        hashes: np.ndarray,
        labelled: np.ndarray,
        bounds: np.ndarray,
        doc_freqs: np.ndarray,
    ) -> pa.Table:
        lengths = np.diff(bounds)
        num_shared = list_sums(doc_freqs > 1, bounds)
        eligible = lengths - num_shared <= self.allowed_edits(lengths)
        mask = np.repeat(eligible, lengths)
        labelled = labelled[mask]
        eligible_freqs = doc_freqs[mask]
        eligible_bounds = lengths_to_offsets(lengths[eligible])
        text_indices = parent_indices(eligible_bounds)
        rank = concat_ranges(0, lengths[eligible])
        freq_order = np.lexsort((labelled, eligible_freqs, text_indices))
        in_prefix = (rank <= self.allowed_edits(lengths[eligible])[text_indices]) & (
            eligible_freqs[freq_order] > 1
        )
        keys = self._bands(labelled, eligible_bounds)

        def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
            offsets = lengths_to_offsets(sizes)[lengths_to_offsets(eligible)].astype(
                np.int32
            )
            return pa.ListArray.from_arrays(offsets, values.view(np.int64))

        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop]) if is_eligible else None
            for is_eligible, start, stop in zip(eligible, bounds, bounds[1:])
        ]
        sequences = Texts(
            hashes[mask].astype("<u4").tobytes(),
            4 * lengths_to_offsets(lengths * eligible),
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text_hash": rows["text_hash"],
                "digest": pa.array(digests, pa.binary()),
                "length": lengths,
                "shared": num_shared,
                "typicality": list_sums(doc_freqs, bounds) / lengths,
                "sequence": sequences.to_arrow(),
                "buckets": to_list_array(
                    keys.reshape(-1), np.full(len(keys), self.bands)
                ),
                "rarest": to_list_array(
                    labelled[freq_order[in_prefix]],
                    list_sums(in_prefix, eligible_bounds),
                ),
            }
        )

    def _bands(self, labelled: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Hash the sampled shingles in text order, for each text and band."""
        starts, lengths = bounds[:-1], np.diff(bounds)
        positions = concat_ranges(0, lengths).astype(np.uint64)
        multipliers = mix64(np.arange(self.bands)) | np.uint64(1)
        sampled = np.empty((self.samples, len(starts), self.bands), np.int64)
        for band, multiplier in enumerate(multipliers):
            ranks = labelled * multiplier >> 32 << 32 | positions
            for sample in sampled:
                min_positions = np.minimum.reduceat(ranks, starts).astype(np.uint32)
                sample[:, band] = starts + np.minimum(min_positions, lengths - 1)
                ranks[sample[:, band]] = ~np.uint64(0)
        keys = multipliers
        for shingle_indices in np.sort(sampled, axis=0):
            keys = extend(keys, labelled[shingle_indices])
        return keys

    def align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the (``a``, ``b``) pairs whose sequences meet the similarity threshold."""
        for batch in batches:
            is_similar = np.zeros(len(batch), bool)
            for row, pair in enumerate(zip(batch["a_sequence"], batch["b_sequence"])):
                left, right = (np.frombuffer(side.as_buffer(), "<u4") for side in pair)
                max_edits = int(self.allowed_edits(max(len(left), len(right))))
                is_similar[row] = within_edit_distance(left, right, max_edits)
            yield batch.select(["a", "b"]).filter(is_similar)


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster exact and near-duplicate documents, including transitive matches.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in the class),
    ``class_size``, ``is_first`` (whether this is the smallest-id document) and ``text_hash``.

    Texts shorter than one shingle only match texts with the same words; null and blank texts form
    one class. Null ids sort last. Rows are compared by text regardless of id, so duplicate rows
    share a class. Other columns are ignored, and empty input produces empty output.
    """
    blocks = Blocks.of(select_id_and_text(docs, text_hash()))
    blocks = blocks.totals(partial(method.count_shingles, blocks.filter_mask))
    sketches = blocks.apply(
        partial(method.sketch_block, blocks.filter_mask), _SKETCH_SCHEMA
    )
    sketches = pin_columnar(sketches)
    eligible = sketches.filter("digest IS NOT NULL")
    texts = keep_first(eligible, "digest", "text_hash").drop("doc_id", "text_hash")
    texts = pin_columnar(texts.withColumn("node", monotonically_increasing_id()))

    roots = lookup(
        texts.select("digest", "node"), _cluster_texts(texts, method), ["node"], "node"
    )
    roots = pin(roots.selectExpr("digest", "coalesce(root, node) AS root"))
    members = eligible.select("doc_id", "text_hash", "digest")
    members = pin(lookup(members, roots, ["digest"], "doc_id"))
    sort_key = expr("struct(doc_id IS NULL AS has_no_id, doc_id, text_hash)")
    classes = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("class_size")
    )
    clustered = lookup(members, pin(classes), ["root"], "doc_id").select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("first") == sort_key).alias("is_first"),
        "text_hash",
    )
    singletons = sketches.filter("digest IS NULL")
    return clustered.union(
        singletons.selectExpr("doc_id", "doc_id", "1L", "true", "text_hash")
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row per class, the one with the smallest id, preserving all columns."""
    representatives = near_duplicate_classes(docs, method).filter("is_first")
    return join_decisions(docs, representatives, "left_semi", once=True).select("row.*")


def _cluster_texts(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the ``node`` and component ``root`` of each distinct text with a near duplicate."""
    members = texts.select("node", "typicality", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        expr("max_by(node, struct(typicality, node)) AS leader"),
        count("*").alias("size"),
    )
    members = lookup(
        members, pin(buckets.filter("size > 1")), ["bucket"], "node", "inner"
    )
    members = pin(members.filter("node != leader").select("bucket", "leader", "node"))
    roots = find_component_roots(
        _verify_pairs(members.selectExpr("leader a", "node b"), texts, method)
    )

    members = lookup(members, roots, ["node"], "bucket")
    members = _filter_mixed_buckets(
        members.selectExpr("bucket", "node", "coalesce(root, node) root")
    )
    unresolved = pin(members.select("node", "root").distinct())
    unresolved = lookup(texts, unresolved, ["node"], "node", "inner")
    cross_class_edges = _verify_pairs(
        _find_cross_class_candidates(unresolved, method.threshold), texts, method
    )
    return find_component_roots(roots.toDF("a", "b").union(cross_class_edges))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    sequences = texts.select("node", "sequence")
    lookups = [
        Lookup(sequences.toDF(side, f"{side}_sequence"), [side], "inner")
        for side in "ab"
    ]
    joined = join_lookups(pin(pairs.distinct()), lookups, "a, b")
    return joined.mapInArrow(method.align, "a bigint, b bigint")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-class buckets, adding bucket ``size`` and largest class (``main``)."""
    members = pin(members)
    buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(root, (count, root)) AS main"),
            F.sum("count").alias("size"),
            count("*").alias("classes"),
        )
    )
    return lookup(
        members, pin(buckets.filter("classes > 1")), ["bucket"], "node", "inner"
    )


def _find_cross_class_candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Find candidate pairs across classes by prefix filtering on each text's rarest shingles.

    Each prefix shingle defines a bucket. Members outside its largest class are joined to the other
    members, with the join key salted by tile. A positional filter then prunes pairs: only the first
    shared shingle and those after it in frequency order can still match.
    """
    postings = texts.selectExpr("*", "posexplode(rarest) AS (rarer, bucket)")
    postings = postings.selectExpr(
        "bucket", "node", "root", "length", "shared - rarer AS matchable"
    )
    members = pin(_filter_mixed_buckets(postings))
    num_tiles = f"size div {_TILE_MEMBERS} + 1"
    member_struct = "struct(node, root, length, matchable)"
    minority_members = members.filter("root != main").selectExpr(
        "bucket",
        f"explode(sequence(0, {num_tiles} - 1)) AS tile",
        f"{member_struct} AS x",
    )
    salted_members = members.selectExpr(
        "bucket",
        f"pmod(xxhash64(node), {num_tiles}) AS tile",
        f"{member_struct} AS y",
        "main",
    )
    min_overlap = threshold * greatest("x.length", "y.length")
    return (
        minority_members.join(salted_members.hint("merge"), ["bucket", "tile"])
        .filter("y.root = main OR x.root < y.root")
        .filter(least("x.matchable", "y.matchable") > min_overlap - 1e-6)
        .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b")
    )
